"""Tests for release settings and the CLI. Release output rows are compared with SQL in test_queries."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from tallypress import cli
from tallypress.settings import Settings


@pytest.mark.parametrize(
    "mistake", ['live = "false"', 'fractional = "no"', 'withdrawn.measures = ["P1"]']
)
def test_invalid_settings_raise_type_error(tmp_path, mistake):
    required_settings = (
        'root = "r"\nfield_map = "f"\nmetadata = "m"\nregister.path = "p"\n'
    )
    (tmp_path / "release.toml").write_text(required_settings + mistake)
    with pytest.raises(TypeError):
        Settings.read(str(tmp_path / "release.toml"))


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "publish_monthly_release" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "register_name_spells",
                small_dir,
                "--output",
                str(tmp_path / "spells"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "spells")).count() > 0
