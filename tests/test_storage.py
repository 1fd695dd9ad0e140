import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.plans.history import export_sorted
from tallypress.storage import folders, scratch
from tallypress.storage.tables import AppendTable, DatePartitionedTable, KeyedTable
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    to_multiset,
    create_df,
    metadata,
    get_file_mtimes,
)

SCHEMA = schemas.schema(ach_date=schemas.DATE, value=schemas.COUNT)


def failing(df):
    """Return a DataFrame that raises an error partway through a write."""
    value = F.col("value")
    return df.repartition(2).withColumn(
        "value", F.when(value < 9, value).otherwise(F.raise_error("stop"))
    )


def test_failed_replace_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    initial_rows = [(JANUARY, 1), (FEBRUARY, 2), (APRIL, 3)]
    table.replace(create_df(spark, SCHEMA, initial_rows))
    mtimes_before = get_file_mtimes(tmp_path)
    replacement_df = create_df(spark, SCHEMA, [(FEBRUARY, 8), (FEBRUARY, 9)])
    with pytest.raises(Exception, match="stop"):
        table.replace(failing(replacement_df), [APRIL])
    assert to_multiset(table.read()) == to_multiset(initial_rows)

    table.replace(replacement_df, [APRIL])
    assert to_multiset(table.read()) == to_multiset(
        [(JANUARY, 1), (FEBRUARY, 8), (FEBRUARY, 9)]
    )
    assert table.dates() == [JANUARY, FEBRUARY, APRIL]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [folder[-10:] for folder in table.superseded_folders()] == [
        "2025-02-28",
        "2025-04-30",
    ]


def test_append_is_idempotent_and_requires_commit_marker(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = create_df(spark, SCHEMA, [(JANUARY, 1)])
    with monkeypatch.context() as patch:
        patch.setattr("tallypress.storage.folders.mark", lambda *_: None)
        table.append(df, 1)
    assert table.read().count() == 0
    for load_id in (1, 1, 11, None):
        table.append(df, load_id)
    assert (table.read().count(), table.read(1).count()) == (3, 1)


def test_read_dates_lists_only_requested_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, divided_by=["ach_date"])
    table.append(create_df(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, 2)]), 0)
    table.append(create_df(spark, SCHEMA, [(FEBRUARY, 3), (APRIL, 4)]), 1)
    february_df = table.read_dates([FEBRUARY])
    assert to_multiset(february_df) == to_multiset([(FEBRUARY, 2), (FEBRUARY, 3)])
    assert [f"ach_date={FEBRUARY}" in path for path in february_df.inputFiles()] == [
        True,
        True,
    ]
    assert to_multiset(table.read_dates(table.dates(1), loads=[0])) == to_multiset(
        [(FEBRUARY, 2)]
    )
    assert table.read_dates([]).collect() == []


def test_upsert_keeps_latest_row_with_null_keys_and_values(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["ach_date"])
    table.upsert(create_df(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]), 9)
    for _ in range(2):
        table.upsert(create_df(spark, SCHEMA, [(JANUARY, None), (None, 4)]), 10)
    assert to_multiset(table.read()) == to_multiset(
        [(JANUARY, None), (FEBRUARY, 2), (None, 4)]
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session({}))


def test_export_is_globally_sorted_when_read_in_filename_order(spark, tmp_path):
    rows = [
        (code, number % 7)
        for number in range(100)
        for code in ("b", "B", " b", "é", None)
    ]
    export_sorted(
        create_df(spark, "code string, value long", rows),
        str(tmp_path / "export"),
        files=5,
    )
    part_files = sorted(Path(tmp_path / "export").glob("part-*.csv"))
    exported_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    expected_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert len(part_files) == 5
    assert [
        (row["code"] or None, int(row["value"])) for row in exported_rows
    ] == expected_rows
    assert [int(row["row_no"]) for row in exported_rows] == list(range(1, 501))
    with pytest.raises(ValueError, match="at most 100000"):
        export_sorted(
            create_df(spark, "code string, value long", rows),
            str(tmp_path / "more"),
            files=100_001,
        )
