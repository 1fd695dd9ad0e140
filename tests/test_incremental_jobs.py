"""Tests that incremental jobs rewrite only the affected data and can be rerun safely."""

from datetime import date

import pytest
from tallypress.plans.current_values import CurrentValuesTable
from tallypress.plans.snapshot_register import SnapshotRegister
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    to_multiset,
    make_current_feed_df,
    register,
    make_submission,
)


def stop(*_):
    raise InterruptedError


def test_merge_load_handles_interrupted_replayed_and_out_of_order_loads(
    spark, tmp_path, monkeypatch
):
    march_df = make_current_feed_df(
        spark,
        [
            make_submission("P1", value, submit_date="01/03/2025")
            for value in (5, 6, None)
        ],
    )
    february_df = make_current_feed_df(
        spark,
        [
            make_submission("P1", 9),
            make_submission("P1", 2, ach_date="20250228"),
            make_submission("P1", 3, submit_time="9.30"),
        ],
    )
    current_values = CurrentValuesTable(spark, str(tmp_path))
    current_values.merge_load(march_df, "march")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(current_values.table, "_commit", stop)
        current_values.merge_load(february_df, "february")
    current_values.merge_load(february_df, "february")
    folders_before_replay = current_values.table.current_folders()[FEBRUARY]
    current_values.merge_load(march_df, "march")

    result_df = current_values.table.read().selectExpr(
        "ach_date", "value", "month(sent_at)", "month(first_sent_at)"
    )
    assert to_multiset(result_df) == to_multiset(
        [(JANUARY, 6, 3, 2), (FEBRUARY, 2, 2, 2)]
    )
    assert current_values.table.current_folders()[FEBRUARY] == folders_before_replay
    assert to_multiset(current_values.set_aside.read(), "reason") == to_multiset(
        [("no_value",), ("bad_sent_time",)]
    )


def test_snapshot_register_handles_interrupted_and_replayed_loads(
    spark, tmp_path, monkeypatch
):
    snapshot_register = SnapshotRegister(spark, str(tmp_path))

    def load_snapshot(snapshot_date: date, *entries: tuple) -> None:
        snapshot_register.load(
            register(spark, [{"code": code, "name": name} for code, name in entries]),
            snapshot_date,
        )

    load_snapshot(JANUARY, ("A", "Ash"), ("A", "Ash"), ("B", None))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallypress.storage.folders.mark", stop)
        load_snapshot(FEBRUARY)
    load_snapshot(FEBRUARY, ("A", "ash"), ("B", None))
    load_snapshot(JANUARY, ("A", "Ash"))
    load_snapshot(APRIL, ("A", "Ash"), ("A", "ash"))
    with pytest.raises(ValueError, match="can't follow"):
        load_snapshot(date(2025, 3, 31))

    assert to_multiset(
        snapshot_register.read(), "code", "name", "record_start_date", "record_end_date"
    ) == to_multiset(
        [
            ("A", "Ash", JANUARY, date(2025, 2, 27)),
            ("A", "Ash", APRIL, None),
            ("A", "ash", FEBRUARY, None),
            ("B", None, JANUARY, date(2025, 4, 29)),
        ]
    )
