"""Tests for shuffle volume, storage I/O and scratch cleanup with broadcast joins disabled."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from tallypress.plans.current_values import CurrentValuesTable
from tallypress.queries.intake import read_drop_folder
from tallypress.sources.tables import TableReader
from tallypress.storage import scratch, tables
from tallypress.streaming import alerts
from tests.builders import (
    JANUARY,
    to_multiset,
    field_map,
    make_current_feed_df,
    register,
    make_submission,
)
from tests.plans import ExecutedPlan


@pytest.fixture(autouse=True)
def shuffles_only(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def shuffled_by_writes(monkeypatch):
    """Record the number of rows shuffled by each write to a stored table."""
    counts, original_write = [], tables._Table._write

    def spy_write(table, df, label):
        counts.append(sum(count for _, count in ExecutedPlan(df).shuffles()))
        return original_write(table, df, label)

    monkeypatch.setattr(tables._Table, "_write", spy_write)
    return counts


@pytest.fixture
def stored_rows_read(monkeypatch):
    """Record the row count of each data file read from a stored table, keyed by path."""
    counts, original_read = {}, tables._Table._read

    def spy_read(table, parts):
        df = original_read(table, parts)
        counts.update(
            (path, parquet.read_metadata(urlparse(path).path).num_rows)
            for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(tables._Table, "_read", spy_read)
    return counts


def test_drop_folder_is_parsed_without_shuffle(spark, small_dir):
    assert ExecutedPlan(read_drop_folder(spark, small_dir)).shuffles() == []


def test_small_load_does_not_shuffle_existing_rows(spark, tmp_path, shuffled_by_writes):
    current_values = CurrentValuesTable(spark, str(tmp_path))
    current_values.merge_load(
        make_current_feed_df(
            spark, [make_submission("P1", 1, org_code=f"O{i}") for i in range(1000)]
        ),
        "first",
    )
    current_values.merge_load(
        make_current_feed_df(spark, [make_submission("P1", 2, org_code="O7")]), "second"
    )
    assert shuffled_by_writes[-1] == 2
    assert to_multiset(current_values.table.read(), "value") == {(1,): 999, (2,): 1}


def test_single_row_upsert_reads_and_rewrites_one_bucket(
    spark, tmp_path, stored_rows_read
):
    current_values = CurrentValuesTable(spark, str(tmp_path), rows_per_bucket=100)
    current_values.merge_load(
        make_current_feed_df(
            spark, [make_submission("P1", 1, org_code=f"O{i}") for i in range(1000)]
        ),
        "first",
    )
    folders_before = current_values.table.current_folders()[JANUARY]
    current_values.merge_load(
        make_current_feed_df(spark, [make_submission("P1", 2, org_code="O7")]), "second"
    )

    (rewritten_folder,) = set(current_values.table.current_folders()[JANUARY]) - set(
        folders_before
    )
    rows_written = spark.read.parquet(
        f"{current_values.table.path}/{rewritten_folder}"
    ).count()
    assert (
        len(folders_before) == 16
        and sum(stored_rows_read.values()) == rows_written < 100
    )
    assert to_multiset(current_values.table.read(), "value") == {(1,): 999, (2,): 1}


def test_late_numerator_reads_one_bucket_and_matches_compacted_denominator(
    spark, tmp_path, stored_rows_read, monkeypatch
):
    monkeypatch.setattr(tables, "UPDATES_PER_COMPACTION", 1)
    denominator_rows = [
        make_submission("Denominator", 1, org_code=f"O{i}") for i in range(1000)
    ]
    for batch in (
        denominator_rows,
        denominator_rows[:1],
        [make_submission("Numerator", 2, org_code="O7")],
    ):
        stored_rows_read.clear()
        make_current_feed_df(spark, batch).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "submissions.parquet")
        )
        stream_df = TableReader(spark, str(tmp_path)).stream("submissions")
        alerts_df = alerts.numerator_alerts(
            stream_df, field_map(spark), str(tmp_path / "job"), rows_per_bucket=100
        )
    assert (
        20
        < sum(
            row_count
            for path, row_count in stored_rows_read.items()
            if "update=~" in path
        )
        < 100
    )
    assert to_multiset(
        alerts_df, "org_code", "numerator", "denominator"
    ) == to_multiset([("O7", 2, 1)])


@pytest.mark.parametrize(("numerators", "denominators"), [(64, 64), (2, 64), (64, 2)])
def test_alerts_for_skewed_submission_are_split_across_tasks(
    spark, tmp_path, monkeypatch, numerators, denominators
):
    monkeypatch.setattr(alerts, "FIGURES_PER_BLOCK", 4)
    # Every numerator/denominator pair has the same highest differing bit, and so the same join key.
    rows = [make_submission("Numerator", 64 + n) for n in range(numerators)] + [
        make_submission("Denominator", n) for n in range(denominators)
    ]
    make_current_feed_df(spark, rows).write.parquet(
        str(tmp_path / "submissions.parquet")
    )
    stream_df = TableReader(spark, str(tmp_path)).stream("submissions")
    alerts_df = alerts.numerator_alerts(
        stream_df, field_map(spark), str(tmp_path / "job")
    )
    expected = [(64 + a, b) for a in range(numerators) for b in range(denominators)]
    assert to_multiset(alerts_df, "numerator", "denominator") == to_multiset(expected)
    assert max(to_multiset(alerts_df.select(F.input_file_name())).values()) < 0.6 * len(
        expected
    )


def test_scratch_data_is_deleted_by_next_iteration_and_on_step_exit(spark):
    def get_input_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch.step_scratch():
        state = scratch.IterationState("loop")
        first_df = state.store(spark.range(3))
        first_dir = get_input_dir(first_df)
        second_df = state.store(first_df.filter("id > 0"))
        second_dir = get_input_dir(second_df)
        assert not first_dir.exists() and second_df.count() == 2
    assert not second_dir.exists()
