"""Tests for small-file compaction and bucketed tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.storage import folders, tables
from tallypress.storage.buckets import (
    BucketedAppendTable,
    BucketSpec,
    BucketedUpsertTable,
)
from tallypress.storage.tables import AppendTable, DatePartitionedTable
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    to_multiset,
    create_df,
    get_file_mtimes,
)

SCHEMA = schemas.schema(ach_date=schemas.DATE, value=schemas.COUNT)


def open_table(spark, tmp_path) -> AppendTable:
    return AppendTable(spark, str(tmp_path / "table"), SCHEMA, divided_by=["ach_date"])


def append_batches(table: AppendTable, rows: list[tuple]) -> None:
    """Append the rows in batches, using each row's value as its batch ID."""
    table.append_backlog(
        create_df(table.spark, SCHEMA, rows).withColumn("load", F.col("value")), "load"
    )


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*.parquet"))


def test_compaction_writes_one_file_per_date_and_keeps_appends_idempotent(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    rows = [((JANUARY, FEBRUARY)[i % 2], i) for i in range(200)]
    append_batches(table, rows)
    before, after = table.compact()
    assert (before.files, before.rows, after.files, after.rows) == (200, 200, 2, 200)
    assert (
        len(list_data_files(tmp_path)) == 2
        and len(list((tmp_path / "table").iterdir())) == 1
    )

    (january_dir,) = (tmp_path / "table").glob(f"*/ach_date={JANUARY}")
    january_mtimes = get_file_mtimes(january_dir)
    reopened_table = open_table(spark, tmp_path)
    reopened_table.append(create_df(spark, SCHEMA, rows[:1]), 0)
    append_batches(reopened_table, [rows[1], (FEBRUARY, 200), (APRIL, 201)])
    assert reopened_table.compact().after[:2] == (3, 202)
    assert (
        to_multiset(reopened_table.read())
        == to_multiset([*rows, (FEBRUARY, 200), (APRIL, 201)])
        and len(reopened_table.loads()) == 202
    )
    assert (
        to_multiset(reopened_table.read_dates([APRIL])) == to_multiset([(APRIL, 201)])
        and get_file_mtimes(january_dir) == january_mtimes
    )
    # February's previous compacted file was written by another run, so it is retained outside the table directory.
    assert [
        len(list_data_files(tmp_path / name)) for name in ("table", "table.retired")
    ] == [3, 1]
    with pytest.raises(LookupError, match="folded: 7"):
        reopened_table.read(7)

    mtimes = get_file_mtimes(tmp_path)
    assert (
        reopened_table.compact().after[:2] == (3, 202)
        and get_file_mtimes(tmp_path) == mtimes
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    rows = [(JANUARY, 1), (FEBRUARY, 2), (JANUARY, 3), (JANUARY, 3), (APRIL, 4)]
    append_batches(open_table(spark, tmp_path), rows[:2])
    open_table(spark, tmp_path).compact()
    append_batches(open_table(spark, tmp_path), rows[2:])

    def interrupt_after(step):
        def wrapper(*args):
            step(*args)
            raise InterruptedError

        return wrapper

    for name in ("write_note", "mark", "move", "move"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folders, name, interrupt_after(getattr(folders, name)))
            open_table(spark, tmp_path).compact()
        assert to_multiset(open_table(spark, tmp_path).read()) == to_multiset(rows)
    open_table(spark, tmp_path).compact()
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "table")), *SCHEMA.names
    ) == to_multiset(rows)
    assert len(list_data_files(tmp_path / "table")) == 3


def test_small_batch_does_not_rewrite_large_compacted_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_FOLD_BYTES", 2000)
    table = open_table(spark, tmp_path)
    table.append(create_df(spark, SCHEMA, [(JANUARY, i) for i in range(5000)]), "large")
    table.compact()
    initial_mtimes = get_file_mtimes(tmp_path)
    for value in (-1, -2):
        append_batches(table, [(JANUARY, value)])
        assert table.compact().after[:2] == (2, 5000 - value)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_compaction_removes_superseded_partition_versions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, 1), (APRIL, 1)]))
    for value in (2, 3):
        table.replace(create_df(spark, SCHEMA, [(FEBRUARY, value)]), [APRIL])
    table.compact()
    assert table.superseded_folders() == [] and table.dates() == [
        JANUARY,
        FEBRUARY,
        APRIL,
    ]
    assert (
        to_multiset(table.read()) == to_multiset([(JANUARY, 1), (FEBRUARY, 3)])
        and len(list_data_files(tmp_path)) == 2
    )


def test_lookup_prunes_buckets_before_and_after_compaction(spark, tmp_path):
    table = BucketedAppendTable(
        spark, str(tmp_path), SCHEMA, BucketSpec(["value"], rows=100)
    )
    for batch_id, values in enumerate([range(700), range(700, 850), [5]]):
        table.append(
            create_df(
                spark, SCHEMA, [(JANUARY, value) for value in values] + [(FEBRUARY, 5)]
            ),
            batch_id,
        )
    lookup_df = create_df(spark, SCHEMA, [(JANUARY, 5), (APRIL, 5)])

    result_df = table.read_like(lookup_df)
    assert (
        len(result_df.inputFiles()) == 3
        and to_multiset(result_df)[JANUARY, 5] == 2
        and result_df.count() < 250
    )
    assert to_multiset(table.read_like(lookup_df, but_not=2))[JANUARY, 5] == 1
    table.compact()
    result_df = table.read_like(lookup_df)
    assert (
        len(result_df.inputFiles()) == 1
        and to_multiset(result_df)[JANUARY, 5] == 2
        and result_df.count() < 100
    )
    assert table.read().count() == 854


def test_upserts_match_reference_dict_and_bucket_count_scales_with_data(
    spark, tmp_path
):
    schema = schemas.schema(
        ach_date=schemas.DATE, key=schemas.COUNT, value=schemas.COUNT
    )
    table, rng, expected = (
        BucketedUpsertTable(spark, str(tmp_path), schema, BucketSpec(["key"], rows=40)),
        random.Random(6),
        {},
    )
    for size in (30, 70, 3, 400, 2, 0):
        batch = {(JANUARY, rng.randrange(600)): rng.randrange(99) for _ in range(size)}
        batch |= {(FEBRUARY, None): size} if size else {}
        table.merge(
            create_df(spark, schema, [(*key, value) for key, value in batch.items()]),
            F.max("value").alias("value"),
        )
        expected |= {
            key: max(value, expected.get(key, 0)) for key, value in batch.items()
        }
    table.compact()
    assert to_multiset(table.read()) == to_multiset(
        [(*key, value) for key, value in expected.items()]
    )
    assert {day: len(buckets) for day, buckets in table.current_folders().items()} == {
        JANUARY: 16,
        FEBRUARY: 1,
    }
    assert to_multiset(spark.read.parquet(str(tmp_path)), *schema.names) == to_multiset(
        table.read()
    )
