"""Tests for joins and ordering under data skew, where one key holds a third of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from tallypress.operators.conform import conform
from tallypress.operators.joins import (
    broadcast_if_small,
    join_lookup,
    equi_join,
    with_lookup_flag,
)
from tallypress.operators.ordering import with_global_row_number, compute_rank_counts
from tallypress.reports.versions import resubmission_revisions
from tallypress.sources.tables import TableReader
from tests.builders import to_multiset, create_df
from tests.comparison import connect

NUM_ROWS = 30_000


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 2000)
    return spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))


def lookup_df(spark):
    key = F.nullif(F.col("id") % 1500, F.lit(7))
    return spark.range(1600).select(
        key.cast("int").alias("key"), F.col("id").alias("found")
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def shuffles_only(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("inner", False), ("left", True), ("left_semi", False), ("left_anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, shuffles_only, how, nulls_match):
    salted_df = join_lookup(
        skewed_df(spark), lookup_df(spark), ["key"], how, nulls_match=nulls_match
    )
    assert to_multiset(salted_df) == to_multiset(
        equi_join(
            skewed_df(spark), lookup_df(spark), ["key"], how, nulls_match=nulls_match
        )
    )


def test_salting_spreads_hot_key_across_partitions(spark, shuffles_only):
    assert (
        get_max_partition_fraction(
            equi_join(skewed_df(spark), lookup_df(spark), ["key"], "left_semi")
        )
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            join_lookup(skewed_df(spark), lookup_df(spark), ["key"], "left_semi")
        )
        < 1 / 6
    )


def test_only_small_tables_are_broadcast(spark, capsys):
    large_df = spark.range(10**10).select(F.col("id").alias("key"))
    assert "BroadcastHashJoin" in plan(
        join_lookup(large_df, lookup_df(spark), ["key"], "left"), capsys
    )
    assert "Broadcast" not in plan(
        equi_join(large_df, broadcast_if_small(large_df), ["key"], "left"), capsys
    )


@pytest.mark.parametrize("length", [0, 3, 200, 300])
def test_lookup_flag_is_the_same_for_inlined_and_joined_lookups(spark, length):
    entries = [(f"a{i}", f"b{i % 2}") for i in range(length)] + [(None, "b0")]
    rows = [
        (a, b) for a in ("a0", "a1", "a299", "other", None) for b in ("b0", "b1", None)
    ]
    df = create_df(spark, "a string, b string", rows)
    entries_df = create_df(spark, "a string, b string", entries)
    non_null_entries = [entry for entry in entries if None not in entry]
    assert to_multiset(with_lookup_flag(df, "flag", entries_df)) == to_multiset(
        [(*row, row in non_null_entries) for row in rows]
    )
    assert to_multiset(
        with_lookup_flag(df, "flag", entries_df.select("a"))
    ) == to_multiset([(*row, row[0] in dict(non_null_entries)) for row in rows])


def test_conform_pushes_down_filters_and_prunes_columns(spark, small_dir, capsys):
    conform(
        *TableReader(spark, small_dir).read("submissions", "org_register", "field_map")
    ).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (
        "IsNotNull(value)" in plan_text
        and "EqualNullSafe(last_submission,Y)" in plan_text
    )
    assert "EqualNullSafe(prescribing_setting,4)" in plan_text
    assert "submit_date" not in plan_text and "open_date" not in plan_text


def test_global_row_number_spreads_duplicates_across_partitions(spark):
    numbered_df = with_global_row_number(skewed_df(spark), partitions=16)
    keys = [key for (key,) in skewed_df(spark).collect()]
    sorted_keys = sorted(keys, key=lambda key: (key is None, key or 0))
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted_keys, start=1)
    )
    assert get_max_partition_fraction(numbered_df) < 1 / 6


def test_rank_counts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("ab"),
            rng.choice([0.0, 1.0, 0.5, 0.5 + rng.random() / 1e5, rng.random()]),
        )
        for _ in range(400)
    ]
    expected = {
        (
            group,
            score,
            rows.count((group, score)),
            sum(g == group and s < score for g, s in rows),
            sum(g == group for g, _ in rows),
        )
        for group, score in rows
    }
    assert to_multiset(
        compute_rank_counts(
            create_df(spark, "team string, score double", rows), ["team"], "score"
        )
    ) == to_multiset(list(expected))
