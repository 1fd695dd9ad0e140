"""Skew-tolerant group aggregates, for data where a single key may account for a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.operators.joins import equi_join


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregates: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function, without moving a whole group to one task.

    Each aggregate is ``(F.min | F.max | F.sum, column)``. Groups are salted with a hash of ``salt_col``, the partial
    aggregates are merged, and the totals are joined back on the keys and the salt. Keys must not be null.
    """
    salted = df.withColumn(
        "_cell", F.pmod(F.xxhash64(salt_col), F.lit(get_shuffle_partitions(df)))
    )
    partials = salted.groupBy(*keys, "_cell").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return equi_join(salted, totals, [*keys, "_cell"]).drop("_cell")
