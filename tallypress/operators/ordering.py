"""Distributed ranking and row numbering that avoid moving a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.storage.scratch import checkpoint

# Each group's scores are split into this many bands, which are sorted in parallel.
NUM_SCORE_BANDS = 4096

# The low 33 bits of a monotonically increasing id hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], score_col: str, position: Column | None = None
) -> DataFrame:
    """For each distinct score in a group, count the rows with that score, with a lower score, and in total.

    The counts are ``tied``, ``below`` and ``group_size``. ``position`` is an order-preserving mapping of
    scores to [0, 1]; omit it if they are already in that range. Ties are aggregated into one row and
    scores are sorted within bands, so the per-group window only processes band totals.
    """
    band = F.floor(
        (F.col(score_col) if position is None else position) * NUM_SCORE_BANDS
    )
    scores_df = (
        df.groupBy(*keys, score_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("band", band)
    )
    group_window = Window.partitionBy(*keys)
    bands_df = (
        scores_df.groupBy(*keys, "band")
        .agg(F.sum("tied").alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    below_in_band = F.sum("tied").over(
        Window.partitionBy(*keys, "band").orderBy(score_col)
    ) - F.col("tied")
    return (
        scores_df.withColumn("below_in_band", below_in_band)
        .join(bands_df, [*keys, "band"])
        .select(
            *keys,
            score_col,
            "tied",
            (F.col("below_band") + F.col("below_in_band")).alias("below"),
            "group_size",
        )
    )


def with_global_row_number(df: DataFrame, partitions: int) -> DataFrame:
    """Sort by all columns, nulls last, and add a consecutive ``row_no`` starting at 1.

    The result is range-partitioned in sort order. Only partition sizes are collected to the driver.
    """
    sort_cols = [F.col(name).asc_nulls_last() for name in df.columns]
    # Salt with the source partition id so that a heavily duplicated row can span several range partitions.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(partitions, *sort_cols, "_origin")
    sorted_df = checkpoint(
        partitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)
    )
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(partition, 0) for partition in range(partitions)),
        initial=1,
    )
    first_row_no = F.split(F.lit(",".join(map(str, partition_starts))), ",").cast(
        "array<long>"
    )[F.spark_partition_id()]
    row_offset = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    return sorted_df.select((first_row_no + row_offset).alias("row_no"), *df.columns)
