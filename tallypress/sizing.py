"""Partition sizing that keeps per-task memory constant regardless of feed size.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. A fact row takes about 5 bytes
in Parquet but 200 in a sort or hash table, so with the defaults a task can grow to gigabytes. These context
managers apply to any computation run inside them and restore the session's config on exit.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallypress.session import get_conf_bytes, held_setting

# Per-task targets: fact rows, Parquet split size, and the size up to which AQE coalesces shuffle partitions.
ROWS_PER_TASK = 1_000_000
SPLIT_BYTES = 8 << 20
MERGED_BYTES = 16 << 20

# Number of hash tables Spark keeps when rows are deduplicated within the task they were shuffled to.
DISTINCT_TABLES = 2

# Per-file overhead used when packing files into splits. With Spark's default, two empty files would fill a split.
FILE_OPEN_COST_BYTES = 256 << 10

# Limit on concurrent partition writers per task. On reaching it, Spark falls back to sorting the remaining rows.
MAX_OPEN_FILES = 128


def _cap_byte_conf(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager[None]:
    return held_setting(spark, key, str(min(get_conf_bytes(spark, key), max_bytes)))


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file open cost so that one task can read many small files."""
    return _cap_byte_conf(
        spark, "spark.sql.files.openCostInBytes", FILE_OPEN_COST_BYTES
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per folder."""
    num_tasks = spark.sparkContext.defaultParallelism
    return held_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return the number of shuffle partitions needed for a row count, or the session's setting if that is higher."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / ROWS_PER_TASK),
    )


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for a row count, keeping any finer-grained session settings."""
    if rows <= ROWS_PER_TASK:
        yield
        return
    with (
        held_setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(estimate_shuffle_partitions(spark, rows)),
        ),
        _cap_byte_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_BYTES
        ),
        _cap_byte_conf(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES),
        pack_small_files(spark),
    ):
        yield


def size_shuffle_for_tables(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Apply :func:`tasks_for` to the total row count of the given stored tables. Triggers a count of each."""
    return tasks_for(dfs[0].sparkSession, sum(df.count() for df in dfs))


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so partitioned writes skip the sort by partition columns.

    Spark reads this setting at both planning and execution time. A partitioned write in another thread of the
    same session must therefore also use this context manager, or sort by its partition columns explicitly.
    """
    return held_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )
