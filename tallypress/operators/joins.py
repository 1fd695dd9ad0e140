"""Join helpers that handle skewed keys and lookups too large to broadcast."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.evaluation import unique_column_name
from tallypress.schemas import COUNT, INTEGER, schema
from tallypress.session import get_conf_bytes, held_setting
from tallypress.sources.literals import create_literal_df
from tallypress.storage.scratch import materialise

# Reference tables up to this size are broadcast even when automatic broadcast joins are disabled.
MAX_REFERENCE_BROADCAST_BYTES = 1 << 20

# Reference lists up to this length are inlined into the plan as literals instead of being joined.
MAX_INLINE_ROWS = 200

# Keys are counted in this many hash buckets, which bounds both the aggregation size and the list of hot buckets.
NUM_KEY_BUCKETS = 16_384

# Use a shuffled hash join if no lookup partition exceeds this size at runtime, and a sort-merge join otherwise.
MAX_HASH_JOIN_BYTES = 16 << 20


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate. It is read from the JVM plan, as PySpark only exposes it as text."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return get_conf_bytes(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold")


def broadcast_if_small(reference_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a reference table if it is small enough. Larger tables use a shuffle join."""
    can_broadcast = _estimate_size_bytes(reference_df) <= max(
        MAX_REFERENCE_BROADCAST_BYTES, _get_broadcast_threshold(reference_df)
    )
    return F.broadcast(reference_df) if can_broadcast else reference_df


def equi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on same-named keys, keeping the left side's key columns and column order.

    ``nulls_match`` makes the key comparison null-safe, and ``condition`` is an additional join predicate.
    If the left side is ``partitioned_by`` a subset of the keys, the right side is repartitioned to match.
    """
    key_aliases = {
        key: unique_column_name(rows, f"other_{index}")
        for index, key in enumerate(keys)
    }
    predicates = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    other = other.withColumnsRenamed(key_aliases)
    if partitioned_by:
        other = other.repartition(*(key_aliases[key] for key in partitioned_by))
    return rows.join(other, reduce(and_, predicates), how).drop(*key_aliases.values())


def with_lookup_flag(rows: DataFrame, flag_col: str, lookup_df: DataFrame) -> DataFrame:
    """Add ``flag_col``, which is true if the row matches ``lookup_df`` on all lookup columns. Nulls never match.

    A small lookup is inlined as a predicate, which Catalyst can push down ahead of other per-row work.
    """
    keys = lookup_df.columns
    non_null_df = lookup_df.dropna()
    entries = non_null_df.take(MAX_INLINE_ROWS + 1)
    if len(entries) > MAX_INLINE_ROWS:
        flags_df = broadcast_if_small(
            non_null_df.distinct().withColumn(flag_col, F.lit(True))
        )
        return equi_join(rows, flags_df, keys, "left").fillna(False, [flag_col])
    if len(keys) == 1:
        is_match = F.col(keys[0]).isin(sorted({code for (code,) in entries}))
    else:
        predicates = (
            reduce(and_, (F.col(key) == entry[key] for key in keys))
            for entry in sorted(set(entries))
        )
        is_match = reduce(or_, predicates, F.lit(False))
    return rows.withColumn(flag_col, is_match.eqNullSafe(True))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
    skew_source_df: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`equi_join` (inner, left, semi or anti) to skewed rows and a lookup that grows with the data.

    The lookup is broadcast only if it is within ``spark.sql.autoBroadcastJoinThreshold``. If the
    optimiser's estimate exceeds that, the lookup is materialised to get its actual size. If it is still
    too large, both sides are shuffled and hot keys are salted across as many tasks as they need.
    Hot keys are detected by counting ``rows``, or ``skew_source_df`` if given as a cheaper input to scan.
    """
    threshold = _get_broadcast_threshold(rows)
    if 0 <= threshold < _estimate_size_bytes(lookup_df):
        lookup_df = materialise(lookup_df, "lookup")
    if _estimate_size_bytes(lookup_df) <= threshold:
        return equi_join(
            rows,
            F.broadcast(lookup_df),
            keys,
            how,
            nulls_match=nulls_match,
            condition=condition,
        )

    salter = KeySalter(
        rows if skew_source_df is None else skew_source_df,
        keys,
        unique_column_name(rows, "salt"),
    )
    # Salt by partition ID: it is stable across task retries and, unlike a row hash, can separate duplicate rows.
    salted_df = salter.spread(rows, F.spark_partition_id())
    return salter.join(
        salted_df, lookup_df, how, nulls_match=nulls_match, condition=condition
    ).drop(salter.salt)


def hash_key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's keys. Keys are hashed as strings, so their types may differ between sides."""
    return F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), F.lit(NUM_KEY_BUCKETS)
    )


def find_skewed_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each key bucket that would overload a task to the number of splits it needs."""
    bucket_counts = dict(rows.groupBy(hash_key_bucket(keys)).count().collect())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A split is at least eight average buckets, so replication grows a uniform lookup by at most an eighth.
    rows_per_split = sum(bucket_counts.values()) / min(
        4 * num_partitions, NUM_KEY_BUCKETS // 8
    )
    return {
        bucket: math.ceil(count / rows_per_split)
        for bucket, count in bucket_counts.items()
        if count > rows_per_split
    }


class KeySalter:
    """Detect hot keys with a single count and add a salt column that distributes them across tasks.

    Rows partitioned by ``columns`` can go through any number of :meth:`join` calls, and aggregations that
    group by those columns, without another shuffle. No salt column is added if there are no hot keys.
    ``split_factor`` multiplies the salts per hot key, at the cost of replicating its lookup rows by the same factor.
    """

    def __init__(
        self,
        skew_source_df: DataFrame,
        keys: Sequence[str],
        salt: str = "_salt",
        split_factor: int = 1,
    ):
        self._keys, self.salt = list(keys), salt
        self._hot = {
            bucket: num_salts * split_factor
            for bucket, num_salts in find_skewed_buckets(skew_source_df, keys).items()
        }
        self.columns = [*keys, salt] if self._hot else list(keys)

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if not self._hot:
            return df
        bucket_col = unique_column_name(df, "bucket")
        num_salts_col = unique_column_name(df, "ways")
        hot_buckets_df = create_literal_df(
            df.sparkSession,
            self._hot.items(),
            schema(**{bucket_col: COUNT, num_salts_col: INTEGER}),
        )
        joined_df = df.join(
            F.broadcast(hot_buckets_df),
            hash_key_bucket(self._keys) == F.col(bucket_col),
            "left",
        )
        return joined_df.withColumn(
            self.salt, salt_fn(F.coalesce(num_salts_col, F.lit(1)))
        ).drop(bucket_col, num_salts_col)

    def spread(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        """Salt the rows of hot keys using an integer expression."""
        return self._salted(
            rows, lambda num_salts: F.coalesce(F.pmod(salt_expr, num_salts), F.lit(0))
        )

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        return self._salted(
            lookup_df, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner", **options
    ) -> DataFrame:
        """Apply :func:`equi_join` to salted rows and a lookup, replicating the lookup's hot keys once per salt."""
        return equi_join(
            salted_df, self._copied(lookup_df), self.columns, how, **options
        )

    def join_in_place(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Like :meth:`join`, but within :func:`co_partitioning` only the lookup is shuffled, even with ``extra_keys``.

        The lookup is repartitioned to match the rows. Otherwise Spark might reuse the lookup's own
        partitioning and ignore the salt.
        """
        keys = [*self.columns, *extra_keys]
        return equi_join(
            partitioned_df,
            self._copied(lookup_df),
            keys,
            how,
            partitioned_by=self.columns,
            **options,
        )


@contextmanager
def co_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark join without a shuffle if both sides are partitioned by the same subset of the keys.

    Lookups of up to ``MAX_HASH_JOIN_BYTES`` per partition are hash joined, so the large side is streamed unsorted.
    """
    with (
        held_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
        held_setting(
            spark,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            str(MAX_HASH_JOIN_BYTES),
        ),
        # AQE applies that threshold only if the advisory size for coalescing partitions doesn't exceed it.
        held_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(MAX_HASH_JOIN_BYTES),
        ),
    ):
        yield
