"""Tables partitioned by date and hash-bucketed by key, so that a small load only reads a few buckets.

Each date's bucket count is a power of two, chosen from its row count. With ``n`` buckets, a key's bucket ID is
``n + hash mod n``, so the ID also encodes the bucket count. For example, the partition
``ach_date=2025-01-31/bucket=13`` holds the keys where ``hash mod 8 == 5``.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypress.functions.dates import date_literal
from tallypress.operators.feeds import filter_by_dates
from tallypress.operators.sieve import KeyBitmapFilter
from tallypress.storage.scratch import step_scratch
from tallypress.storage.tables import (
    AppendTable,
    VersionedTable,
    LoadId,
    StorageStats,
    date_of,
)

ROWS_PER_BUCKET = 2_000_000

# A merge copies a bucket without a shuffle if it has at least _COPIED_FROM times as many stored rows as incoming rows.
# Copied buckets with _FILES_PER_BUCKET or more files are compacted to keep the file count bounded.
_COPIED_FROM, _FILES_PER_BUCKET = 16, 4

# Number of buckets per date.
BucketCounts = dict[date, int]


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])


def _parse_bucket_count(part: str) -> int:
    return 1 << _parse_bucket_id(part).bit_length() - 1


def _get_max_bucket_counts(parts: Iterable[str]) -> BucketCounts:
    return {
        date_of(part): _parse_bucket_count(part)
        for part in sorted(parts, key=_parse_bucket_count)
    }


@dataclass(frozen=True)
class BucketSpec:
    """The key columns used to bucket rows within an ``ach_date``, and the target number of rows per bucket."""

    keys: Sequence[str]
    rows: int = ROWS_PER_BUCKET

    def needed_for(self, row_count: int) -> int:
        """Return the smallest power-of-two bucket count that fits ``row_count`` rows."""
        return 1 << (max(row_count - 1, 0) // self.rows).bit_length()

    def numbered(self, df: DataFrame, bucket_counts: BucketCounts) -> DataFrame:
        """Add the ``bucket`` column. Dates missing from ``bucket_counts`` default to a single bucket."""
        map_args = [
            column
            for day, count in bucket_counts.items()
            if count > 1
            for column in (date_literal(day), F.lit(count))
        ]
        num_buckets = (
            F.coalesce(F.try_element_at(F.create_map(*map_args), "ach_date"), F.lit(1))
            if map_args
            else F.lit(1)
        )
        return df.withColumn(
            "bucket",
            (num_buckets + F.pmod(F.xxhash64(*self.keys), num_buckets)).cast("int"),
        )

    def tally(
        self, df: DataFrame, bucket_counts: BucketCounts
    ) -> dict[tuple[date, int], int]:
        """Count rows per date and bucket."""
        row_counts = (
            self.numbered(df, bucket_counts)
            .groupBy("ach_date", "bucket")
            .count()
            .collect()
        )
        return {(day, bucket): count for day, bucket, count in row_counts}


class BucketedAppendTable(AppendTable):
    """An :class:`AppendTable` that supports lookups by key. Each load is bucketed according to its own row count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_spec: BucketSpec,
    ):
        super().__init__(spark, path, schema, divided_by=["ach_date", "bucket"])
        self.buckets = bucket_spec

    def append(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        sized_like: DataFrame | None = None,
    ) -> None:
        """Append a load idempotently.

        Buckets are sized by counting ``df``. Pass ``sized_like`` to count a cheaper DataFrame instead.
        """
        row_counts = (
            (df if sized_like is None else sized_like)
            .groupBy("ach_date")
            .count()
            .collect()
        )
        super().append(self._in_buckets(df.to(self.schema), dict(row_counts)), load_id)

    def read_like(self, keys_df: DataFrame, but_not: LoadId | None = None) -> DataFrame:
        """Read only the buckets that the keys in ``keys_df`` hash to, optionally excluding the load ``but_not``."""
        contents = self._contents()
        parts = self._current(contents, contents.without(but_not), 2)
        matching_buckets = {
            (day, (1 << bits) + bucket % (1 << bits))
            for day, bucket in self.buckets.tally(
                keys_df.to(self.schema), _get_max_bucket_counts(parts)
            )
            for bits in range(bucket.bit_length())
        }
        return self._read(
            part
            for part in parts
            if (date_of(part), _parse_bucket_id(part)) in matching_buckets
        )

    def _in_buckets(
        self, df: DataFrame, row_counts: dict[date, int], gathered: bool = False
    ) -> DataFrame:
        bucket_counts = {
            day: self.buckets.needed_for(row_count)
            for day, row_count in row_counts.items()
        }
        bucketed_df = self.buckets.numbered(df, bucket_counts)
        return (
            bucketed_df.hint("rebalance", *self.divided_by)
            if gathered or {*bucket_counts.values()} - {1}
            else bucketed_df
        )

    def _folded(self, part_stats: dict[str, StorageStats]) -> DataFrame:
        row_counts = Counter()
        for part, stats in part_stats.items():
            row_counts[date_of(part)] += stats.rows
        return self._in_buckets(self._read(part_stats), row_counts, gathered=True)


class BucketedUpsertTable(VersionedTable):
    """A table with one row per ``ach_date`` and key. A merge reads and rewrites only the buckets its keys hash to."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_spec: BucketSpec,
    ):
        super().__init__(spark, path, schema, divided_by=["ach_date", "bucket"])
        self.buckets = bucket_spec

    def _current(self) -> list[str]:
        """Return the current partitions, keeping only those with each date's highest bucket count.

        Rebucketing rewrites the whole date, which supersedes all of its coarser buckets.
        """
        parts = super()._current()
        bucket_counts = _get_max_bucket_counts(parts)
        return [
            part
            for part in parts
            if _parse_bucket_count(part) == bucket_counts[date_of(part)]
        ]

    def current_folders(self) -> dict[date, list[str]]:
        """Return each date's current bucket folders, relative to the table path."""
        folders_by_date = defaultdict(list)
        for part in sorted(self._current(), key=_parse_bucket_id):
            folders_by_date[date_of(part)].append(part)
        return dict(folders_by_date)

    def merge(self, updates_df: DataFrame, *agg_exprs: Column) -> None:
        """Atomically upsert ``updates_df``, which must be materialised and have one row per key.

        ``agg_exprs`` are the aggregates that combine an existing row with an incoming one. A date is rebucketed when
        one of its buckets exceeds twice the target size, so it is only fully rewritten each time it doubles.
        """
        updates_df = updates_df.to(self.schema)
        parts = self._current()
        bucket_counts = _get_max_bucket_counts(parts)
        incoming_counts = self.buckets.tally(updates_df, bucket_counts)
        affected_parts = {
            bucket_key: part
            for part in parts
            if (bucket_key := (date_of(part), _parse_bucket_id(part)))
            in incoming_counts
        }
        part_stats = self._sizes(list(affected_parts.values()))

        new_bucket_counts, copy_parts = {}, {}
        for (day, bucket), incoming_count in incoming_counts.items():
            existing_stats = part_stats.get(
                affected_parts.get((day, bucket)), StorageStats()
            )
            if (
                growth_factor := self.buckets.needed_for(
                    max(existing_stats.rows, incoming_count)
                )
            ) > (2 if day in bucket_counts else 1):
                new_bucket_counts[day] = max(
                    new_bucket_counts.get(day, 1),
                    bucket_counts.get(day, 1) * growth_factor,
                )
            elif existing_stats.rows >= _COPIED_FROM * incoming_count:
                copy_parts[affected_parts[day, bucket]] = existing_stats
        rebucket_parts = {part for part in parts if date_of(part) in new_bucket_counts}
        copy_parts = {
            part: stats
            for part, stats in sorted(copy_parts.items())
            if part not in rebucket_parts
        }

        with step_scratch():
            shuffle_parts = sorted(
                {*affected_parts.values(), *rebucket_parts} - {*copy_parts}
            )
            merged_df = self._merged(
                updates_df,
                shuffle_parts,
                copy_parts,
                bucket_counts | new_bucket_counts,
                agg_exprs,
            )
            self._commit(self._write_next(merged_df))
        self.compact_if_due()

    def _merged(
        self,
        updates_df: DataFrame,
        shuffle_parts: list[str],
        copy_parts: dict[str, StorageStats],
        bucket_counts: BucketCounts,
        agg_exprs: Sequence[Column],
    ) -> DataFrame:
        def aggregate_by_key(df: DataFrame) -> DataFrame:
            repartitioned_df = self.buckets.numbered(df, bucket_counts).repartition(
                *self.divided_by
            )
            return repartitioned_df.groupBy(*self.divided_by, *self.buckets.keys).agg(
                *agg_exprs
            )

        combined_df = updates_df.union(self._read(shuffle_parts))
        merge_key = F.struct("ach_date", *self.buckets.keys)
        if not copy_parts:
            return aggregate_by_key(combined_df)
        # Build the filter from the copied dates only. Most incoming rows belong to the latest date, and their
        # keys would just saturate the bitmap and cause more false positives.
        key_filter = KeyBitmapFilter(
            filter_by_dates(updates_df, {*map(date_of, copy_parts)}), merge_key
        )
        fragmented_parts = [
            part
            for part, stats in copy_parts.items()
            if stats.files >= _FILES_PER_BUCKET
        ]
        compacted_dfs = (self._packed([part]) for part in fragmented_parts)
        candidate_df, _ = key_filter.split(self._read(copy_parts), merge_key)
        _, unchanged_df = key_filter.split(
            reduce(
                DataFrame.union,
                compacted_dfs,
                self._read(sorted({*copy_parts} - {*fragmented_parts})),
            ),
            merge_key,
        )
        return aggregate_by_key(combined_df.union(candidate_df)).unionByName(
            self.buckets.numbered(unchanged_df, bucket_counts)
        )
