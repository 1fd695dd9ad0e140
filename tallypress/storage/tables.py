"""Parquet tables with atomic, crash-safe updates.

Each update is an ordinary Spark write to a new folder, committed by adding a marker file. An interrupted write
leaves an uncommitted folder that readers ignore. An update never modifies existing files, so it may read
the rows that it replaces. Each table supports only one writer at a time.

Compaction writes another such update, with a manifest of the folders that it replaces. Those folders are retired
only after it commits, so a DataFrame that was read before a compaction must be read again after it.
"""

import json
import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallypress.sizing import limit_listing_parallelism, use_concurrent_writers
from tallypress.sources.literals import create_literal_df
from tallypress.storage import folders

log = logging.getLogger(__name__)

# Number of updates since the last compaction that triggers the next one.
UPDATES_PER_COMPACTION = 24

# Compacted data up to this size is rewritten with new loads. Larger data is rewritten only once they match its size.
SMALL_FOLD_BYTES = 128 << 20

# Partitions of at least PACKED_FROM_ROWS rows are compacted without a shuffle, into files of about ROWS_PER_FILE rows.
PACKED_FROM_ROWS = 200_000
ROWS_PER_FILE = 2_000_000

_MARKER, _NOTE = "_COMMITTED", "_FOLDED"

# Label prefix for compacted updates. It is invalid in a load ID, so the two can't collide.
_COMPACTED_PREFIX = "~"

LoadId = int | str


class StorageStats(NamedTuple):
    """File count, row count and size in bytes of a folder's non-empty data files."""

    files: int = 0
    rows: int = 0
    bytes: int = 0


class CompactionResult(NamedTuple):
    """A table's storage statistics before and after compaction."""

    before: StorageStats
    after: StorageStats


def _sum_stats(stats: Iterable[StorageStats]) -> StorageStats:
    return StorageStats(*map(sum, zip(*stats, strict=True)))


def _parse_update_folder(part: str) -> str:
    return part.partition("/")[0]


def _parse_load_id(part: str) -> str:
    return part.removeprefix("update=").partition(".")[0]


def _is_compacted(part: str) -> bool:
    return _parse_load_id(part).startswith(_COMPACTED_PREFIX)


def date_of(part: str) -> date:
    """Parse the date from a partition path of a table partitioned by ``ach_date``."""
    return date.fromisoformat(part.split("/")[1].removeprefix("ach_date="))


class _Table:
    """Base class for tables. A *part* is the table-relative path of an update or of one of its partition folders."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        divided_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.divided_by = list(divided_by)
        self._written_here: set[str] = set()

    def _committed(self) -> list[str]:
        return [
            _parse_update_folder(marker)
            for marker in folders.glob_relative_paths(
                self.spark, self.path, f"update=*/{_MARKER}"
            )
        ]

    def _parts(self, updates: Iterable[str], depth: int) -> list[str]:
        """List the folders of the given updates, down to ``depth`` partition levels, in sorted order."""
        selected_updates = set(updates)
        partition_globs = [f"{name}=*" for name in self.divided_by[:depth]]
        if not (selected_updates and partition_globs):
            return sorted(selected_updates)
        pattern = "/".join(
            [
                min(selected_updates) if len(selected_updates) == 1 else "update=*",
                *partition_globs,
            ]
        )
        return [
            part
            for part in folders.glob_relative_paths(self.spark, self.path, pattern)
            if _parse_update_folder(part) in selected_updates
        ]

    def _new_update(self, label: str) -> str:
        update = f"update={label}.{uuid.uuid4().hex}"
        self._written_here.add(update)
        return update

    def _write(self, rows: DataFrame, label: str) -> str:
        update = self._new_update(label)
        columns = dict.fromkeys([*self.schema.names, *self.divided_by])
        with use_concurrent_writers(rows.sparkSession):
            rows.select(*columns).write.partitionBy(self.divided_by).parquet(
                f"{self.path}/{update}"
            )
        return update

    def _commit(self, update: str) -> None:
        folders.mark(self.spark, f"{self.path}/{update}/{_MARKER}")

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _read(self, parts: Iterable[str]) -> DataFrame:
        part_list = list(parts)
        return (
            self._scan(part_list).select(self.schema.names)
            if part_list
            else create_literal_df(self.spark, [], self.schema)
        )

    def _packed(self, parts: Iterable[str], num_partitions: int = 2) -> DataFrame:
        """Read and coalesce parts, never to one partition: Spark runs a union of single partitions as one task."""
        return self._read(parts).coalesce(max(num_partitions, 2))

    def _sizes(self, parts: Sequence[str]) -> dict[str, StorageStats]:
        """Return storage statistics per part, read from Parquet footers. All parts must have the same depth."""
        if not parts:
            return {}
        file_path = F.col("_metadata.file_path")
        path_depth = len(self.divided_by) + 2
        file_stats_df = (
            self._scan(parts)
            .select(file_path, "_metadata.file_size")
            .groupBy("file_path", "file_size")
            .count()
        )
        part_col = F.substring_index(
            F.substring_index("file_path", "/", -path_depth),
            "/",
            parts[0].count("/") + 1,
        )
        stats_rows = (
            file_stats_df.groupBy(part_col)
            .agg(F.count("*"), F.sum("count"), F.sum("file_size"))
            .collect()
        )
        return dict.fromkeys(parts, StorageStats()) | {
            unquote(name): StorageStats(*totals) for name, *totals in stats_rows
        }

    def _retire(self, parts: Iterable[str]) -> None:
        """Remove parts from the table: delete those this instance wrote, and move the rest to ``<path>.retired``."""
        retired_folder = f"{self.path}.retired/{uuid.uuid4().hex}"
        for part in parts:
            if _parse_update_folder(part) in self._written_here:
                file_system, hadoop_path = folders.resolve_hadoop_path(
                    self.spark, f"{self.path}/{part}"
                )
                file_system.delete(hadoop_path, True)
            else:
                folders.move(
                    self.spark, f"{self.path}/{part}", f"{retired_folder}/{part}"
                )

    def _retire_all_but(
        self, current_parts: Sequence[str], retained_updates: Sequence[str], depth: int
    ) -> None:
        """Retire superseded parts and uncommitted writes. Safe to interrupt and retry."""
        active_updates = {*map(_parse_update_folder, current_parts), *retained_updates}
        self._retire(
            sorted(
                {*folders.glob_relative_paths(self.spark, self.path, "update=*")}
                - active_updates
            )
        )
        self._retire(sorted({*self._parts(active_updates, depth)} - {*current_parts}))


class _TableSnapshot(NamedTuple):
    """The updates visible to readers, the compacted load IDs, and the parts replaced by the latest compaction."""

    updates: list[str]
    folded_loads: set[str]
    replaced: set[str]

    def unfolded(self, but_not: LoadId | None = None) -> list[str]:
        return [update for update in self.without(but_not) if not _is_compacted(update)]

    def without(self, load: LoadId | None) -> list[str]:
        return [
            update
            for update in self.updates
            if load is None or _parse_load_id(update) != str(load)
        ]


class _CompactableTable(_Table):
    """A table whose updates are incremental and can be merged by compaction."""

    def _contents(self) -> _TableSnapshot:
        updates = self._committed()
        if not (updates and _is_compacted(updates[-1])):
            return _TableSnapshot(updates, set(), set())
        manifest = json.loads(
            folders.read_text_file(self.spark, f"{self.path}/{updates[-1]}/{_NOTE}")
        )
        return _TableSnapshot(
            sorted({*updates} - {*manifest["replaced"]}),
            {*manifest["loads"]},
            {*manifest["replaced"]},
        )

    def _current(
        self, snapshot: _TableSnapshot, updates: Sequence[str], depth: int = 0
    ) -> list[str]:
        # A later compaction may have replaced some of a compacted update's partitions.
        parts = self._parts(updates, max(depth, any(map(_is_compacted, updates))))
        return [
            part
            for part in parts
            if "/".join(part.split("/")[:2]) not in snapshot.replaced
        ]

    def loads(self) -> list[str]:
        """Return the IDs of all committed loads, including compacted ones, sorted lexicographically."""
        snapshot = self._contents()
        return sorted(
            {*map(_parse_load_id, snapshot.unfolded()), *snapshot.folded_loads}
        )

    def compact(self, but_not: LoadId | None = None) -> CompactionResult:
        """Compact all loads except ``but_not`` into files sized by data volume. Readers see the same rows.

        Partitions without a new load are not rewritten. An interruption at any point leaves the table consistent,
        and the next compaction finishes the work. A compacted load is still recognised if it is redelivered.
        """
        self._retire_replaced()
        snapshot = self._contents()
        stats = self._sizes(self._current(snapshot, snapshot.updates, 1))
        pending_updates = snapshot.unfolded(but_not)
        if not pending_updates:
            return CompactionResult(
                _sum_stats(stats.values()), _sum_stats(stats.values())
            )

        selected_parts = {
            part: stats[part]
            for part in _select_parts_to_compact(stats, {*pending_updates})
        }
        compaction_no = (
            max(
                (
                    int(_parse_load_id(update)[1:])
                    for update in snapshot.updates
                    if _is_compacted(update)
                ),
                default=0,
            )
            + 1
        )
        compacted_update = self._write(
            self._folded(selected_parts), f"{_COMPACTED_PREFIX}{compaction_no:09d}"
        )
        manifest = {
            "loads": sorted(
                {*snapshot.folded_loads, *map(_parse_load_id, pending_updates)}
            ),
            "replaced": [*pending_updates, *selected_parts],
        }
        folders.write_note(
            self.spark, f"{self.path}/{compacted_update}/{_NOTE}", json.dumps(manifest)
        )
        self._commit(compacted_update)
        self._retire_replaced()

        stats_after = {
            part: stats[part] for part in stats.keys() - selected_parts
        } | self._sizes(self._parts([compacted_update], 1))
        result = CompactionResult(
            _sum_stats(stats.values()), _sum_stats(stats_after.values())
        )
        log.info(
            "Folded %d loads of %s from %s to %s",
            len(pending_updates),
            self.path,
            *result,
        )
        return result

    def compact_if_due(self, but_not: LoadId | None = None) -> None:
        """Run :meth:`compact` once enough loads accumulate. Streams exclude their last batch, which may be replayed."""
        if len(self._contents().unfolded(but_not)) >= UPDATES_PER_COMPACTION:
            self.compact(but_not)

    def _folded(self, part_stats: dict[str, StorageStats]) -> DataFrame:
        """Coalesce large partitions and rebalance small ones. Stored rows are already partitioned."""
        parts_by_partition = defaultdict(list)
        coalesced_dfs = []
        small_parts = []
        for part in part_stats:
            parts_by_partition[part.partition("/")[2]].append(part)
        for parts in parts_by_partition.values():
            if (
                row_count := sum(part_stats[part].rows for part in parts)
            ) >= PACKED_FROM_ROWS and self.divided_by:
                coalesced_dfs.append(
                    self._packed(parts, math.ceil(row_count / ROWS_PER_FILE))
                )
            else:
                small_parts += parts
        return reduce(
            DataFrame.union,
            [
                *coalesced_dfs,
                self._read(small_parts).hint("rebalance", *self.divided_by),
            ],
        )

    def _retire_replaced(self) -> None:
        snapshot = self._contents()
        current_parts = self._current(snapshot, snapshot.updates, 1)
        self._retire_all_but(
            current_parts, [*snapshot.unfolded(), *snapshot.updates[-1:]], 1
        )


def _select_parts_to_compact(
    part_stats: dict[str, StorageStats], loads: set[str]
) -> list[str]:
    """Select the loads' parts, plus compacted parts in the same partitions that are small or no larger than the selection.

    This limits write amplification: a compacted part is rewritten only when it is small or about to double.
    """
    parts_by_partition = defaultdict(list)
    selected_parts = []
    for part in sorted(part_stats, key=lambda part: part_stats[part].bytes):
        parts_by_partition[part.partition("/")[2]].append(part)
    for parts in parts_by_partition.values():
        parts_to_merge = [part for part in parts if _parse_update_folder(part) in loads]
        for compacted_part in filter(_is_compacted, parts if parts_to_merge else []):
            if part_stats[compacted_part].bytes <= max(
                SMALL_FOLD_BYTES, sum(part_stats[part].bytes for part in parts_to_merge)
            ):
                parts_to_merge.append(compacted_part)
        selected_parts += parts_to_merge
    return selected_parts


def _format_load_id(load: LoadId) -> str:
    if not re.fullmatch(r"[\w-]+", str(load), re.ASCII):
        raise ValueError(
            f"A load's name may hold only letters, digits, _ and -: {load!r}"
        )
    return str(load)


class AppendTable(_CompactableTable):
    """An append-only table in which each load is written atomically and at most once."""

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Append rows unless ``load`` is already committed. A load ID is a number or a name like ``2025-03``."""
        if load is None or _format_load_id(load) not in self.loads():
            self._commit(self._write(rows, "" if load is None else str(load)))

    def append_backlog(self, rows: DataFrame, load_column: str) -> None:
        """:meth:`append` multiple loads in one pass. ``load_column`` holds each row's load ID and must not be null."""
        load_id_col = F.coalesce(
            F.col(load_column).cast("string"), F.raise_error(f"{load_column} is null")
        )
        staging_folder = self._new_update("")
        existing_loads = {*self.loads()}
        rebalanced_df = rows.select(
            load_id_col.alias("_load"), *self.schema.names
        ).hint("rebalance", "_load", *self.divided_by)
        sorted_df = rebalanced_df.sortWithinPartitions("_load", *self.divided_by)
        sorted_df.write.partitionBy("_load", *self.divided_by).parquet(
            f"{self.path}/{staging_folder}"
        )
        for folder in folders.glob_relative_paths(
            self.spark, f"{self.path}/{staging_folder}", "_load=*"
        ):
            if (
                load := _format_load_id(folder.removeprefix("_load="))
            ) not in existing_loads:
                update = self._new_update(load)
                folders.move(
                    self.spark,
                    f"{self.path}/{staging_folder}/{folder}",
                    f"{self.path}/{update}",
                )
                self._commit(update)
        self._retire([staging_folder])

    def read(self, load: LoadId | None = None) -> DataFrame:
        """Read all rows, or only those of the given load."""
        return self._read(self._of_loads(None if load is None else [load]))

    def read_loads(self, loads: Iterable[LoadId]) -> DataFrame:
        """Read the given loads. Raise ``LookupError`` for a compacted load, whose rows can no longer be identified."""
        return self._read(self._of_loads(loads))

    def has_folded(self, loads: Iterable[LoadId]) -> bool:
        """Return whether any of the given loads has been compacted."""
        return not self._contents().folded_loads.isdisjoint(map(str, loads))

    def read_dates(
        self, dates: Iterable[date], loads: Iterable[LoadId] | None = None
    ) -> DataFrame:
        """Read the given ``ach_date`` partitions, optionally restricted to ``loads``. No other files are listed."""
        requested_dates = set(dates)
        return self._read(
            part
            for part in self._of_loads(loads, 1)
            if date_of(part) in requested_dates
        )

    def dates(self, load: LoadId | None = None) -> list[date]:
        """List the ``ach_date`` partitions of the table or of one load, without reading any rows."""
        return sorted(
            {*map(date_of, self._of_loads(None if load is None else [load], 1))}
        )

    def _of_loads(self, loads: Iterable[LoadId] | None, depth: int = 0) -> list[str]:
        snapshot = self._contents()
        if loads is None:
            return self._current(snapshot, snapshot.updates, depth)
        requested_loads = {*map(_format_load_id, loads)}
        if compacted_loads := sorted(requested_loads & snapshot.folded_loads):
            raise LookupError(
                f"These loads of {self.path} have been folded: {', '.join(compacted_loads)}"
            )
        return self._current(
            snapshot,
            [
                update
                for update in snapshot.updates
                if _parse_load_id(update) in requested_loads
            ],
            depth,
        )


class KeyedTable(_CompactableTable):
    """A merge-on-read table with one row per key. Each numbered batch writes only the rows that it changed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField("batch_no", LongType())])
        )
        self.keys, self.columns = list(keys), schema.names

    def upsert(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert rows, superseding those with the same key from lower-numbered batches."""
        self._commit(
            self._write(
                rows.withColumn("batch_no", F.lit(batch_no).cast("long")), str(batch_no)
            )
        )
        self.compact_if_due()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._contents().updates).select(self.columns)

    def _newest(self, updates: Sequence[str]) -> DataFrame:
        df = self._read(updates)
        non_key_columns = [name for name in self.schema.names if name not in self.keys]
        if len(updates) < 2:
            return df
        return df.groupBy(self.keys).agg(
            *(F.max_by(name, "batch_no").alias(name) for name in non_key_columns)
        )

    def _folded(self, part_stats: dict[str, StorageStats]) -> DataFrame:
        return self._newest(list(part_stats))


class VersionedTable(_Table):
    """A table in which each numbered update overwrites a subset of the partitions."""

    def _current(self) -> list[str]:
        latest_by_partition = {
            part.partition("/")[2]: part
            for part in self._parts(self._committed(), len(self.divided_by))
        }
        return list(latest_by_partition.values())

    def _write_next(self, rows: DataFrame) -> str:
        return self._write(
            rows,
            f"{max(map(int, map(_parse_load_id, self._committed())), default=0) + 1:09d}",
        )

    def dates(self) -> list[date]:
        """List the stored partition dates, including those of empty partitions."""
        return sorted({*map(date_of, self._current())})

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for all dates, or only for the given ones."""
        requested_dates = None if dates is None else set(dates)
        return self._read(
            part
            for part in self._current()
            if requested_dates is None or date_of(part) in requested_dates
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that hold superseded partition versions."""
        return sorted(
            {*self._parts(self._committed(), len(self.divided_by))} - {*self._current()}
        )

    def compact(self) -> None:
        """Retire superseded partition versions so that reads no longer list them. No data is rewritten."""
        self._retire_all_but(
            self._current(), self._committed()[-1:], len(self.divided_by)
        )

    def compact_if_due(self) -> None:
        """Run :meth:`compact` every ``UPDATES_PER_COMPACTION`` updates."""
        if any(
            int(_parse_load_id(latest_update)) % UPDATES_PER_COMPACTION == 0
            for latest_update in self._committed()[-1:]
        ):
            self.compact()


class DatePartitionedTable(VersionedTable):
    """A table partitioned by ``ach_date`` that can overwrite multiple partitions atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, divided_by=["ach_date"])

    def replace(self, rows: DataFrame, dates: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and empty any of ``dates`` that have no rows."""
        update = self._write_next(rows)
        for day in dates:
            folders.create(
                self.spark, f"{self.path}/{update}/ach_date={day.isoformat()}"
            )
        self._commit(update)

    def current_folders(self) -> dict[date, str]:
        """Map each date to its current partition folder, relative to the table path."""
        return {date_of(part): part for part in self._current()}
