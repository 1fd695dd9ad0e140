"""Ingest CSV files into landing tables as they arrive, exactly once."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.concurrency import together
from tallypress.functions.dates import date_literal
from tallypress.schemas import COUNT, DATE, FRACTION, TEXT, TIME, schema
from tallypress.sources import drop_files
from tallypress.sources.input_folder import judge_files, waiting_files
from tallypress.sources.tables import create_file_stream_reader
from tallypress.storage import folders, raw_files
from tallypress.storage.archive import archive_files, repeats_folder
from tallypress.storage.scratch import materialise, create_temporary_folder
from tallypress.storage.tables import AppendTable
from tallypress.streaming.runner import process_available_batches

# Columns that distinguish deliveries with the same file name. Only files from an input folder have a run date.
_ARRIVAL_TYPES = {"landed_at": TIME, "run_date": DATE}
_RECORD_TYPES = dict.fromkeys(drop_files.COLUMNS, TEXT) | {
    "ach_date": DATE,
    "value": COUNT,
}

RECORDS_SCHEMA = schema(file_name=TEXT, layout=TEXT, **_RECORD_TYPES, **_ARRIVAL_TYPES)
WEIGHTED_RECORDS_SCHEMA = schema(
    file_name=TEXT, layout=TEXT, **_RECORD_TYPES | {"value": FRACTION}, **_ARRIVAL_TYPES
)
REJECTED_RECORDS_SCHEMA = schema(
    file_name=TEXT, record_no=COUNT, reason=TEXT, record=TEXT, **_ARRIVAL_TYPES
)
FILES_SCHEMA = schema(
    file_name=TEXT, layout=TEXT, missing_headings=TEXT, **_ARRIVAL_TYPES, batch_no=COUNT
)
CLAIMED_FILES_SCHEMA = schema(
    path=TEXT, file_name=TEXT, byte_count=COUNT, **_ARRIVAL_TYPES
)

_ARCHIVED_MARKER = "_ARCHIVED"


class FileClaim(NamedTuple):
    """Identifies the files that one job invocation moved out of the input folder."""

    number: int
    run_date: date

    def __str__(self) -> str:
        return f"{self.number:09d}_{self.run_date.isoformat()}"


class LandingTables:
    """Landing tables for valid records (partitioned by reporting date), rejected records and file validation results.

    With ``fractional``, values may be weighted counts and are stored as exact decimals. The setting is fixed per folder.
    """

    def __init__(self, spark: SparkSession, folder: str, fractional: bool = False):
        table_specs = {
            False: ("records", RECORDS_SCHEMA),
            True: ("weighted_records", WEIGHTED_RECORDS_SCHEMA),
        }
        (table_name, records_schema), (conflicting_table_name, _) = (
            table_specs[fractional],
            table_specs[not fractional],
        )
        if folders.exists(spark, f"{folder}/{conflicting_table_name}"):
            raise ValueError(
                f"{folder} has been filled with fractional = {not fractional}, which can't be changed"
            )
        self.spark = spark
        self.folder = folder
        self.fractional = fractional
        self._manifests = f"{folder}/claims"
        self.records = AppendTable(
            spark, f"{folder}/{table_name}", records_schema, divided_by=["ach_date"]
        )
        self.rejected_records = AppendTable(
            spark, f"{folder}/rejected_records", REJECTED_RECORDS_SCHEMA
        )
        self.files = AppendTable(spark, f"{folder}/files", FILES_SCHEMA)
        self.archive = AppendTable(spark, f"{folder}/archive", schemas.DROP_FILES)

    def land(self, files_df: DataFrame) -> None:
        """Ingest a stream of ``file_name``, ``landed_at`` and ``content``, then append it to the ``archive`` table."""

        def land_and_archive(batch_df: DataFrame, batch_no: int) -> None:
            undated_df = batch_df.withColumn("run_date", F.lit(None).cast("date"))
            self._land_batch(
                drop_files.judged_records(
                    undated_df, *_ARRIVAL_TYPES, fractional=self.fractional
                ),
                batch_no,
            )
            self.archive.append(batch_df, batch_no)

        process_available_batches(files_df, self.folder, land_and_archive)

    def _land_batch(self, validated_df: DataFrame, batch_no: int) -> None:
        """Write a batch to the landing tables. Appends are idempotent, so a replay performs only the missing writes."""
        records_df = materialise(validated_df, "records")
        file_results_df = drop_files.file_verdicts(
            records_df, *_ARRIVAL_TYPES
        ).withColumn("batch_no", F.lit(batch_no).cast("long"))
        together(
            self.spark,
            lambda: self.records.append(
                drop_files.accepted(records_df, *_ARRIVAL_TYPES), batch_no
            ),
            lambda: self.rejected_records.append(
                drop_files.rejected(records_df, *_ARRIVAL_TYPES), batch_no
            ),
            lambda: self.files.append(file_results_df, batch_no),
        )
        for table in self.tables():
            table.compact_if_due(but_not=batch_no)

    def tables(self) -> list[AppendTable]:
        """Return all four landing tables."""
        return [self.records, self.rejected_records, self.files, self.archive]

    def land_folder(
        self, input_folder: str, archive_folder: str, run_date: date
    ) -> None:
        """Ingest every file in a folder, regardless of name or size, then move it to the dated file archive.

        Files are first moved to a new folder under ``<input_folder>.claimed``, so senders can't overwrite them
        and a reused file name gets a new path. The stream reads the manifests of those folders. After an
        interruption, the next invocation completes all earlier claims, each under its original run date.
        """
        claimed_root = f"{input_folder.rstrip('/')}.claimed"
        pending_df = waiting_files(self.spark, input_folder).withColumn(
            "new_name", F.col("file_name")
        )
        if not pending_df.isEmpty():
            last_claim_no = max(
                (
                    claim.number
                    for claim in [*self.claims(), *self._claims_in(claimed_root)]
                ),
                default=0,
            )
            claim_folder = f"{claimed_root}/{FileClaim(last_claim_no + 1, run_date)}"
            raw_files.move_files(
                pending_df, input_folder, claim_folder, repeats_folder(archive_folder)
            )
        for claim in sorted({*self._claims_in(claimed_root)} - {*self.claims()}):
            self._announce(claim, claimed_root)

        def land_claimed_files(batch_df: DataFrame, batch_no: int) -> None:
            claim_col = F.substring_index("path", "/", 1)
            claim_names = [
                name for (name,) in batch_df.select(claim_col).distinct().collect()
            ]
            validated_dfs = [
                judge_files(
                    batch_df.filter(claim_col == name),
                    f"{claimed_root}/{name}",
                    *_ARRIVAL_TYPES,
                    fractional=self.fractional,
                )
                for name in claim_names
            ]
            if validated_dfs:
                self._land_batch(reduce(DataFrame.union, validated_dfs), batch_no)

        if self.claims():
            process_available_batches(
                create_file_stream_reader(self.spark, CLAIMED_FILES_SCHEMA).parquet(
                    f"{self._manifests}/*"
                ),
                self.folder,
                land_claimed_files,
            )
        for claim in sorted(
            {*self.claims()}
            - {*self._claims_in(self._manifests, f"/{_ARCHIVED_MARKER}")}
        ):
            manifest_df = self.spark.read.schema(CLAIMED_FILES_SCHEMA).parquet(
                f"{self._manifests}/{claim}"
            )
            archive_files(
                manifest_df, f"{claimed_root}/{claim}", archive_folder, claim.run_date
            )
            folders.mark(self.spark, f"{self._manifests}/{claim}/{_ARCHIVED_MARKER}")

    def claims(self) -> list[FileClaim]:
        """Return all claims that have a manifest, in order."""
        return self._claims_in(self._manifests)

    def _claims_in(self, folder: str, glob_suffix: str = "") -> list[FileClaim]:
        claim_fields = (
            path.partition("/")[0].split("_")
            for path in folders.glob_relative_paths(
                self.spark, folder, f"*_*{glob_suffix}"
            )
        )
        return [
            FileClaim(int(number), date.fromisoformat(day))
            for number, day in claim_fields
        ]

    def _announce(self, claim: FileClaim, claimed_root: str) -> None:
        """Stage the claim's manifest and move it into place, so the stream never reads a partial manifest."""
        manifest_df = raw_files.list_entries(
            self.spark, f"{claimed_root}/{claim}"
        ).withColumns(
            {
                "path": F.concat(F.lit(f"{claim}/"), "file_name"),
                "run_date": date_literal(claim.run_date),
            }
        )
        staging_path = (
            f"{create_temporary_folder(self.spark, self.folder, 'staging')}/list"
        )
        manifest_df.select(CLAIMED_FILES_SCHEMA.names).write.parquet(staging_path)
        folders.move(self.spark, staging_path, f"{self._manifests}/{claim}")

    def rejected_files(self) -> DataFrame:
        """Return the files that were empty, unreadable or matched neither layout."""
        return self.files.read().filter(drop_files.has_no_layout())

    def totals(self) -> DataFrame:
        """Return control totals of the landed records, per delivery and reporting date."""
        total = (
            F.try_sum("value")
            if self.fractional
            else F.sum(F.col("value").cast("decimal(19,0)")).try_cast("long")
        )
        grouped_by_delivery = self.records.read().groupBy(
            "file_name", "ach_date", *_ARRIVAL_TYPES
        )
        return grouped_by_delivery.agg(
            F.count("*").alias("record_count"), total.alias("value_total")
        ).drop("run_date")
