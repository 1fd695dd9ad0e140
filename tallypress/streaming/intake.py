"""Ingest the input folder incrementally: land, validate, archive and log files, and publish the landed data."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.dates import date_literal
from tallypress.operators.code_checks import CHECKS, codes_by_check
from tallypress.plans.checks import run_checks
from tallypress.plans.drop_folder import feeds_of, folder_facts
from tallypress.plans.release import Lookups, Release, Run, release_feeds
from tallypress.schemas import COUNT, DATE, TEXT, schema
from tallypress.storage.scratch import step_scratch
from tallypress.storage.tables import AppendTable, CompactionResult, KeyedTable
from tallypress.streaming.landing import FileClaim, LandingTables

_COUNT_COLUMNS = ["files_archived", "records_landed", "records_rejected"]
RUN_LOG_SCHEMA = schema(
    run_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, COUNT), **dict.fromkeys(CHECKS, TEXT)
)


class Intake:
    """Manages the landing tables, check history and run log for the input folder under a root path."""

    def __init__(self, spark: SparkSession, root: str, fractional: bool = False):
        self._places = Run(root, date.min, live=True)
        self.landing = LandingTables(
            spark, f"{self._places.output_folder}/landing", fractional
        )
        self.history = self._places.check_history(spark)
        self.run_log = KeyedTable(
            spark, f"{self._places.output_folder}/run_log", RUN_LOG_SCHEMA, ["run_date"]
        )

    def run(self, lookups: Lookups, run_date: date) -> None:
        """Ingest all pending files, leaving the input folder empty, and complete any interrupted run.

        The run log has one row per date on which files were ingested; invocations on the same date count as one run.
        Checks cover only that run's landed rows. Their findings are written to the history and logged as warnings.
        """
        with step_scratch():
            self.landing.land_folder(
                self._places.input_folder, self._places.archive_folder, run_date
            )
            logged_claim_numbers = set(self.run_log.loads())
            for claim in {
                claim.run_date: claim for claim in self.landing.claims()
            }.values():
                if str(claim.number) not in logged_claim_numbers:
                    self._check_and_log(claim, lookups)

    def publish(
        self, lookups: Lookups, run: Run, months: Iterable[date]
    ) -> Release | None:
        """Publish all landed data for the months containing the given dates, or return ``None`` if there is none.

        Each reporting date is a separate run, so a late return is masked and stored with its own month. Only
        the files for those months are read. Republishing a month overwrites its previous version.
        """
        requested_months = {(day.year, day.month) for day in months}
        dates = [
            day
            for day in self.landing.records.dates()
            if (day.year, day.month) in requested_months
        ]
        return (
            release_feeds(
                feeds_of(self.landing.records.read_dates(dates)), lookups, run
            )
            if dates
            else None
        )

    def compact(self) -> dict[str, CompactionResult]:
        """Compact all tables now. Runs also compact them automatically once enough loads accumulate."""
        tables = {
            table.path.rpartition("/")[2]: table
            for table in (*self.landing.tables(), self.run_log)
        }
        return {
            name: table.compact()
            for name, table in (tables | {"check_history": self.history}).items()
        }

    def _check_and_log(self, latest_claim: FileClaim, lookups: Lookups) -> None:
        matches_run_date = F.col("run_date") == date_literal(latest_claim.run_date)
        files_df = self.landing.files.read().filter(matches_run_date)
        batch_numbers = [
            row.batch_no for row in files_df.select("batch_no").distinct().collect()
        ]

        def read_run_records(table: AppendTable) -> DataFrame:
            return (
                table.read()
                if table.has_folded(batch_numbers)
                else table.read_loads(batch_numbers)
            ).filter(matches_run_date)

        landed_df = read_run_records(self.landing.records)
        rejected_df = read_run_records(self.landing.rejected_records)
        facts_df = folder_facts(landed_df, lookups.register, lookups.field_map)
        findings_df = run_checks(
            facts_df,
            lookups.metadata,
            self.history,
            latest_claim.run_date,
            run_id=f"intake-{latest_claim}",
        )

        labelled_dfs = (
            df.select(F.lit(name).alias("kind"))
            for name, df in zip(_COUNT_COLUMNS, (files_df, landed_df, rejected_df))
        )
        counts = dict(
            reduce(DataFrame.union, labelled_dfs).groupBy("kind").count().collect()
        )
        count_columns = {
            name: F.lit(counts.get(name, 0)).cast("long") for name in _COUNT_COLUMNS
        }
        log_entry_df = codes_by_check(findings_df).withColumns(
            count_columns | {"run_date": date_literal(latest_claim.run_date)}
        )
        self.run_log.upsert(log_entry_df, latest_claim.number)
