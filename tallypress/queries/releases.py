"""End-to-end release jobs and their supporting tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.naming import release_names
from tallypress.operators import feeds
from tallypress.plans import editions, history
from tallypress.plans.current_values import CurrentValuesTable
from tallypress.plans.drop_folder import run_drop_folder
from tallypress.plans.release import Lookups, release_rows, run_release
from tallypress.queries.inputs import load_legacy_rows, create_run
from tallypress.sources.tables import TableReader
from tallypress.storage import raw_files
from tallypress.storage.release_files import (
    BOTH_FORMS,
    PLAIN_ONLY,
    ReleaseFiles,
    as_published,
)
from tallypress.storage.scratch import generate_scratch_path

# Submissions sent at or after this timestamp are excluded from the first edition.
FIRST_EDITION_CUT_OFF = datetime(2025, 10, 10, tzinfo=UTC)


def publish_monthly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform, validate, mask and write every month of the new feed, and return the published rows.

    To set a custom root, run date or mode, use :func:`tallypress.plans.release.run_release`.
    """
    tables = TableReader(spark, data_dir)
    release = run_release(
        tables["submissions"], Lookups.from_tables(tables), create_run(spark, "release")
    )
    return as_published(release.rows)


def publish_legacy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, mask and write every month of the legacy feed, which does not need conforming."""
    tables = TableReader(spark, data_dir)
    release = run_release(
        tables["legacy_submissions"],
        Lookups.from_tables(tables),
        create_run(spark, "release"),
    )
    return as_published(release.rows)


def publish_from_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and archive a scratch copy of the input folder, and return the main file's rows.

    To run the same job on your own input folder, use ``python -m tallypress release``.
    """
    tables = TableReader(spark, data_dir)
    run = create_run(spark, "drop-folder")
    raw_files.write_files(tables["drop_files"], run.input_folder)
    run_drop_folder(spark, Lookups.from_tables(tables), run)
    return ReleaseFiles(spark, run.output_folder).read()


def _write_release_files(
    tables: TableReader, compression_flags: tuple[bool, ...]
) -> ReleaseFiles:
    lookups = Lookups.from_tables(tables)
    release_df = release_rows(tables["submissions"], lookups)
    files = ReleaseFiles(tables.spark, generate_scratch_path(tables.spark, "files"))
    files.write(release_df, lookups.metadata, compression_flags)
    return files


def publish_ruleset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per month and ruleset so users can download a single subject, then read the files back."""
    return _write_release_files(
        TableReader(spark, data_dir), PLAIN_ONLY
    ).read_rulesets()


def publish_compressed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package each month's files as compressed bundles and report the contents of each bundled file."""
    return _write_release_files(
        TableReader(spark, data_dir), BOTH_FORMS
    ).bundle_contents()


def release_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, bundle and folder names for each reporting date in either feed."""
    tables = TableReader(spark, data_dir)
    dates_df = feeds.get_distinct_dates(
        tables["submissions"], tables["legacy_submissions"]
    )
    return dates_df.select("ach_date", *release_names(F.col("ach_date")))


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after one step, resume it to completion and return the size of each release."""
    tables = TableReader(spark, data_dir)
    inputs = (
        tables["submissions"],
        tables["legacy_submissions"],
        Lookups.from_tables(tables),
    )
    editions_table = editions.open_editions_table(
        spark, generate_scratch_path(spark, "editions")
    )
    editions.backfill(*inputs, editions_table, max_steps=1)
    editions.backfill(*inputs, editions_table)
    return editions.summarise_editions(editions_table)


def republish_revised_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed as of the cut-off, republish months revised by late data and return the changed rows."""
    tables = TableReader(spark, data_dir)
    submissions_df = tables["submissions"]
    lookups = Lookups.from_tables(tables)
    editions_table = editions.open_editions_table(
        spark, generate_scratch_path(spark, "editions")
    )
    editions.publish_edition(
        editions.filter_sent_before(submissions_df, FIRST_EDITION_CUT_OFF),
        lookups,
        editions_table,
    )
    return as_published(
        editions.republish(
            submissions_df, lookups, editions_table, FIRST_EDITION_CUT_OFF
        )
    )


def upsert_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed month by month into a table of each field's latest value, and return that table."""
    current_values = CurrentValuesTable(
        spark, generate_scratch_path(spark, "current-values")
    )
    current_values.catch_up(TableReader(spark, data_dir)["submissions"], "backlog")
    return current_values.table.read()


def merge_feeds_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into one history table. The new feed takes precedence for returns present in both."""
    inputs = TableReader(spark, data_dir).read(
        "submissions", "legacy_submissions", "org_register", "field_map"
    )
    return history.merge_feeds(*inputs, generate_scratch_path(spark, "history"))


def export_sorted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy feed as globally sorted CSV files and return the rows with their row numbers."""
    legacy_df = load_legacy_rows(TableReader(spark, data_dir)).select(
        "org_code", "ind_code", "measure", "ach_date_text", "value"
    )
    return history.export_sorted(legacy_df, generate_scratch_path(spark, "export"))
