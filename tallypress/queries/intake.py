"""Ingestion queries that turn delivered files and raw feeds into conformed facts with organisation names."""

from pyspark.sql import DataFrame, SparkSession

from tallypress import schemas
from tallypress.operators import conform, feeds, register
from tallypress.plans import drop_folder
from tallypress.queries.inputs import create_run
from tallypress.sources import drop_files
from tallypress.sources.tables import TableReader
from tallypress.storage import raw_files
from tallypress.storage.archive import archive_contents
from tallypress.storage.scratch import materialise, generate_scratch_path
from tallypress.storage.tables import AppendTable
from tallypress.vocabulary import UNALLOCATED


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each pending file's layout and missing headers before loading."""
    return drop_files.file_layouts(TableReader(spark, data_dir)["drop_files"])


def read_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records of all pending files by header name into one typed table.

    To read files from a directory, use :func:`tallypress.sources.input_folder.read_folder`.
    """
    return drop_files.accepted(
        drop_files.judged_records(TableReader(spark, data_dir)["drop_files"])
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that would break a release and return their source locations and rejection reasons."""
    rejected_df = drop_files.rejected(
        drop_files.judged_records(TableReader(spark, data_dir)["drop_files"])
    )
    quarantine_table = AppendTable(
        spark, generate_scratch_path(spark, "quarantine"), rejected_df.schema
    )
    quarantine_table.append(rejected_df)
    return quarantine_table.read().drop("record")


def drop_folder_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting dates in the pending files and the date that would be used to name their release."""
    tables = TableReader(spark, data_dir)
    records_df = materialise(read_drop_folder(spark, data_dir), "records")
    facts_df = drop_folder.folder_facts(
        records_df, *tables.read("org_register", "field_map")
    )
    return drop_folder.dates_in_run(materialise(facts_df, "facts"))


def archive_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a scratch copy of the input folder to the dated archive and return the archive contents."""
    run = create_run(spark, "drop-folder")
    raw_files.write_files(TableReader(spark, data_dir)["drop_files"], run.input_folder)
    drop_folder.archive_input(spark, run)
    return archive_contents(spark, run.archive_folder, run.run_date)


def conform_new_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the new feed to the legacy schema: keep current practice rows, map to short codes and deduplicate.

    To load a field map from CSV, use :func:`tallypress.sources.csv_files.read_field_map`.
    """
    tables = TableReader(spark, data_dir)
    return conform.conform(
        tables["submissions"], tables["org_register"], tables["field_map"]
    )


def map_fields_by_service_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each new-feed row with a valid date to the single best-matching measure code for its service year."""
    tables = TableReader(spark, data_dir)
    return conform.map_fields_by_year(
        feeds.filter_valid_dates(tables["submissions"]), tables["field_map"]
    ).select(
        "org_code",
        "ach_date",
        "ind_code",
        "measure",
        "value",
        "last_submission",
        "service_year",
        "own_year",
    )


def organisations_valid_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations open on each reporting date in either feed, with their names."""
    tables = TableReader(spark, data_dir)
    reporting_dates = feeds.collect_reporting_dates(
        tables["submissions"], tables["legacy_submissions"]
    )
    return register.get_valid_organisations(tables["org_register"], reporting_dates)


def register_name_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge register versions into contiguous validity periods for each name."""
    return register.build_name_periods(TableReader(spark, data_dir)["org_register"])


def attach_practice_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich legacy facts with the organisation name as of each reporting date."""
    tables = TableReader(spark, data_dir)
    enriched_df = register.attach_names(
        conform.legacy_feed_to_facts(tables["legacy_submissions"]),
        tables["org_register"],
    )
    return (
        enriched_df.withColumnRenamed("org_code", "practice_code")
        .select(schemas.RELEASE.names)
        .fillna(UNALLOCATED)
    )
