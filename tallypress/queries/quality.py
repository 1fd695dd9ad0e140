"""Data quality queries for the feeds and the organisation register."""

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators.conform import to_facts
from tallypress.reports import (
    completeness,
    dictionary_quality,
    reconciliation,
    register_quality,
    sketches,
    versions,
)
from tallypress.sizing import size_shuffle_for_tables
from tallypress.sources.tables import TableReader
from tallypress.storage.scratch import materialise, generate_scratch_path


def preflight_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both feeds per reporting date and flag the dates that would fail a strict release.

    To raise an error on those dates instead, call ``validate_release_feeds`` with ``strict=True``.
    """
    return reconciliation.validate_release_feeds(
        *TableReader(spark, data_dir).read("submissions", "legacy_submissions")
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw feed and the conformed table."""
    return reconciliation.row_reconciliation(
        *TableReader(spark, data_dir).read("submissions", "org_register", "field_map")
    )


def release_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the row count difference between the conformed table and each month's published file."""
    tables = TableReader(spark, data_dir)
    lookups = tables.read("org_register", "indicator_metadata", "removal_rules")
    with size_shuffle_for_tables(tables["submissions"]):
        facts_df = to_facts(*tables.read("submissions", "org_register", "field_map"))
        return materialise(
            reconciliation.release_reconciliation(facts_df, *lookups), "reconciled"
        )


def omitted_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations that the practice filter excludes from the release, with the reason."""
    inputs = TableReader(spark, data_dir).read(
        "submissions", "org_register", "network_members"
    )
    return reconciliation.omitted_organisations(*inputs)


def non_submitting_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open practices with no current return for a month, for follow-up."""
    return completeness.non_submitting_practices(
        *TableReader(spark, data_dir).read("submissions", "org_register")
    )


def incomplete_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected measures missing from each return."""
    inputs = TableReader(spark, data_dir).read(
        "submissions", "field_map", "indicator_metadata"
    )
    return completeness.incomplete_returns(*inputs)


def suggest_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest field map entry for each unmapped field name."""
    return dictionary_quality.suggest_field_mappings(
        *TableReader(spark, data_dir).read("submissions", "field_map")
    )


def parallel_run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the legacy and new feeds for returns present in both."""
    inputs = TableReader(spark, data_dir).read(
        "submissions", "legacy_submissions", "field_map"
    )
    return reconciliation.parallel_run_differences(*inputs)


def conflicting_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with multiple distinct values flagged as current."""
    return versions.conflicting_current_values(
        TableReader(spark, data_dir)["submissions"]
    )


def latest_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns whose current flag is not on the most recently submitted version."""
    return versions.latest_flag_audit(TableReader(spark, data_dir)["submissions"])


def resubmission_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of every value that a submitter changed in a later version."""
    return versions.resubmission_revisions(TableReader(spark, data_dir)["submissions"])


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each month's returns arrive and become final, to help choose the cut-off date."""
    return versions.submission_timeliness(TableReader(spark, data_dir)["submissions"])


def register_interval_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and invalid intervals among the register's versions."""
    return register_quality.find_interval_faults(
        TableReader(spark, data_dir)["org_register"]
    )


def unallocated_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting practices that would be published without a name, with the reason and last known name."""
    return register_quality.unallocated_practices(
        *TableReader(spark, data_dir).read("submissions", "org_register")
    )


def approx_reporting_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of reporting organisations per indicator from stored sketches."""
    sketch_table = sketches.open_organisation_sketches(
        spark, generate_scratch_path(spark, "summaries")
    )
    sketches.write_organisation_sketches(
        TableReader(spark, data_dir)["submissions"], sketch_table
    )
    return sketches.estimate_reporting_organisations(sketch_table)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per field and month, for setting plausibility limits."""
    return sketches.estimate_value_quantiles(
        TableReader(spark, data_dir)["submissions"]
    )


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among organisation codes and submitter accounts in each month's feed."""
    return sketches.find_heavy_submitters(TableReader(spark, data_dir)["submissions"])


def audit_sample_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of returns, stratified by month and region, for manual review."""
    return sketches.draw_audit_sample(
        *TableReader(spark, data_dir).read("submissions", "network_members")
    )
