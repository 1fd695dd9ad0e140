"""Queries for data dictionaries, code validation and removal of withdrawn data."""

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import code_checks, dictionaries, removal
from tallypress.operators.conform import map_current_rows
from tallypress.operators.register import filter_practices
from tallypress.plans.checks import run_checks
from tallypress.queries.inputs import RUN_DATE, load_legacy_facts, load_legacy_rows
from tallypress.reports import dictionary_quality
from tallypress.sources.tables import TableReader
from tallypress.storage.check_history import CheckHistory
from tallypress.storage.scratch import generate_scratch_path


def indicator_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's description, ruleset and payment flag.

    To load metadata from CSV, use :func:`tallypress.sources.csv_files.read_metadata`.
    """
    return dictionaries.build_indicator_dictionary(
        TableReader(spark, data_dir)["indicator_metadata"]
    )


def measure_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure code's description and type. Masking depends on the type."""
    return dictionaries.build_measure_dictionary(
        TableReader(spark, data_dir)["indicator_metadata"]
    )


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field map and metadata entries that cause join fan-out or exist in only one of the two tables."""
    tables = TableReader(spark, data_dir)
    return dictionary_quality.dictionary_conflicts(
        tables["field_map"], tables["indicator_metadata"]
    )


def ruleset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per month and ruleset, including facts that are not written to any ruleset file."""
    tables = TableReader(spark, data_dir)
    return dictionary_quality.ruleset_coverage(
        load_legacy_facts(tables), tables["indicator_metadata"]
    )


def _load_practice_rows(tables: TableReader) -> DataFrame:
    """Load the new feed's release input rows. Deduplication is skipped because the checks tolerate duplicates."""
    return filter_practices(
        map_current_rows(tables["submissions"], tables["field_map"]),
        tables["org_register"],
    )


def run_code_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the new feed for unexpected and missing dictionary codes and return the full check history."""
    tables = TableReader(spark, data_dir)
    history = CheckHistory(spark, generate_scratch_path(spark, "check-history"))
    history.adopt(tables["check_history"])
    run_checks(
        _load_practice_rows(tables), tables["indicator_metadata"], history, RUN_DATE
    )
    return history.read().drop("ach_date")


def unexpected_codes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's codes that are not in the dictionary, with their occurrence counts."""
    tables = TableReader(spark, data_dir)
    return code_checks.unexpected_codes(
        load_legacy_facts(tables), tables["indicator_metadata"]
    )


def missing_codes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's dictionary codes that no practice submitted, with their last-seen dates."""
    tables = TableReader(spark, data_dir)
    return code_checks.missing_codes(
        _load_practice_rows(tables), tables["indicator_metadata"]
    )


def check_history_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which findings from previous runs recur and which are still open."""
    return dictionary_quality.summarise_recurring_findings(
        TableReader(spark, data_dir)["check_history"]
    )


def remove_withdrawn_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter withdrawn indicators, measures and indicator-measure pairs out of the legacy feed and log them."""
    tables = TableReader(spark, data_dir)
    legacy_df = load_legacy_rows(tables).select(
        "org_code", "ach_date_text", "ind_code", "measure", "value"
    )
    removal.report_removals(legacy_df, tables["removal_rules"])
    return removal.remove_withdrawn(legacy_df, tables["removal_rules"])


def removal_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of each removal rule, to help identify misspelt, outdated and redundant rules."""
    tables = TableReader(spark, data_dir)
    return removal.removal_impact(load_legacy_rows(tables), tables["removal_rules"])
