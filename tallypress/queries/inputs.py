"""Input loaders and settings shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import feeds
from tallypress.operators.cells import aggregate_legacy_cells
from tallypress.operators.conform import legacy_feed_to_facts
from tallypress.plans.release import Run
from tallypress.sources.tables import TableReader
from tallypress.storage.scratch import generate_scratch_path

# Fixed run date for the built-in jobs, so that their results are reproducible.
RUN_DATE = date(2025, 12, 1)


def create_run(spark: SparkSession, path_label: str) -> Run:
    """Create a live run with its own scratch root directory."""
    return Run(generate_scratch_path(spark, path_label), RUN_DATE, live=True)


def load_legacy_facts(tables: TableReader) -> DataFrame:
    """Load the valid rows of the legacy feed, filling missing codes with ``UNALLOCATED``."""
    return feeds.fill_missing_codes(
        legacy_feed_to_facts(tables["legacy_submissions"])
    ).drop("quality_service")


def load_legacy_cells(tables: TableReader) -> DataFrame:
    """Load the legacy feed's numerator and denominator per organisation, date and indicator."""
    return aggregate_legacy_cells(tables["legacy_submissions"])


def load_legacy_rows(tables: TableReader) -> DataFrame:
    """Load the raw legacy feed, renaming ``field_name`` to ``measure`` and ``ach_date`` to ``ach_date_text``."""
    return tables["legacy_submissions"].withColumnsRenamed(
        {"field_name": "measure", "ach_date": "ach_date_text"}
    )
