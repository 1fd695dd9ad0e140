"""Streaming jobs that process a table's currently available files. Each job returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallypress.sources.tables import TableReader
from tallypress.storage.scratch import generate_scratch_path
from tallypress.streaming import alerts, facts, monitors
from tallypress.streaming.landing import LandingTables


def stream_land_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and archive each incoming CSV file exactly once, and return control totals per file and date."""
    landing = LandingTables(spark, generate_scratch_path(spark, "landing"))
    landing.land(TableReader(spark, data_dir).stream("drop_files"))
    return landing.totals()


def stream_conform_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and deduplicate submissions as they arrive."""
    tables = TableReader(spark, data_dir)
    lookups = tables.read("org_register", "field_map")
    return facts.conform_stream(
        tables.stream("submissions"),
        *lookups,
        generate_scratch_path(spark, "conformed")
    )


def stream_masked_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a masked table of the legacy feed, updating earlier masking when late-arriving rows affect it."""
    tables = TableReader(spark, data_dir)
    output_dir = generate_scratch_path(spark, "masked")
    return facts.mask_stream(
        tables.stream("legacy_submissions"), tables["indicator_metadata"], output_dir
    )


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute submission volume and quality metrics over 24-hour windows that slide every 6 hours."""
    return monitors.arrival_windows(
        TableReader(spark, data_dir).stream("submissions"),
        generate_scratch_path(spark, "arrivals"),
    )


def stream_unexpected_code_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on unknown indicators and unmapped field names while the month's data is still arriving."""
    tables = TableReader(spark, data_dir)
    lookups = tables.read("field_map", "indicator_metadata")
    return monitors.unexpected_code_alerts(
        tables.stream("submissions"),
        *lookups,
        generate_scratch_path(spark, "code-alerts")
    )


def stream_submission_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each submitter's activity, starting a new session after a gap of more than 30 minutes."""
    return monitors.submission_sessions(
        TableReader(spark, data_dir).stream("submissions"),
        generate_scratch_path(spark, "sessions"),
    )


def stream_return_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each return received all its payment indicator values and which returns are still pending."""
    tables = TableReader(spark, data_dir)
    return monitors.return_completion(
        tables.stream("submissions"),
        tables["field_map"],
        generate_scratch_path(spark, "status"),
    )


def stream_numerator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each numerator that exceeds the denominator submitted with it."""
    tables = TableReader(spark, data_dir)
    return alerts.numerator_alerts(
        tables.stream("submissions"),
        tables["field_map"],
        generate_scratch_path(spark, "alerts"),
    )
