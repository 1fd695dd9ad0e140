"""Data quality checks for organisation register errors that cause duplicate or unnamed published rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.dates import is_within_intervals
from tallypress.keys import RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.intervals import compute_coverage_runs
from tallypress.operators.joins import join_lookup
from tallypress.operators.register import VALIDITY_INTERVALS, is_practice_row


def find_interval_faults(register: DataFrame) -> DataFrame:
    """Find versions with a null start date or reversed dates, and overlaps and gaps among the valid versions."""
    start = F.col("record_start_date")
    end = F.col("record_end_date")
    date_fault = F.when(start.isNull(), "no_start").when(end < start, "reversed")
    versions = register.select("code", "name", start, end).withColumn(
        "fault", date_fault
    )
    invalid_versions = feeds.filter_not_null(versions, "fault").select(
        "code", "fault", start.alias("from_date"), end.alias("to_date")
    )

    valid_versions = versions.filter(F.col("fault").isNull()).distinct()
    coverage_runs = compute_coverage_runs(
        valid_versions, ["code"], "record_start_date", "record_end_date", up_to=2
    )
    depth = F.col("depth")
    coverage_fault = F.when(depth == 2, "overlap").when(
        (depth == 0) & F.col("to_date").isNotNull(), "gap"
    )
    overlaps_and_gaps = feeds.filter_not_null(
        coverage_runs.select(
            "code", coverage_fault.alias("fault"), "from_date", "to_date"
        ),
        "fault",
    )
    return invalid_versions.distinct().union(overlaps_and_gaps)


def unallocated_practices(submissions: DataFrame, register: DataFrame) -> DataFrame:
    """Find reporting practices that would be published without a name, with the reason and last known name."""
    returns = feeds.filter_valid_dates(
        feeds.filter_current_rows(submissions).select(RETURN_KEY).distinct()
    )
    ach_date = F.col("ach_date")
    has_name = F.col("name").isNotNull()
    is_valid = is_within_intervals(ach_date, *VALIDITY_INTERVALS)
    recency_sort_key = F.struct(-F.unix_date("record_start_date"), "name")
    name_candidate = F.when(
        has_name & (F.col("record_start_date") <= ach_date), recency_sort_key
    )
    reason = (
        F.when(F.bool_or(is_valid), "no_name")
        .when(F.bool_or(F.col("close_date") < ach_date), "closed")
        .when(F.bool_or(F.col("open_date") <= ach_date), "no_record")
        .otherwise("not_open")
    )
    return (
        join_lookup(
            register.withColumnRenamed("code", "org_code"), returns, ["org_code"]
        )
        .groupBy(RETURN_KEY)
        .agg(
            (F.bool_or(is_practice_row()) & ~F.bool_or(is_valid & has_name)).alias(
                "nameless"
            ),
            reason.alias("reason"),
            F.min(name_candidate)["name"].alias("last_known_name"),
        )
        .filter("nameless")
        .drop("nameless")
    )
