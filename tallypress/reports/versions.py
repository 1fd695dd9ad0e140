"""Reports on submission versions: conflicting values, current flags, revisions and timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.dates import to_utc_date
from tallypress.keys import FIELD_KEY, RETURN_KEY, SENDER_RETURN_KEY, SUBMIT_TIME_COLS
from tallypress.operators import feeds
from tallypress.operators.joins import join_lookup
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.scratch import materialise

# A return with more versions than this from one sender is treated as skewed, e.g. when many sites share a code.
VERSION_SKEW_THRESHOLD = 10_000


def conflicting_current_values(submissions: DataFrame) -> DataFrame:
    """Find fields with multiple distinct current values, all of which a release would publish."""
    keys = [*RETURN_KEY, *FIELD_KEY]
    current_rows = feeds.filter_not_null(
        feeds.filter_current_rows(submissions), *keys, "value"
    )
    value_ranges = current_rows.groupBy(keys).agg(
        F.min("value").alias("lowest_value"), F.max("value").alias("highest_value")
    )
    conflicts = value_ranges.filter(F.col("lowest_value") < F.col("highest_value"))
    # Distinct counts are expensive, so compute them only for the few conflicting fields.
    distinct_counts = [
        F.count_distinct("value").alias("value_count"),
        F.count_distinct("submit_user_id").alias("sender_count"),
    ]
    with size_shuffle_for_tables(submissions):
        conflicting_rows = join_lookup(
            current_rows.select(*keys, "value", "submit_user_id"), conflicts, keys
        )
        conflict_stats = materialise(
            conflicting_rows.groupBy(*keys, "lowest_value", "highest_value").agg(
                *distinct_counts
            ),
            "conflicts",
        )
    return feeds.filter_valid_dates(conflict_stats).select(
        *keys, "value_count", "lowest_value", "highest_value", "sender_count"
    )


def latest_flag_audit(submissions: DataFrame) -> DataFrame:
    """Find each sender's returns in which no version, multiple versions or an older version is flagged as current."""
    keys = [*RETURN_KEY, "submit_user_id"]
    grouped_by_version = feeds.filter_not_null(submissions, *keys).groupBy(
        *keys, *SUBMIT_TIME_COLS
    )
    versions = feeds.filter_valid_sent_times(
        feeds.filter_valid_dates(
            grouped_by_version.agg(F.bool_or(feeds.is_current()).alias("flagged"))
        )
    )
    metrics = {
        "version_count": F.count("*"),
        "flagged_count": F.count_if("flagged"),
        "latest_sent_at": F.max("sent_at"),
        "flagged_sent_at": F.max(F.when(F.col("flagged"), F.col("sent_at"))),
    }
    problem = (
        F.when(F.col("flagged_count") == 0, "none_flagged")
        .when(F.col("flagged_count") > 1, "several_flagged")
        .when(F.col("flagged_sent_at") < F.col("latest_sent_at"), "older_flagged")
    )
    returns = versions.groupBy(keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return feeds.filter_not_null(
        returns.select(*keys, problem.alias("problem"), *metrics), "problem"
    )


def resubmission_revisions(
    submissions: DataFrame, skew_threshold: int = VERSION_SKEW_THRESHOLD
) -> DataFrame:
    """Find every value that a sender changed in a later version, along with its previous value.

    Each series is deduplicated to one value per submission second. Skewed returns are bucketed by hour, and
    only each bucket's first and last values are compared across buckets, so no task sorts a long series.
    """
    series_keys = [*SENDER_RETURN_KEY, *FIELD_KEY]
    is_skewed = F.col("crowded")
    # Most returns are submitted once and cannot have revisions, so filter them out before sorting.
    version_counts = (
        submissions.select(*SENDER_RETURN_KEY, *SUBMIT_TIME_COLS)
        .distinct()
        .groupBy(SENDER_RETURN_KEY)
        .count()
    )
    resubmitted = version_counts.filter(F.col("count") > 1).withColumn(
        "crowded", F.col("count") > skew_threshold
    )
    valid_rows = feeds.filter_not_null(
        submissions.select(*series_keys, *SUBMIT_TIME_COLS, "value"),
        *series_keys,
        "value",
    )
    value_history = (
        feeds.filter_valid_sent_times(
            join_lookup(valid_rows, resubmitted.drop("count"), SENDER_RETURN_KEY)
        )
        .groupBy(*series_keys, is_skewed, "sent_at")
        .agg(F.struct("sent_at", F.max("value").alias("value")).alias("figure"))
        .withColumn(
            "hour", F.when(is_skewed, F.floor(F.unix_seconds("sent_at") / 3600))
        )
    )
    hour_window = Window.partitionBy(*series_keys, "hour").orderBy("sent_at")
    within_hours = value_history.select(
        *series_keys, "figure", F.lag("figure").over(hour_window).alias("previous")
    )
    across_hours = (
        value_history.filter(is_skewed)
        .groupBy(*series_keys, "hour")
        .agg(F.min("figure").alias("first"), F.max("figure").alias("last"))
        .select(
            *series_keys,
            "first",
            F.lag("last").over(Window.partitionBy(series_keys).orderBy("hour")),
        )
    )
    revisions = within_hours.union(across_hours).filter(
        F.col("figure.value") != F.col("previous.value")
    )
    previous_cols = (
        F.col(f"previous.{name}").alias(f"previous_{name}")
        for name in ("sent_at", "value")
    )
    return feeds.filter_valid_dates(
        revisions.select(*series_keys, "figure.*", *previous_cols)
    )


def submission_timeliness(submissions: DataFrame) -> DataFrame:
    """Compute cumulative counts of returns' first and final submissions by days since the reporting date."""
    submission_times = (
        feeds.filter_not_null(submissions, "org_code")
        .select(*RETURN_KEY, *SUBMIT_TIME_COLS)
        .distinct()
    )
    delay_days = F.date_diff(to_utc_date(F.col("sent_at")), "ach_date")
    grouped_by_return = feeds.filter_valid_sent_times(
        feeds.filter_valid_dates(submission_times)
    ).groupBy(RETURN_KEY)
    delays = grouped_by_return.agg(
        F.min(delay_days).alias("first"), F.max(delay_days).alias("last")
    )
    daily_counts = (
        delays.unpivot("ach_date", ["first", "last"], "sending", "delay_days")
        .groupBy("ach_date", "delay_days")
        .agg(
            *(
                F.count_if(F.col("sending") == name).alias(name)
                for name in ("first", "last")
            )
        )
    )
    date_window = Window.partitionBy("ach_date")
    cumulative_window = date_window.orderBy("delay_days")
    return daily_counts.select(
        "ach_date",
        "delay_days",
        F.sum("first").over(cumulative_window).alias("returns_started"),
        F.sum("last").over(cumulative_window).alias("returns_settled"),
        (F.sum("last").over(cumulative_window) / F.sum("last").over(date_window)).alias(
            "settled_share"
        ),
    )
