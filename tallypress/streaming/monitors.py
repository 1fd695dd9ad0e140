"""Streaming monitors for submission volumes, sessions, completeness and alerts.

Each monitor takes a stream of the new-layout feed and a folder for its checkpoint and output table.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.keys import FIELD_KEY, RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.conform import join_on_field_keys
from tallypress.operators.dictionaries import PAYMENT_INDICATORS, get_listed_measures
from tallypress.operators.joins import broadcast_if_small
from tallypress.streaming.runner import upsert_streaming_aggregate
from tallypress.vocabulary import DENOMINATOR, NUMERATOR, SUPERSEDED


def _build_sent_range_aggregates() -> list:
    return [
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    ]


def arrival_windows(
    submissions: DataFrame,
    folder: str,
    length: str = "24 hours",
    every: str = "6 hours",
) -> DataFrame:
    """Count total, current and unusable rows per service in sliding windows over sent time (UTC)."""
    is_unusable = F.col("ach_date").isNull() | F.col("value").isNull()
    counts_df = (
        feeds.with_reporting_date(feeds.filter_valid_sent_times(submissions))
        .groupBy(F.window("sent_at", length, every), "quality_service")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(feeds.is_current()).alias("current_rows"),
            F.count_if(is_unusable).alias("unusable_rows"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    return upsert_streaming_aggregate(
        counts_df, ["window_start", "quality_service"], folder, "windows"
    )


def unexpected_code_alerts(
    submissions: DataFrame, field_map: DataFrame, metadata: DataFrame, folder: str
) -> DataFrame:
    """Return the unknown indicators and unmapped field names seen so far, with row counts and first and last sent times."""
    known_indicators_df = (
        get_listed_measures(metadata)
        .select("ind_code", F.lit(True).alias("known"))
        .distinct()
    )
    mapped_fields_df = (
        feeds.filter_not_null(field_map, "short_name")
        .select(*FIELD_KEY, F.lit(True).alias("mapped"))
        .distinct()
    )
    problem = F.when(F.col("known").isNull(), "unexpected_indicator").when(
        F.col("mapped").isNull(), "unmapped_field"
    )
    joined_df = join_on_field_keys(
        submissions.join(broadcast_if_small(known_indicators_df), "ind_code", "left"),
        mapped_fields_df,
        "left",
    )
    alerts_df = (
        feeds.with_sent_time(
            feeds.filter_not_null(joined_df.withColumn("problem", problem), "problem")
        )
        .groupBy(*FIELD_KEY, "problem")
        .agg(F.count("*").alias("row_count"), *_build_sent_range_aggregates())
    )
    return upsert_streaming_aggregate(alerts_df, FIELD_KEY, folder, "alerts")


def submission_sessions(
    submissions: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionise each sender's submissions, starting a new session after inactivity longer than ``gap``.

    The stream pre-aggregates each sender's rows into time slots of length ``gap``, as rows in one slot always share
    a session. This handles skew: a bulk loader that sends half of all rows is aggregated before the shuffle and
    spread across its slots. Sessions are derived from the stored slots, so a late row can merge two sessions.
    """
    gap_seconds = int(gap.total_seconds())
    slots_df = (
        feeds.filter_valid_sent_times(
            feeds.filter_not_null(submissions, "submit_user_id")
        )
        .groupBy(
            "submit_user_id",
            F.floor(F.unix_seconds("sent_at") / gap_seconds).alias("slot"),
        )
        .agg(
            *_build_sent_range_aggregates(),
            F.count("*").alias("row_count"),
            F.count_if(F.col("last_submission") == SUPERSEDED).alias("superseded_rows"),
        )
    )
    sender_window = Window.partitionBy("submit_user_id").orderBy("slot")
    idle_seconds = F.unix_seconds("first_sent_at") - F.unix_seconds(
        F.lag("last_sent_at").over(sender_window)
    )
    return (
        upsert_streaming_aggregate(
            slots_df, ["submit_user_id", "slot"], folder, "slots"
        )
        .withColumn("after_pause", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("after_pause").over(sender_window))
        .groupBy("submit_user_id", "session")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("superseded_rows").alias("superseded_rows"),
        )
        .drop("session")
    )


def return_completion(
    submissions: DataFrame,
    field_map: DataFrame,
    folder: str,
    indicators: Sequence[str] = PAYMENT_INDICATORS,
) -> DataFrame:
    """For each return, count the indicators' numerators and denominators received, and record when it was complete."""
    measure_map_df = field_map.filter(
        F.col("short_name").isin(NUMERATOR, DENOMINATOR)
    ).select(*FIELD_KEY, "short_name")
    first_sent_times = [
        F.min(
            F.when(
                (F.col("ind_code") == indicator) & (F.col("short_name") == measure),
                F.col("sent_at"),
            )
        )
        for indicator in indicators
        for measure in (NUMERATOR, DENOMINATOR)
    ]
    received_count = F.size(F.array_compact("arrivals"))
    status_df = (
        join_on_field_keys(
            feeds.filter_valid_sent_times(
                feeds.filter_usable_rows(feeds.filter_not_null(submissions, "org_code"))
            ),
            measure_map_df,
            "left",
        )
        .groupBy(RETURN_KEY)
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.array(*first_sent_times).alias("arrivals"),
        )
        .select(
            *RETURN_KEY,
            "first_sent_at",
            received_count.alias("items_received"),
            F.when(
                received_count == len(first_sent_times), F.array_max("arrivals")
            ).alias("completed_at"),
        )
    )
    return upsert_streaming_aggregate(status_df, RETURN_KEY, folder, "status")
