"""Maintain a table of the latest value of every field through incremental upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallypress.functions.dates import date_literal, to_utc_date
from tallypress.keys import FIELD_KEY, RETURN_KEY
from tallypress.operators import feeds
from tallypress.schemas import COUNT, DATE, NEW_LAYOUT, TEXT, TIME, schema
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.buckets import ROWS_PER_BUCKET, BucketSpec, BucketedUpsertTable
from tallypress.storage.scratch import materialise, step_scratch
from tallypress.storage.tables import AppendTable

CURRENT_VALUES_SCHEMA = schema(
    org_code=TEXT,
    ach_date=DATE,
    ind_code=TEXT,
    field_name=TEXT,
    value=COUNT,
    sent_at=TIME,
    first_sent_at=TIME,
)
MERGE_KEYS = [*RETURN_KEY, *FIELD_KEY]
QUARANTINE_SCHEMA = StructType([*NEW_LAYOUT, StructField("reason", TEXT)])


def _candidates(submissions: DataFrame) -> DataFrame:
    valid_df = feeds.filter_valid_sent_times(
        feeds.filter_usable_rows(feeds.filter_not_null(submissions, *MERGE_KEYS))
    )
    return valid_df.withColumn("first_sent_at", F.col("sent_at")).select(
        CURRENT_VALUES_SCHEMA.names
    )


def _get_rejected_rows(submissions: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("day").isNull(), "bad_date")
        .when(F.col("value").isNull(), "no_value")
        .when(feeds.has_missing_code(), "no_code")
        .when(F.col("sent_at").isNull(), "bad_sent_time")
    )
    parsed_df = feeds.with_sent_time(feeds.with_reporting_date(submissions, into="day"))
    return feeds.filter_not_null(parsed_df.withColumn("reason", reason), "reason")


def _newest() -> list[Column]:
    latest = F.max(F.struct("sent_at", "value"))
    return [
        *(latest[name].alias(name) for name in ("value", "sent_at")),
        F.min("first_sent_at").alias("first_sent_at"),
    ]


class CurrentValuesTable:
    """Stores each field's latest value (the greatest on a tie) and the time the field was first sent.

    Merges only take maxima and minima, so they are idempotent and independent of load order. The table is
    bucketed by key, and a merge reads and rewrites only the buckets that its load affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        bucket_spec = BucketSpec(["org_code", *FIELD_KEY], rows_per_bucket)
        self.table = BucketedUpsertTable(
            spark, f"{base_path}/current_values", CURRENT_VALUES_SCHEMA, bucket_spec
        )
        self.set_aside = AppendTable(spark, f"{base_path}/set_aside", QUARANTINE_SCHEMA)

    def merge_load(self, submissions: DataFrame, load_id: str) -> None:
        """Upsert one load. ``load_id`` prevents a replay from quarantining the same rows twice."""
        self.set_aside.append(_get_rejected_rows(submissions), load_id)
        self.set_aside.compact_if_due()
        with step_scratch(), size_shuffle_for_tables(submissions):
            self.table.merge(
                materialise(
                    _candidates(submissions).groupBy(MERGE_KEYS).agg(*_newest()), "load"
                ),
                *_newest(),
            )

    def catch_up(self, submissions: DataFrame, load_id: str) -> None:
        """Upsert a backlog as one load per calendar month of sent time."""
        self.set_aside.append(_get_rejected_rows(submissions), load_id)
        month = F.trunc(to_utc_date(F.col("sent_at")), "month").alias("month")
        with step_scratch(), size_shuffle_for_tables(submissions):
            loads_df = materialise(
                _candidates(submissions).groupBy(month, *MERGE_KEYS).agg(*_newest()),
                "loads",
                ["month"],
            )
            for (month_start,) in sorted(loads_df.select("month").distinct().collect()):
                self.table.merge(
                    loads_df.filter(F.col("month") == date_literal(month_start)),
                    *_newest(),
                )
