"""Validate feeds before a release, reconcile row counts across stages, and compare the two feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.text import tidy_upper
from tallypress.keys import FIELD_KEY, RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.conform import (
    conform,
    join_on_field_keys,
    map_distinct_measures,
)
from tallypress.operators.dictionaries import build_measure_dictionary
from tallypress.operators.joins import broadcast_if_small
from tallypress.operators.register import attach_names, get_practice_codes
from tallypress.operators.removal import with_withdrawn_flag
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.scratch import materialise, generate_scratch_path
from tallypress.vocabulary import EXCLUSION, UNALLOCATED

# Raw dates are free text with unbounded cardinality, so cap the number listed in an error message.
MAX_DATES_IN_MESSAGE = 1000


class ReleaseBlockedError(ValueError):
    """Raised when a feed fails strict validation. ``failing`` holds all failing dates and is stored at ``path``."""

    def __init__(self, failing: DataFrame, path: str):
        self.failing, self.path = failing, path
        message_rows = (
            failing.select("feed", "ach_date_text")
            .orderBy("feed", "ach_date_text")
            .take(MAX_DATES_IN_MESSAGE)
        )
        formatted_dates = ", ".join(
            f"{text!r} ({feed} feed)" for feed, text in message_rows
        )
        super().__init__(
            f"{failing.count()} reporting dates don't pass: {formatted_dates}. The full table is at {path}"
        )


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` column over the rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def validate_release_feeds(
    *feeds_to_check: DataFrame, strict: bool = False
) -> DataFrame:
    """Profile feeds by raw reporting date. A date passes if it is valid and none of its rows has a null value.

    With ``strict``, any failing date raises :class:`ReleaseBlockedError`.
    """
    with size_shuffle_for_tables(*feeds_to_check):
        profile = materialise(
            reduce(DataFrame.union, map(_profile_feed_by_date, feeds_to_check)), "gate"
        )
    if strict:
        spark = profile.sparkSession
        failing = profile.filter(~F.col("passes"))
        if not failing.isEmpty():
            path = generate_scratch_path(spark, "failing-dates")
            failing.write.parquet(path)
            raise ReleaseBlockedError(
                spark.read.schema(failing.schema).parquet(path), path
            )
    return profile


def _profile_feed_by_date(feed: DataFrame) -> DataFrame:
    metrics = {
        "row_count": F.sum("count"),
        "repeated_rows": F.sum(F.col("count") - 1),
        "null_code_rows": _count_rows_where(feeds.has_missing_code()),
        "null_value_rows": _count_rows_where(F.col("value").isNull()),
        "negative_value_rows": _count_rows_where(F.col("value") < 0),
    }
    row_counts = feed.groupBy(feed.columns).count()
    per_date = row_counts.groupBy("ach_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    is_valid_date = F.col("day").isNotNull()
    return feeds.with_reporting_date(per_date, into="day").select(
        F.lit(feeds.detect_layout(feed)).alias("feed"),
        F.col("ach_date").alias("ach_date_text"),
        *metrics,
        is_valid_date.alias("date_is_real"),
        (is_valid_date & (F.col("null_value_rows") == 0)).alias("passes"),
    )


def row_reconciliation(
    submissions: DataFrame, register: DataFrame, field_map: DataFrame
) -> DataFrame:
    """Reconcile raw and conformed row counts by date and outcome. Invalid dates are grouped into one row."""
    mapped_fields = field_map.select(*FIELD_KEY, F.lit(True).alias("mapped")).distinct()
    has_value = F.col("value").isNotNull().alias("has_value")
    # Pre-aggregate so that the register is joined to only a few rows per organisation.
    org_counts = (
        join_on_field_keys(submissions, mapped_fields, "left")
        .groupBy(*RETURN_KEY, has_value, feeds.is_current().alias("current"), "mapped")
        .count()
        .join(
            get_practice_codes(register).withColumn("practice", F.lit(True)),
            "org_code",
            "left",
        )
    )
    outcome = (
        F.when(F.col("ach_date").isNull() | ~F.col("has_value"), "unusable")
        .when(F.col("practice").isNull(), "other_org")
        .when(~F.col("current"), "superseded")
        .otherwise("kept")
    )
    raw_counts = (
        feeds.with_reporting_date(org_counts)
        .groupBy("ach_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            _count_rows_where(outcome == "unusable").alias("unusable_rows"),
            _count_rows_where(outcome == "other_org").alias("other_org_rows"),
            _count_rows_where(outcome == "superseded").alias("superseded_rows"),
            _count_rows_where(outcome == "kept").alias("kept_rows"),
            _count_rows_where((outcome == "kept") & F.col("mapped").isNull()).alias(
                "unmapped_rows"
            ),
        )
    )
    with size_shuffle_for_tables(submissions):
        conformed_counts = (
            conform(submissions, register, field_map).groupBy("ach_date").count()
        )
        reconciled = raw_counts.join(
            conformed_counts.toDF("ach_date", "conformed_rows"), "ach_date", "left"
        )
        return materialise(reconciled, "fates").fillna(0)


def release_reconciliation(
    facts: DataFrame, register: DataFrame, metadata: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count, per date, the rows added or removed by each step from the facts to the published file.

    Joins that match multiple names or dictionary entries duplicate rows; exclusions and withdrawals remove them.
    """
    entries_by_measure = build_measure_dictionary(metadata).groupBy(
        F.col("measure_id").alias("measure")
    )
    is_exclusion = F.col("measure_type") == EXCLUSION
    entry_counts = entries_by_measure.agg(
        F.count("*").alias("entries"), F.count_if(is_exclusion).alias("dropped")
    )
    enriched_facts = with_withdrawn_flag(
        facts.fillna(UNALLOCATED, ["ind_code", "measure"]), rules
    ).join(broadcast_if_small(entry_counts), "measure", "left")
    retained_count = F.coalesce(F.col("entries") - F.col("dropped"), F.lit(1))
    counts_per_name = {
        "entry_copies": F.coalesce(F.col("entries") - 1, F.lit(0)),
        "excluded_rows": F.coalesce("dropped", F.lit(0)),
        "withdrawn_rows": F.when(F.col("withdrawn"), retained_count).otherwise(0),
        "published_rows": F.when(F.col("withdrawn"), 0).otherwise(retained_count),
    }
    returns = enriched_facts.groupBy(RETURN_KEY).agg(
        F.count("*").alias("fact_rows"),
        *(
            F.sum(count_expr).alias(name)
            for name, count_expr in counts_per_name.items()
        ),
    )
    # Materialise because attach_names reads its input several times and the facts may be expensive to recompute.
    returns = materialise(returns, "returns")
    name_count = F.col("count")
    return (
        attach_names(returns, register)
        .groupBy(returns.columns)
        .count()
        .groupBy("ach_date")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum((name_count - 1) * F.col("fact_rows")).alias("name_copies"),
            *(F.sum(name_count * F.col(name)).alias(name) for name in counts_per_name),
        )
    )


def omitted_organisations(
    submissions: DataFrame, register: DataFrame, members: DataFrame
) -> DataFrame:
    """Find organisation codes whose current rows are dropped by the practice filter, with the likely reason."""

    def build_flag_lookup(codes: DataFrame, join_key: str, flag_col: str) -> DataFrame:
        return codes.toDF(join_key).distinct().withColumn(flag_col, F.lit(True))

    reporting_orgs = feeds.filter_valid_dates(
        feeds.filter_current_rows(submissions)
        .groupBy(RETURN_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    reason = (
        F.when(F.col("org_code").isNull(), "no_code")
        .when(F.col("registered"), "other_setting")
        .when(F.col("network"), "network")
        .when(F.col("miskeyed"), "miskeyed")
        .otherwise("unlisted")
    )
    return (
        reporting_orgs.join(get_practice_codes(register), "org_code", "left_anti")
        .join(
            build_flag_lookup(register.select("code"), "org_code", "registered"),
            "org_code",
            "left",
        )
        .join(
            build_flag_lookup(members.select("network_code"), "org_code", "network"),
            "org_code",
            "left",
        )
        .withColumn("tidied", tidy_upper(F.col("org_code")))
        .join(
            build_flag_lookup(get_practice_codes(register), "tidied", "miskeyed"),
            "tidied",
            "left",
        )
        .select("ach_date", "org_code", reason.alias("reason"), "row_count")
    )


def parallel_run_differences(
    submissions: DataFrame, legacy: DataFrame, field_map: DataFrame
) -> DataFrame:
    """Find mismatches in returns present in both feeds, comparing each feed's maximum value per measure."""
    measure_keys = [*RETURN_KEY, "ind_code", "measure"]
    old_df = feeds.filter_not_null(
        legacy.withColumnRenamed("field_name", "measure"), *measure_keys, "value"
    )
    new_df = feeds.filter_not_null(
        map_distinct_measures(feeds.filter_current_rows(submissions), field_map),
        *measure_keys,
        "value",
    )
    # The feeds overlap for only a few months, so filtering by date lets the scans skip the rest.
    common_dates = set(feeds.collect_reporting_dates(submissions)) & set(
        feeds.collect_reporting_dates(legacy)
    )
    old_df, new_df = (
        feeds.filter_by_dates(df, sorted(common_dates)).select(
            *measure_keys, F.col("value").alias(name)
        )
        for df, name in ((old_df, "old_value"), (new_df, "new_value"))
    )
    common_returns = (
        old_df.select(RETURN_KEY)
        .distinct()
        .join(new_df.select(RETURN_KEY).distinct(), RETURN_KEY, "left_semi")
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    differences = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(measure_keys)
        .agg(F.max(old_value).alias("old_value"), F.max(new_value).alias("new_value"))
        .filter(~old_value.eqNullSafe(new_value))
    )
    status = (
        F.when(new_value.isNull(), "only_old")
        .when(old_value.isNull(), "only_new")
        .otherwise("differs")
    )
    return feeds.filter_valid_dates(
        differences.join(common_returns, RETURN_KEY, "left_semi")
    ).withColumn("status", status)
