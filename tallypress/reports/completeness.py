"""Completeness checks for missing returns and for measures missing from submitted returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.keys import RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.conform import map_distinct_measures
from tallypress.operators.dictionaries import get_listed_measures
from tallypress.operators.intervals import explode_by_valid_dates
from tallypress.operators.joins import broadcast_if_small, join_lookup
from tallypress.operators.register import VALIDITY_INTERVALS, is_practice_row


def non_submitting_practices(
    submissions_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Find open practices with no current return for a reporting date, with the last date they reported for."""
    reporting_dates = feeds.collect_reporting_dates(submissions_df)
    expected_df = explode_by_valid_dates(
        register_df.filter(is_practice_row()), reporting_dates, *VALIDITY_INTERVALS
    ).select("code", "ach_date", F.lit(True).alias("due"))
    grouped_returns = feeds.filter_not_null(submissions_df, "org_code").groupBy(
        F.col("org_code").alias("code"), "ach_date"
    )
    submitted_df = feeds.filter_valid_dates(
        grouped_returns.agg(F.bool_or(feeds.is_current()).alias("flagged"))
    )
    has_current_return = F.col("flagged").eqNullSafe(True)
    cumulative_window = Window.partitionBy("code").orderBy("ach_date")
    return (
        expected_df.unionByName(submitted_df, allowMissingColumns=True)
        .groupBy("code", "ach_date")
        .agg(F.bool_or("due").alias("due"), F.bool_or("flagged").alias("flagged"))
        .withColumn(
            "last_reported",
            F.max(F.when(has_current_return, F.col("ach_date"))).over(
                cumulative_window
            ),
        )
        .filter(F.col("due") & ~has_current_return)
        .select(
            "ach_date",
            "code",
            F.col("flagged").isNotNull().alias("sent_unflagged"),
            "last_reported",
        )
    )


def incomplete_returns(
    submissions_df: DataFrame, field_map_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Find the expected measures missing from each return, per indicator.

    A measure is expected if it is listed in the metadata and another return includes it for the same date.
    Submitted measures are encoded as a bitmask of 64-bit words, whose size is independent of the return's row count.
    """
    measure_key = ["ind_code", "measure"]
    bit_index = F.col("place")
    listed_df = (
        feeds.filter_not_null(get_listed_measures(metadata_df), *measure_key)
        .select(measure_key)
        .distinct()
    )
    bit_indexes_df = listed_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("ind_code").orderBy("measure")) - 1,
    )
    measure_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmask_aggs = [
        F.bit_or(F.when(F.floor(bit_index / 64) == word_index, measure_bit))
        for word_index in range(metadata_df.count() // 64 + 1)
    ]

    def is_missing(measure):
        word = F.get("words", F.floor(measure["place"] / 64).cast("int"))
        return ~F.bit_get(word, measure["place"] % 64).eqNullSafe(1)

    current_df = feeds.filter_not_null(
        feeds.filter_current_rows(submissions_df), "org_code", "value"
    )
    submitted_df = map_distinct_measures(current_df, field_map_df).join(
        broadcast_if_small(bit_indexes_df), measure_key
    )
    expected_df = (
        submitted_df.select("ach_date", *measure_key, bit_index)
        .distinct()
        .groupBy("ach_date", "ind_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("measure", bit_index))).alias(
                "expected"
            )
        )
        .groupBy("ach_date")
        .agg(F.collect_list(F.struct("ind_code", "expected")).alias("indicators"))
    )
    bitmasks_df = submitted_df.groupBy(*RETURN_KEY, "ind_code").agg(
        F.array(*bitmask_aggs).alias("words")
    )
    incomplete_df = (
        join_lookup(current_df.select(RETURN_KEY).distinct(), expected_df, ["ach_date"])
        .select(*RETURN_KEY, F.inline("indicators"))
        .join(bitmasks_df, [*RETURN_KEY, "ind_code"], "left")
        .withColumn("missing", F.filter("expected", is_missing)["measure"])
        .filter(F.size("missing") > 0)
    )
    return feeds.filter_valid_dates(incomplete_df).select(
        *RETURN_KEY,
        "ind_code",
        F.size("expected").cast("long").alias("expected_count"),
        F.size("missing").cast("long").alias("missing_count"),
        F.array_join("missing", ",").alias("missing_measures"),
    )
