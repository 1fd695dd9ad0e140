"""Alert on numerators that exceed a denominator in the same submission, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallypress.operators import feeds
from tallypress.operators.conform import map_distinct_measures
from tallypress.operators.joins import join_lookup
from tallypress.operators.sieve import KeyBitmapFilter
from tallypress.schemas import COUNT, DATE, TEXT, TIME, schema
from tallypress.storage.buckets import ROWS_PER_BUCKET, BucketedAppendTable, BucketSpec
from tallypress.storage.scratch import materialise
from tallypress.storage.tables import AppendTable
from tallypress.streaming.facts import append_deduplicated
from tallypress.streaming.runner import process_available_batches
from tallypress.vocabulary import DENOMINATOR, NUMERATOR

# Join key that matches a numerator to its denominator.
_SUBMISSION_KEY_TYPES = {
    "org_code": TEXT,
    "submit_user_id": TEXT,
    "ach_date": DATE,
    "ind_code": TEXT,
    "sent_at": TIME,
}
SUBMISSION_KEYS = list(_SUBMISSION_KEY_TYPES)

FIGURES_SCHEMA = schema(
    **_SUBMISSION_KEY_TYPES, is_numerator=BooleanType(), value=COUNT
)
ALERTS_SCHEMA = schema(**_SUBMISSION_KEY_TYPES, numerator=COUNT, denominator=COUNT)

FIGURES_PER_BLOCK = 500


def _find_numerators_over_denominator(values_df: DataFrame) -> DataFrame:
    """Return the pairs in each submission where the numerator exceeds the denominator and at least one ``is_new``.

    A provider's many sites may share a submission, so this avoids comparing all pairs. One number exceeds
    another if it has a 1 at the most significant bit where they differ. Joining a numerator's set bits to
    a denominator's unset bits on the higher-order prefix therefore yields exactly those pairs, once each.
    """
    is_numerator, value, max_numerator, min_denominator = (
        F.col(name) for name in ("is_numerator", "value", "highest", "lowest")
    )
    candidate_keys_df = (
        values_df.groupBy(SUBMISSION_KEYS)
        .agg(
            F.max(F.when(is_numerator, value)).alias("highest"),
            F.min(F.when(~is_numerator, value)).alias("lowest"),
            F.bool_or("is_new").alias("has_news"),
        )
        .filter((max_numerator > min_denominator) & F.col("has_news"))
        .drop("has_news")
    )
    has_violation = F.when(is_numerator, value > min_denominator).otherwise(
        value < max_numerator
    )
    candidates_df = materialise(
        join_lookup(
            values_df, candidate_keys_df, SUBMISSION_KEYS, condition=has_violation
        ),
        "excesses",
    )

    # Flip the sign bit so that unsigned bit order matches signed numeric order.
    shifted_bits = F.call_function(
        "shiftrightunsigned", value.bitwiseXOR(-(2**63)), F.col("place")
    )
    may_differ = (
        F.call_function(
            "shiftrightunsigned",
            max_numerator.bitwiseXOR(min_denominator),
            F.col("place"),
        )
        != 0
    )
    prefixes_df = (
        candidates_df.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(may_differ & (shifted_bits.bitwiseAND(1) == is_numerator.cast("long")))
        .select(
            *SUBMISSION_KEYS,
            "place",
            F.shiftrightunsigned(shifted_bits, 1).alias("above"),
            is_numerator,
            value,
            "is_new",
        )
    )
    return _pairs(prefixes_df, [*SUBMISSION_KEYS, "place", "above"]).filter(
        F.col("new_numerator") | F.col("new_denominator")
    )


def _pairs(df: DataFrame, key: list[str]) -> DataFrame:
    """Join every numerator to every denominator with the same key.

    Skewed keys are salted: a large side is hashed into blocks, and each block is replicated across the other side's.
    """
    side_filters = {
        "numerator": F.col("is_numerator"),
        "denominator": ~F.col("is_numerator"),
    }
    block_counts = (
        F.ceil(F.count_if(is_side) / FIGURES_PER_BLOCK).alias(side)
        for side, is_side in side_filters.items()
    )
    block_counts_df = (
        df.groupBy(key)
        .agg(*block_counts)
        .filter((F.least(*side_filters) > 0) & (F.greatest(*side_filters) > 1))
    )
    skewed_keys_df = materialise(block_counts_df, "crowded")
    if not skewed_keys_df.isEmpty():
        df = join_lookup(df, skewed_keys_df, key, "left").fillna(1, list(side_filters))
        for side, is_side in side_filters.items():
            hashed_block = F.array(F.pmod(F.xxhash64("value"), side))
            all_blocks = F.sequence(F.lit(0), F.col(side) - 1)
            df = df.withColumn(
                f"{side}_block",
                F.explode(F.when(is_side, hashed_block).otherwise(all_blocks)),
            )
        key = [*key, *(f"{side}_block" for side in side_filters)]
        # An explicit partition count stops AQE from coalescing blocks, whose input is small but whose output is large.
        df = df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
        )
    numerators_df, denominators_df = (
        df.filter(is_side)
        .select(*key, "value", "is_new")
        .toDF(*key, side, f"new_{side}")
        for side, is_side in side_filters.items()
    )
    return numerators_df.join(denominators_df, key)


def numerator_alerts(
    submissions: DataFrame,
    field_map: DataFrame,
    folder: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append each alert to the alerts table exactly once, and return the table's rows.

    A matching value may arrive months later, so distinct values are stored in a table bucketed by submission key.
    Each batch reads only the buckets for its keys, and shuffles only the stored values that may match them.
    """
    spark = submissions.sparkSession
    values_table = BucketedAppendTable(
        spark,
        f"{folder}/figures",
        FIGURES_SCHEMA,
        BucketSpec(SUBMISSION_KEYS, rows_per_bucket),
    )
    alerts_table = AppendTable(spark, f"{folder}/alerts", ALERTS_SCHEMA)

    def append_alerts(batch_df: DataFrame, batch_no: int) -> None:
        append_deduplicated(values_table, batch_df, batch_no)
        new_df = values_table.read(batch_no)
        affected_df = new_df.withColumn("is_new", F.lit(True))
        if batch_no > 0:
            stored_df = values_table.read_like(new_df, but_not=batch_no)
            candidates_df, _ = KeyBitmapFilter(new_df, F.struct(SUBMISSION_KEYS)).split(
                stored_df, F.struct(SUBMISSION_KEYS)
            )
            affected_df = affected_df.union(
                materialise(
                    candidates_df.withColumn("is_new", F.lit(False)), "partners"
                )
            )
        alerts_table.append(_find_numerators_over_denominator(affected_df), batch_no)
        alerts_table.compact_if_due()

    non_null_df = feeds.filter_not_null(
        submissions, "org_code", "submit_user_id", "ind_code"
    )
    measures_df = map_distinct_measures(
        non_null_df, field_map.filter(F.col("short_name").isin(NUMERATOR, DENOMINATOR))
    )
    stream_df = feeds.filter_valid_sent_times(
        feeds.filter_usable_rows(measures_df)
    ).withColumn("is_numerator", F.col("measure") == NUMERATOR)
    process_available_batches(
        stream_df.select(FIGURES_SCHEMA.names), folder, append_alerts
    )
    return alerts_table.read()
