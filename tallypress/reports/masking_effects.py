"""Internal reports on masked values and the resulting information loss. Each reporting date is a separate run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.keys import CELL_KEY, PEER_KEY
from tallypress.operators import masking
from tallypress.operators.dictionaries import get_listed_measures, with_pca_flag
from tallypress.vocabulary import PCA

# The current threshold, followed by stricter ones for comparison.
THRESHOLDS = (masking.SMALL_DENOMINATOR_THRESHOLD, 3, 5, 8, 10)


def summarise_masking_rules(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each indicator's masking rule, derived from its data, with its PCA count from the dictionary."""
    dictionary_counts = (
        get_listed_measures(metadata)
        .filter(F.col("measure_type") == PCA)
        .groupBy("ind_code")
        .agg(F.count_distinct("measure").alias("dictionary_pca_count"))
    )
    pca_counts = masking.count_pca_measures(with_pca_flag(facts, metadata))
    return (
        pca_counts.join(dictionary_counts, "ind_code", "left")
        .fillna(0)
        .select(*pca_counts.columns, "dictionary_pca_count")
    )


def _get_cells_masked_by_rule(
    rule: str, facts: DataFrame, metadata: DataFrame
) -> DataFrame:
    return masking.compute_masked_cells(facts, metadata).filter(
        F.col("masked") & (F.col("masking_rule") == rule)
    )


def build_single_pca_log(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the groups masked by the single-PCA rule, with the small denominator and PCA value that triggered it."""
    is_pca = F.col("is_pca")
    return (
        _get_cells_masked_by_rule(masking.SINGLE, facts, metadata)
        .groupBy(CELL_KEY)
        .agg(
            F.max(F.when(is_pca, F.col("measure"))).alias("pca_measure"),
            F.min(
                F.when(masking.PER_DATE_COLUMNS.is_denominator(), F.col("lowest"))
            ).alias("lowest_denominator"),
            F.max(F.when(is_pca, F.col("highest"))).alias("highest_pca"),
            F.sum("row_count").alias("masked_rows"),
        )
    )


def build_multiple_pca_log(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the groups masked because one of multiple PCAs accounts for a zero denominator, with that PCA's mean."""
    is_nonzero = F.col("total") != 0
    return (
        _get_cells_masked_by_rule(masking.MULTIPLE, facts, metadata)
        .groupBy(CELL_KEY)
        .agg(
            F.max(F.when(is_nonzero, F.col("measure"))).alias("pca_measure"),
            F.max(F.when(is_nonzero, F.col("total") / F.col("row_count"))).alias(
                "pca_mean"
            ),
            F.sum("row_count").alias("masked_rows"),
        )
    )


def compute_information_loss(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compare each true national total with the sum of its unmasked values."""
    is_masked = F.col("masked")
    true_total = F.col("true_total")
    return (
        masking.compute_masked_cells(facts, metadata)
        .groupBy(*PEER_KEY, "measure")
        .agg(
            F.sum("total").alias("true_total"),
            F.sum(F.when(is_masked, 0).otherwise(F.col("total"))).alias(
                "visible_total"
            ),
            F.sum(F.when(is_masked, F.col("row_count")).otherwise(0)).alias(
                "masked_rows"
            ),
        )
        .withColumn(
            "hidden_share",
            F.try_divide(true_total - F.col("visible_total"), true_total),
        )
    )


def compute_threshold_sensitivity(
    facts: DataFrame, metadata: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the organisations and rows the single-PCA rule would mask at each denominator threshold, in one pass."""
    flagged_facts = with_pca_flag(facts, metadata)
    is_pca = F.col("is_pca")
    is_denominator = masking.PER_DATE_COLUMNS.is_denominator()
    value = F.col("value")
    group_stats = flagged_facts.groupBy(CELL_KEY).agg(
        F.min(F.when(is_denominator, value)).alias("lowest_denominator"),
        F.bool_or(is_pca & (value > 0)).alias("positive_pca"),
        F.count_if(is_pca | is_denominator).alias("maskable_rows"),
    )

    def build_threshold_metrics(threshold: int):
        is_masked = F.col("positive_pca") & (F.col("lowest_denominator") < threshold)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count("*").alias("org_count"),
            F.count_if(is_masked).alias("masked_orgs"),
            F.sum(F.when(is_masked, F.col("maskable_rows")).otherwise(0)).alias(
                "masked_rows"
            ),
        )

    single_pca_indicators = masking.count_pca_measures(
        flagged_facts.filter(is_pca)
    ).filter(F.col("masking_rule") == masking.SINGLE)
    return (
        group_stats.groupBy(PEER_KEY)
        .agg(F.array(*map(build_threshold_metrics, thresholds)).alias("outcomes"))
        .join(single_pca_indicators, PEER_KEY)
        .select(*PEER_KEY, F.inline("outcomes"))
    )
