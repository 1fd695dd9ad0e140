"""Build the indicator and measure dictionaries from the manually maintained metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.operators.joins import broadcast_if_small, equi_join, with_lookup_flag
from tallypress.vocabulary import DENOMINATOR, NOT_APPLICABLE, NUMERATOR, PCA

# The indicators that earn payment; the others are collected as management information (MI).
PAYMENT_INDICATORS = ("BRW11", "SLR42")

# Suffix appended to descriptions that are just "Numerator" or "Denominator".
COUNT_DESCRIPTION = " count for indicator"


def _read(metadata_df: DataFrame, *columns: str) -> DataFrame:
    return metadata_df.select(
        *(F.nullif(name, F.lit(NOT_APPLICABLE)).alias(name) for name in columns)
    )


def _build_measure_code() -> Column:
    """Build the measure code. Numerators and denominators have no short code, so their type is used instead."""
    measure_type = F.col("measure_type")
    return F.when(measure_type.isin(NUMERATOR, DENOMINATOR), measure_type).otherwise(
        F.col("short_code")
    )


def build_indicator_dictionary(
    metadata_df: DataFrame, payment_indicators: Sequence[str] = PAYMENT_INDICATORS
) -> DataFrame:
    """Return one row per distinct indicator, description and ruleset, with ``indicator_use`` (Payment or MI)."""
    indicator_use = F.when(
        F.col("indicator_id").isin(list(payment_indicators)), "Payment"
    ).otherwise("MI")
    indicators_df = _read(
        metadata_df, "indicator_id", "indicator_description", "ruleset"
    ).distinct()
    return indicators_df.withColumn("indicator_use", indicator_use)


def build_measure_dictionary(metadata_df: DataFrame) -> DataFrame:
    """Return one row per distinct short code, description and type, with the measure code used in the facts."""
    description = F.col("measure_description")
    expanded_description = F.when(
        description.isin(NUMERATOR, DENOMINATOR),
        F.concat(description, F.lit(COUNT_DESCRIPTION)),
    )
    measures_df = _read(
        metadata_df, "short_code", "measure_description", "measure_type"
    ).distinct()
    return measures_df.select(
        _build_measure_code().alias("measure_id"),
        expanded_description.otherwise(description).alias("measure_description"),
        "measure_type",
    )


def get_listed_measures(metadata_df: DataFrame) -> DataFrame:
    """Return ``ind_code``, ``measure`` and ``measure_type`` for every metadata row. All three are nullable."""
    measures_df = _read(metadata_df, "indicator_id", "short_code", "measure_type")
    return measures_df.select(
        F.col("indicator_id").alias("ind_code"),
        _build_measure_code().alias("measure"),
        "measure_type",
    )


def with_pca_flag(
    facts_df: DataFrame, metadata_df: DataFrame, measure_col: str = "measure"
) -> DataFrame:
    """Add ``is_pca``, which is true if the metadata lists the measure as a PCA under any indicator."""
    pca_measures_df = get_listed_measures(metadata_df).filter(
        F.col("measure_type") == PCA
    )
    return with_lookup_flag(
        facts_df, "is_pca", pca_measures_df.select(F.col("measure").alias(measure_col))
    )


def with_ruleset(facts_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Left join ``ruleset`` onto the facts, producing one row per matching indicator dictionary entry."""
    rulesets_df = build_indicator_dictionary(metadata_df).select(
        F.col("indicator_id").alias("ind_code"), "ruleset"
    )
    return equi_join(facts_df, broadcast_if_small(rulesets_df), ["ind_code"], "left")
