"""Achievement rates per practice, peer rankings, and rollups by geography and merged organisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.numbers import safe_divide
from tallypress.keys import CELL_KEY, PEER_KEY, RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.cells import (
    filter_complete_cells,
    build_fraction_aggregates,
    filter_valid_rates,
)
from tallypress.operators.conform import map_distinct_measures
from tallypress.operators.dictionaries import with_pca_flag
from tallypress.operators.geography import resolve_geography
from tallypress.operators.joins import join_lookup
from tallypress.operators.ordering import compute_rank_counts
from tallypress.operators.register import filter_practices
from tallypress.operators.succession import find_connected_components
from tallypress.storage.scratch import materialise
from tallypress.vocabulary import DENOMINATOR, NUMERATOR, UNALLOCATED

# Rates for smaller cohorts are too noisy to rank.
MIN_RANKED_COHORT = 10

# Geography hierarchy, ordered from coarsest to finest.
GEOGRAPHY_COLUMNS = ["region_code", "district_code", "network_code"]


def _build_total_aggregates() -> list:
    sums = (
        F.sum(col_name).alias(col_name) for col_name in ("numerator", "denominator")
    )
    return [F.count("*").alias("org_count"), *sums]


def compute_practice_rates(
    submissions_df: DataFrame,
    register_df: DataFrame,
    field_map_df: DataFrame,
    metadata_df: DataFrame,
) -> DataFrame:
    """Compute achievement and PCA rates per practice, indicator and date. Output is unmasked, for internal use."""
    mapped_df = map_distinct_measures(
        feeds.filter_not_null(
            feeds.filter_current_rows(submissions_df), "ind_code", "value"
        ),
        field_map_df,
    )
    measures_df = with_pca_flag(
        mapped_df.select(*CELL_KEY, "measure", "value"), metadata_df
    )
    rate_inputs_df = measures_df.filter(
        F.col("is_pca") | F.col("measure").isin(NUMERATOR, DENOMINATOR)
    )
    pca_total_agg = F.sum(F.when(F.col("is_pca"), F.col("value")).otherwise(0)).alias(
        "pca_total"
    )
    cells_df = (
        filter_practices(rate_inputs_df, register_df)
        .distinct()
        .groupBy(CELL_KEY)
        .agg(*build_fraction_aggregates("measure"), pca_total_agg)
    )
    denominator = F.col("denominator")
    pca_total = F.col("pca_total")
    return feeds.filter_valid_dates(
        feeds.filter_not_null(cells_df, "denominator")
    ).withColumns(
        {
            "achievement_rate": safe_divide(F.col("numerator"), denominator),
            "pca_rate": safe_divide(pca_total, denominator + pca_total),
        }
    )


def geography_rollup(cells_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Roll up cells to network, district, region and nation, using membership as of each reporting date."""
    cells_df = materialise(filter_complete_cells(cells_df), "cells")
    geo_cells_df = cells_df.join(
        resolve_geography(cells_df, members_df), RETURN_KEY, "left"
    ).fillna(UNALLOCATED, GEOGRAPHY_COLUMNS)
    grouping_sets = [
        [*PEER_KEY, *GEOGRAPHY_COLUMNS[:depth]]
        for depth in range(len(GEOGRAPHY_COLUMNS) + 1)
    ]
    geo_level = (
        F.when(F.col("network_code").isNotNull(), "network")
        .when(F.col("district_code").isNotNull(), "district")
        .when(F.col("region_code").isNotNull(), "region")
        .otherwise("nation")
    )
    return (
        geo_cells_df.groupingSets(grouping_sets, *PEER_KEY, *GEOGRAPHY_COLUMNS)
        .agg(*_build_total_aggregates())
        .select(
            *PEER_KEY,
            geo_level.alias("geo_level"),
            *GEOGRAPHY_COLUMNS,
            "org_count",
            "numerator",
            "denominator",
        )
        .withColumn("rate", safe_divide(F.col("numerator"), F.col("denominator")))
    )


def aggregate_by_code_family(
    cells_df: DataFrame, code_history_df: DataFrame
) -> DataFrame:
    """Aggregate cells over historically linked organisation codes, so time series stay comparable across mergers."""
    components_df = find_connected_components(code_history_df)
    family_sizes_df = components_df.groupBy("family_code").agg(
        F.count("*").alias("family_size")
    )
    return (
        filter_complete_cells(cells_df)
        .join(components_df, "org_code", "left")
        .groupBy(F.coalesce("family_code", "org_code").alias("family_code"), *PEER_KEY)
        .agg(*_build_total_aggregates())
        .join(family_sizes_df, "family_code", "left")
        .fillna({"family_size": 1})
        .select(
            "family_code",
            *PEER_KEY,
            "family_size",
            "org_count",
            "numerator",
            "denominator",
        )
    )


def rank_rates(cells_df: DataFrame, min_cohort: int = MIN_RANKED_COHORT) -> DataFrame:
    """Rank organisations by rate within each date and indicator, and add the group's exact median rate."""
    rates_df = materialise(
        filter_valid_rates(cells_df, min_cohort).select(*CELL_KEY, "rate"), "rates"
    )
    rank_counts_df = materialise(
        compute_rank_counts(rates_df, PEER_KEY, "rate"), "standings"
    )
    below_count = F.col("below")
    tied_count = F.col("tied")
    peer_count = F.col("group_size")
    # Matches the one distinct rate that covers the median position, or the two on either side of it.
    is_at_median = (2 * below_count <= peer_count) & (
        peer_count <= 2 * (below_count + tied_count)
    )
    medians_df = (
        rank_counts_df.filter(is_at_median)
        .groupBy(PEER_KEY)
        .agg(F.avg("rate").alias("median_rate"))
    )
    return join_lookup(
        join_lookup(rates_df, rank_counts_df, [*PEER_KEY, "rate"]), medians_df, PEER_KEY
    ).select(
        *CELL_KEY,
        "rate",
        (peer_count - below_count - tied_count + 1).alias("rate_rank"),
        peer_count.alias("peer_count"),
        (below_count / peer_count).alias("share_below"),
        "median_rate",
    )
