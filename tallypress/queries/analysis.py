"""Analytical queries for rates, trends, mergers and model estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallypress.models import (
    anomalies,
    forecast,
    imputation,
    peer_groups,
    resubmission,
    shrinkage,
)
from tallypress.operators import succession
from tallypress.queries.inputs import load_legacy_cells
from tallypress.reports import achievement, plausibility
from tallypress.sources.tables import TableReader

# Dates held out from training, so that predictions can be compared with actual values.
FORECAST_DATE = date(2025, 2, 28)
HOLDOUT_DATE = date(2024, 11, 30)
FIRST_SCORED_DATE = date(2025, 7, 1)


def achievement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practice's achievement rate and PCA rate per indicator and month of the new feed."""
    inputs = TableReader(spark, data_dir).read(
        "submissions", "org_register", "field_map", "indicator_metadata"
    )
    return achievement.compute_practice_rates(*inputs)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up achievement to network, district, region and national level."""
    tables = TableReader(spark, data_dir)
    return achievement.geography_rollup(
        load_legacy_cells(tables), tables["network_members"]
    )


def practice_rate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by rate within each indicator and month."""
    return achievement.rank_rates(load_legacy_cells(TableReader(spark, data_dir)))


def trend_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's national total with the previous month on a like-for-like basis."""
    return plausibility.compute_national_trends(
        *TableReader(spark, data_dir).read("submissions", "org_register", "field_map")
    )


def implausible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that are inconsistent with each other or with the previous return."""
    return plausibility.implausible_counts(
        load_legacy_cells(TableReader(spark, data_dir))
    )


def stale_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisations whose extract appears stale, with identical values in consecutive months."""
    return plausibility.find_stale_runs(load_legacy_cells(TableReader(spark, data_dir)))


def trimmed_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlying rates by iterative trimming, so that extreme outliers don't hide smaller ones."""
    return plausibility.find_trimmed_outliers(
        load_legacy_cells(TableReader(spark, data_dir))
    )


def resolve_successor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each closed or merged organisation to its final successor code."""
    return succession.resolve_final_successors(
        TableReader(spark, data_dir)["code_history"]
    )


def merger_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate achievement over each group of codes connected by mergers or splits."""
    tables = TableReader(spark, data_dir)
    return achievement.aggregate_by_code_family(
        load_legacy_cells(tables), tables["code_history"]
    )


def cluster_practice_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organisations into four peer groups with similar achievement profiles."""
    return peer_groups.assign_peer_groups(
        load_legacy_cells(TableReader(spark, data_dir))
    )


def forecast_next_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each organisation's rates for the legacy feed's last month from the preceding months."""
    return forecast.forecast_rates(
        load_legacy_cells(TableReader(spark, data_dir)), FORECAST_DATE
    )


def impute_missing_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute cohort sizes for missing months, holding out one month to measure the error."""
    return imputation.impute_denominators(
        load_legacy_cells(TableReader(spark, data_dir)), HOLDOUT_DATE
    )


def shrink_small_practice_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the rates of small cohorts towards a prior fitted per month and indicator."""
    return shrinkage.compute_shrunk_rates(
        load_legacy_cells(TableReader(spark, data_dir))
    )


def predict_resubmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resubmission risk of each recent version of a return, using a model trained on earlier months."""
    return resubmission.score_resubmission_risk(
        TableReader(spark, data_dir)["submissions"], FIRST_SCORED_DATE
    )


def score_anomalous_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current returns by their deviation from the values expected given their history and reporting month."""
    return anomalies.score_return_anomalies(
        *TableReader(spark, data_dir).read("submissions", "field_map")
    )
