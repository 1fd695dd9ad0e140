"""Tests that evaluate the models on held-out data and on synthetic data with known results."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallypress.models import (
    anomalies,
    forecast,
    imputation,
    peer_groups,
    resubmission,
    shrinkage,
)
from tallypress.queries import analysis
from tallypress.sources.tables import TableReader
from tests.builders import (
    JANUARY,
    to_multiset,
    make_indicator_counts_df,
    field_map,
    make_current_feed_df,
    make_submission,
)

# April 2024 to March 2025.
MONTH_ENDS = [day.date() for day in pd.date_range("2024-04-30", periods=12, freq="ME")]


def test_peer_group_clusters_are_compact_and_converged(spark, medium_dir):
    result = analysis.cluster_practice_profiles(spark, medium_dir).toPandas()
    rates = result.filter(like="rate_")
    centroids = rates.groupby(result.peer_group).mean()
    squared_distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == result.peer_group
    ).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    )


def test_peer_groups_cluster_identical_profiles_and_exclude_incomplete_ones(spark):
    numerators = {"low": 1, "high": 9}
    rows = [
        (f"{level}{n}", JANUARY, code, numerators[level], 10)
        for level in numerators
        for n in range(5)
        for code in "AB"
    ]
    rows += [
        ("half", JANUARY, "A", 1, 10),
        ("half", JANUARY, "B", 11, 10),
        ("low0", MONTH_ENDS[0], "A", 1, 0),
    ]
    result_df = peer_groups.assign_peer_groups(
        make_indicator_counts_df(spark, rows), ["A", "B"]
    )
    assert sorted(
        to_multiset(result_df, "rate_a", "rate_b", "peer_group").values()
    ) == [5, 5]
    assert len(to_multiset(result_df, "peer_group")) == 2


def test_forecast_outperforms_last_rate_baseline(spark, medium_dir):
    result = analysis.forecast_next_month_rates(spark, medium_dir).toPandas()
    assert (
        result.forecast_rate.between(0, 1).all() and result.actual_rate.count() >= 100
    )
    mae = (
        result[["forecast_rate", "last_rate"]]
        .sub(result.actual_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_rate <= 0.7 * mae.last_rate


def test_forecast_extrapolates_linear_trend_without_target_leakage(spark):
    target_date = MONTH_ENDS[6]
    rows = [
        ("A", day, "I", 50 * month, 1000)
        for month, day in enumerate(MONTH_ENDS[:5], start=1)
    ]
    rows += [
        ("A", target_date, "I", 999, 1000),
        ("A", MONTH_ENDS[7], "I", 0, 1000),
        ("new", target_date, "I", 5, 1000),
    ]
    rows += [("A", date(1900, 1, 31), "once", 10, 20)]
    rows += [("A", MONTH_ENDS[0], "tiny", 1, 19), ("A", MONTH_ENDS[0], "nil", 0, 20)]
    result = {
        row.ind_code: row[2:]
        for row in forecast.forecast_rates(
            make_indicator_counts_df(spark, rows), target_date
        ).collect()
    }
    assert result == {
        "I": (0.25, 0.999, pytest.approx(0.35)),
        "once": (0.5, None, 0.5),
        "nil": (0, None, 0),
    }


def test_imputed_denominators_are_close_to_held_out_values(spark, medium_dir):
    result = analysis.impute_missing_denominators(spark, medium_dir).toPandas()
    assert (result.estimate >= 0).all()
    holdout = result.dropna()
    baseline_error = (
        (holdout.actual - holdout.groupby("ind_code").actual.transform("median"))
        .abs()
        .median()
    )
    assert (
        len(holdout) >= 100
        and (holdout.estimate - holdout.actual).abs().median() <= 0.2 * baseline_error
    )


def test_imputation_interpolates_gaps_and_ignores_outlier_neighbour(spark):
    denominators = {0: 100, 1: -1, 2: 777, 4: 120, 6: 12_000, 7: 118}
    rows = [
        ("A", MONTH_ENDS[month], "I", None, denominator)
        for month, denominator in denominators.items()
    ]
    rows += [("A", date(2024, 7, 15), "I", None, 5)]
    rows += [("B", MONTH_ENDS[2], "I", None, 5), ("B", MONTH_ENDS[5], "I", None, 5)]
    result_df = imputation.impute_denominators(
        make_indicator_counts_df(spark, rows), hidden=MONTH_ENDS[2]
    )
    expected = [(1, None, 105), (2, 777, 110), (3, None, 115), (5, None, 120)]
    assert to_multiset(result_df) == to_multiset(
        [("A", "I", MONTH_ENDS[month], *values) for month, *values in expected]
    )


def test_prior_weight_matches_grid_search_likelihood(spark):
    rng, rows = np.random.default_rng(12), []
    for true_weight in (0.3, 1.1, 6, 80, 3000, 1e6):
        for size, low, high in ((3, 1, 50), (150, 1, 400), (20, 10**5, 10**9)):
            denominators = rng.integers(low, high, size)
            numerators = rng.binomial(
                denominators, rng.beta(0.4 * true_weight, 0.6 * true_weight, size)
            )
            group = f"{true_weight} {size}"
            rows += [
                (str(n), JANUARY, group, int(numerators[n]), int(denominators[n]))
                for n in range(size)
            ]
    rows += [
        ("A", JANUARY, "none", 0, 5),
        ("A", JANUARY, "all", 5, 5),
        ("A", JANUARY, "lone", 1, 2),
    ]
    invalid_rows = [("B", JANUARY, "all", 6, 5), ("C", JANUARY, "all", 0, 0)]
    result = shrinkage.compute_shrunk_rates(
        make_indicator_counts_df(spark, rows + invalid_rows)
    ).toPandas()

    assert len(result) == len(rows) and result.prior_weight.between(1, 10_000).all()
    expected_rates = (result.numerator + result.prior_weight * result.prior_mean) / (
        result.denominator + result.prior_weight
    )
    assert np.allclose(result.shrunk_rate, expected_rates)
    for _, group in result[result.prior_mean.between(0, 1, "neither")].groupby(
        "ind_code"
    ):
        mean, pairs = group.raw_rate.mean(), list(
            zip(group.numerator, group.denominator)
        )

        def log_likelihood(weight, mean=mean, pairs=pairs):
            a, b = weight * mean, weight * (1 - mean)
            terms = [
                math.lgamma(k + a) + math.lgamma(n - k + b) - math.lgamma(n + weight)
                for k, n in pairs
            ]
            return (
                np.mean(terms) - math.lgamma(a) - math.lgamma(b) + math.lgamma(weight)
            )

        (weight,) = group.prior_weight.unique()
        assert np.allclose(group.prior_mean, mean)
        assert (
            log_likelihood(weight)
            >= max(map(log_likelihood, np.geomspace(1, 10_000, 500))) - 0.0005
        )


def test_resubmission_risk_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    result = analysis.predict_resubmission(spark, medium_dir).toPandas()
    ranks = result.risk.rank()
    num_positives = result.superseded.sum()
    auc = (ranks[result.superseded].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(result) - num_positives)
    )
    assert result.risk.between(0, 1).all() and auc >= 0.7

    # Dropping later months and nulling last_submission on the scored versions must not change July's scores.
    feed_df = TableReader(spark, medium_dir)["submissions"].where(
        F.col("ach_date") <= "20250731"
    )
    blinded_df = feed_df.withColumn(
        "last_submission",
        F.when(F.col("ach_date") < "20250701", F.col("last_submission")),
    )
    july_scores = resubmission.score_resubmission_risk(
        blinded_df, analysis.FIRST_SCORED_DATE
    ).toPandas()
    merged = july_scores.merge(result, on=resubmission.VERSION_KEY)
    assert len(merged) > 100 and np.allclose(merged.risk_x, merged.risk_y, atol=1e-9)


def test_resubmission_risk_falls_back_to_base_rate_for_single_class_training_data(
    spark,
):
    july_rows = [
        make_submission(None, None, ach_date="20250731"),
        make_submission("P1", 1, ach_date="20250731", org_code=None),
    ]
    feed_df = make_current_feed_df(spark, [make_submission("P1", 1), *july_rows])
    assert to_multiset(
        resubmission.score_resubmission_risk(feed_df, date(2025, 7, 1)),
        "superseded",
        "risk",
    ) == to_multiset([(False, 1 / 3)])


def test_injected_anomalies_rank_above_large_stable_practice(spark):
    rng = random.Random(13)
    sizes = {f"O{i}": rng.uniform(100, 900) for i in range(40)} | {"giant": 90_000}
    error_factors = {
        ("O1", 3, "Denominator"): 100,
        ("O2", 5, "Numerator"): 0,
        ("O3", 7, "Numerator"): -1,
    }
    rows = [
        make_submission(
            measure,
            int(
                size
                * fraction
                * rng.gauss(1, 0.03)
                * error_factors.get((code, month, measure), 1)
            ),
            org_code=code,
            ach_date=f"{day:%Y%m%d}",
        )
        for code, size in sizes.items()
        for month, day in enumerate(MONTH_ENDS[:8])
        for measure, fraction in (
            ("Denominator", 1),
            ("Numerator", (month + 1) / 12),
            ("P1", 0.004),
        )
    ]
    rows += [
        make_submission("Denominator", 400, org_code="newcomer", ach_date="20240731"),
        make_submission("Denominator", 5, org_code=None),
    ]
    result = anomalies.score_return_anomalies(
        make_current_feed_df(spark, rows * 2), field_map(spark)
    ).toPandas()

    assert len(result) == 41 * 8 + 1
    flagged = result[result.unusual_count > 0]
    injected = {
        (code, MONTH_ENDS[month], measure) for code, month, measure in error_factors
    }
    assert (
        set(zip(flagged.org_code, flagged.ach_date, flagged.oddest_measure)) == injected
    )
    assert (flagged.anomaly_rank == 1).all() and result.drop(
        flagged.index
    ).anomaly_score.max() < 2
    assert (
        result.anomaly_rank
        == result.groupby("ach_date").anomaly_score.rank("min", ascending=False)
    ).all()
