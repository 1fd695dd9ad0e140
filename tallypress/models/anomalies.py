"""Rank returns by anomaly score, so that analysts can review the most anomalous before a release.

On a log scale, each value is modelled as the sum of two effects: a month effect shared by all
organisations, and an organisation effect that is constant across months. Both are estimated
with medians, so they are robust to the errors being detected. Residuals are standardised by the
measure's typical spread and the sampling variance of a small count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.keys import RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.conform import map_distinct_measures
from tallypress.operators.joins import join_lookup
from tallypress.operators.ordering import compute_rank_counts
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.scratch import materialise

MEASURE_KEY = ["ind_code", "measure"]

# With fewer months than this, no organisation effect is applied and values are compared with the month effect alone.
MIN_MONTHS = 3

# Converts a median absolute deviation to a standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826

# A value more than this many standard deviations from its expected value counts as unusual.
Z_SCORE_THRESHOLD = 4.0


def _median(column):
    return F.percentile_approx(column, 0.5, accuracy=1000)


def _compute_z_scores(submissions_df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Return each measure of each current return with its absolute z-score in ``surprise``."""
    measures_df = map_distinct_measures(
        feeds.filter_not_null(
            feeds.filter_current_rows(submissions_df), "org_code", "ind_code", "value"
        ),
        field_map_df,
    )
    # Use the mean so that multi-site providers and duplicate submissions stay on the same scale as the rest.
    mean_value = F.avg("value")
    log_values_df = measures_df.groupBy(*RETURN_KEY, *MEASURE_KEY).agg(
        (F.signum(mean_value) * F.log1p(F.abs(mean_value))).alias("level")
    )
    log_values_df = materialise(feeds.filter_valid_dates(log_values_df), "figures")

    month_effects_df = log_values_df.groupBy("ach_date", *MEASURE_KEY).agg(
        _median("level").alias("month_effect")
    )
    series_window = Window.partitionBy("org_code", *MEASURE_KEY)
    deviation = F.col("level") - F.col("month_effect")
    has_min_history = F.col("settled")
    residuals_df = materialise(
        join_lookup(log_values_df, month_effects_df, ["ach_date", *MEASURE_KEY])
        .withColumns(
            {
                "settled": F.count("*").over(series_window) >= MIN_MONTHS,
                "own": F.median(deviation).over(series_window),
            }
        )
        .withColumn(
            "expected",
            F.col("month_effect")
            + F.when(has_min_history, F.col("own")).otherwise(0.0),
        )
        .select(
            *RETURN_KEY,
            *MEASURE_KEY,
            has_min_history,
            "expected",
            F.abs(F.col("level") - F.col("expected")).alias("miss"),
        ),
        "residuals",
    )

    spreads_df = residuals_df.groupBy(*MEASURE_KEY, has_min_history).agg(
        (MAD_TO_STDDEV * _median("miss")).alias("spread")
    )
    # The log of a count near n has a sampling variance of about 1 / n.
    sampling_variance = F.exp(-F.greatest("expected", F.lit(0.0)))
    z_score = F.col("miss") / F.sqrt(F.col("spread") ** 2 + sampling_variance)
    return join_lookup(residuals_df, spreads_df, [*MEASURE_KEY, "settled"]).withColumn(
        "surprise", z_score
    )


def score_return_anomalies(
    submissions_df: DataFrame, field_map_df: DataFrame
) -> DataFrame:
    """Compute each current return's ``anomaly_score``, most anomalous measure and rank within its date.

    The score is the root mean square of the measures' z-scores, so it is about 1 or less for a normal
    return. Rank 1 is the most anomalous.
    """
    z_score = F.col("surprise")
    anomaly_score = F.col("anomaly_score")
    with size_shuffle_for_tables(submissions_df):
        scores_df = materialise(
            _compute_z_scores(submissions_df, field_map_df)
            .groupBy(RETURN_KEY)
            .agg(
                F.sqrt(F.avg(z_score * z_score)).alias("anomaly_score"),
                F.count("*").alias("figure_count"),
                F.count_if(z_score > Z_SCORE_THRESHOLD).alias("unusual_count"),
                F.max(F.struct(z_score, *MEASURE_KEY)).alias("oddest"),
            ),
            "scores",
        )
    rank_counts_df = compute_rank_counts(
        scores_df, ["ach_date"], "anomaly_score", position=1 - 1 / (1 + anomaly_score)
    )
    return join_lookup(scores_df, rank_counts_df, ["ach_date", "anomaly_score"]).select(
        *RETURN_KEY,
        anomaly_score,
        (F.col("group_size") - F.col("below") - F.col("tied") + 1).alias(
            "anomaly_rank"
        ),
        "figure_count",
        "unusual_count",
        F.col("oddest.ind_code").alias("oddest_indicator"),
        F.col("oddest.measure").alias("oddest_measure"),
    )
