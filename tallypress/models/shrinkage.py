"""Empirical Bayes shrinkage of small-cohort rates towards the national rate, using a prior fitted to the data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.numbers import log_gamma
from tallypress.keys import PEER_KEY
from tallypress.operators.cells import filter_valid_rates
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import materialise

MAX_COHORT_SIZE = 1_000_000_000

# The prior weight (effective sample size) ranges from 1 to this value and is searched on a log-spaced grid.
MAX_PRIOR_WEIGHT = 10_000
GRID_STEPS = 40
_LOG_STEP_SIZE = math.log(MAX_PRIOR_WEIGHT) / GRID_STEPS


def _compute_log_likelihoods(rates_df: DataFrame) -> DataFrame:
    """Compute each group's beta-binomial log likelihood, up to a constant, on the grid padded by one step each side.

    Each cell contributes three terms, which depend only on its successes, failures and cohort size
    respectively. The terms are therefore evaluated once per distinct count instead of once per cell.
    """
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    prior_mean = F.col("prior_mean")
    count_cols = [
        numerator.alias("successes"),
        (denominator - numerator).alias("failures"),
        denominator.alias("cohort"),
    ]
    counts_df = (
        rates_df.unpivot(PEER_KEY, count_cols, "part", "people")
        .groupBy(*PEER_KEY, "part", "people")
        .count()
    )
    means_df = rates_df.groupBy(PEER_KEY).agg(F.avg("raw_rate").alias("prior_mean"))
    count_type = F.col("part")
    prior_fraction = (
        F.when(count_type == "successes", prior_mean)
        .when(count_type == "failures", 1 - prior_mean)
        .otherwise(1.0)
    )
    sign = F.when(count_type == "cohort", -1).otherwise(1)
    term = log_gamma(F.col("people") + F.col("shape")) - log_gamma(F.col("shape"))
    return (
        counts_df.filter(F.col("people") > 0)
        .join(means_df, PEER_KEY)
        .withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(GRID_STEPS + 1))))
        .withColumn("shape", prior_fraction * F.exp(F.col("step") * _LOG_STEP_SIZE))
        .groupBy(*PEER_KEY, "prior_mean", "step")
        .agg(F.sum(sign * F.col("count") * term).alias("fit"))
    )


def _fit_priors(rates_df: DataFrame) -> DataFrame:
    """Fit each group's prior weight by grid search, refining the best step by parabolic interpolation."""
    step_window = Window.partitionBy(PEER_KEY).orderBy("step")
    prev_fit = F.lag("fit").over(step_window)
    current_fit = F.col("fit")
    next_fit = F.lead("fit").over(step_window)
    curvature = prev_fit - 2 * current_fit + next_fit
    offset = F.when(curvature < 0, (prev_fit - next_fit) / (2 * curvature)).otherwise(
        0.0
    )
    weight = F.exp((F.col("step") + offset) * _LOG_STEP_SIZE)
    return (
        _compute_log_likelihoods(rates_df)
        .withColumn(
            "weight",
            F.greatest(F.lit(1.0), F.least(weight, F.lit(float(MAX_PRIOR_WEIGHT)))),
        )
        .filter(F.col("step").between(0, GRID_STEPS))
        .groupBy(*PEER_KEY, "prior_mean")
        .agg(F.max_by("weight", "fit").alias("prior_weight"))
    )


def compute_shrunk_rates(cells_df: DataFrame) -> DataFrame:
    """Return each cell's ``raw_rate`` and ``shrunk_rate``, using the prior fitted for its date and indicator."""
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    prior_weight = F.col("prior_weight")
    valid_df = filter_valid_rates(
        cells_df.filter(denominator <= MAX_COHORT_SIZE), min_denominator=1
    )
    rates_df = materialise(valid_df.withColumnRenamed("rate", "raw_rate"), "rates")
    shrunk_rate = (numerator + prior_weight * F.col("prior_mean")) / (
        denominator + prior_weight
    )
    return join_lookup(rates_df, _fit_priors(rates_df), PEER_KEY).withColumn(
        "shrunk_rate", shrunk_rate
    )
