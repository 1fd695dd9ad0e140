"""Minimum-covariance-determinant (MCD) estimates for any number of groups, in SQL expressions only.

A group's estimate is the mean and covariance of the subset of its points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the points
nearest to the current estimate, then re-estimate. Every covariance is regularised by adding the identity
(Boudt and others, 2020), so a coordinate that is constant in a group can't make it singular. Scale each
coordinate so that a difference of 1 is negligible.

Estimates for small groups are noisy, so every estimate is shrunk towards the global estimate,
with a weight that decreases smoothly as the group grows.

Each step is one pass over the points. Moments are aggregated by group and narrow distance bin, and the nearest
bins are then summed, so a group's points are never sorted or collected in a single task.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.operators.joins import join_lookup, equi_join
from tallypress.storage.scratch import IterationState, materialise

# Bins per unit of log(1 + squared distance). The bin at the support boundary gets a fractional weight.
NUM_DISTANCE_BINS = 64
# The fit converges when no log-determinant changes by more than TOLERANCE, and fails if that takes over MAX_STEPS.
TOLERANCE, MAX_STEPS = 0.01, 200
# Each estimate is a row of a few dozen numbers. Use a broadcast join up to this many groups, and a shuffle join above.
MAX_BROADCAST_GROUPS = 20_000

_GLOBAL_COHORT = 0


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF from the series expansion of the incomplete gamma function."""
    half, shape = value / 2, degrees_of_freedom / 2
    terms = (
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )
    return sum(terms) if value > 0 else 0.0


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


class _MatrixSqlBuilder:
    """Builds SQL over points ``x0, x1, ...``, means ``m0, m1, ...`` and symmetric matrices ``c0_0, c0_1, ...``."""

    def __init__(self, dimensions: int) -> None:
        self.axes = range(dimensions)
        self.pairs = list(combinations_with_replacement(self.axes, 2))
        self.moments = {"mass": "1"} | {f"s{i}": f"x{i}" for i in self.axes}
        self.moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}

    def sums(self) -> list[Column]:
        """Return the aggregate expressions for the moments of a set of points."""
        return [
            F.expr(f"double(sum({term})) AS {name}")
            for name, term in self.moments.items()
        ]

    def estimates(self, moments_df: DataFrame, scale_factor: str = "1") -> DataFrame:
        """Add the mean, the inverse covariance and the covariance's ``log_det``, using the sweep operator."""
        input_cols = moments_df.columns
        mean_cols = [f"m{i}" for i in self.axes]
        df = moments_df.selectExpr(
            *input_cols,
            *(f"s{i} / mass AS m{i}" for i in self.axes),
            *(
                f"{scale_factor} * (s{i}_{j} - s{i} * s{j} / mass) / mass + {int(i == j)} AS c{i}_{j}"
                for i, j in self.pairs
            ),
            "0D AS log_det",
        )
        for k in self.axes:
            sweep_exprs = (f"{self._swept(i, j, k)} AS c{i}_{j}" for i, j in self.pairs)
            df = df.selectExpr(
                *input_cols,
                *mean_cols,
                *sweep_exprs,
                f"log_det + ln(c{k}_{k}) AS log_det",
            )
        return df.selectExpr(
            *input_cols,
            *mean_cols,
            *(f"-c{i}_{j} AS c{i}_{j}" for i, j in self.pairs),
            "log_det",
        )

    @staticmethod
    def _swept(i: int, j: int, k: int) -> str:
        if k in (i, j):
            return f"{-1 if i == j else f'c{i}_{j}'} / c{k}_{k}"
        return (
            f"c{i}_{j} - c{min(i, k)}_{max(i, k)} * c{min(j, k)}_{max(j, k)} / c{k}_{k}"
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance between the point and the estimate in the same row."""
        terms = (
            f"{1 if i == j else 2} * c{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self.pairs
        )
        return F.expr(f"abs({' + '.join(terms)})")


def _join_estimates(
    points_df: DataFrame, estimates_df: DataFrame, n_groups: int, how: str = "inner"
) -> DataFrame:
    if n_groups <= MAX_BROADCAST_GROUPS:
        return equi_join(points_df, F.broadcast(estimates_df), ["cohort"], how)
    return join_lookup(points_df, estimates_df, ["cohort"], how)


def _concentration_step(
    joined_df: DataFrame, builder: _MatrixSqlBuilder, support: float
) -> DataFrame:
    """Run one concentration step on points joined to their current estimates, and return the new estimates."""
    trial_cols = ["cohort", "start", "n_points", "previous"]
    distance_bin = F.floor(
        F.log1p(builder.squared_distance()) * NUM_DISTANCE_BINS
    ).alias("ring")
    bins_df = (
        joined_df.withColumn("previous", F.col("log_det"))
        .groupBy(*trial_cols, distance_bin)
        .agg(*builder.sums())
    )
    preceding_count = F.sum("mass").over(
        Window.partitionBy("cohort", "start").orderBy("ring")
    ) - F.col("mass")
    bin_weight = F.least(
        F.lit(1.0),
        (F.ceil(F.col("n_points") * support) - preceding_count) / F.col("mass"),
    )
    support_bins = (
        bins_df.withColumn("part", bin_weight).filter("part > 0").groupBy(*trial_cols)
    )
    return builder.estimates(
        support_bins.agg(
            *(F.expr(f"sum(part * {name}) AS {name}") for name in builder.moments)
        )
    )


def _shrink_moments(
    moments_df: DataFrame, builder: _MatrixSqlBuilder, prior_points: float
) -> DataFrame:
    """Return moments whose mean and covariance are weighted averages of the cohort's and the global ones."""
    global_moments = moments_df.filter(F.col("cohort") == _GLOBAL_COHORT).first()
    if global_moments is None:
        return moments_df
    global_mean = [global_moments[f"s{i}"] / global_moments.mass for i in builder.axes]
    weight = f"1 / (1 + pow(n_points / {prior_points}D, 2))"

    def shrink(cohort_expr: str, global_value: float) -> str:
        return f"((1 - {weight}) * {cohort_expr} + {weight} * {global_value}D)"

    means = {f"s{i}": shrink(f"s{i} / mass", global_mean[i]) for i in builder.axes}
    second_moments = {}
    for i, j in builder.pairs:
        global_covariance = (
            global_moments[f"s{i}_{j}"] / global_moments.mass
            - global_mean[i] * global_mean[j]
        )
        covariance = shrink(
            f"(s{i}_{j} - s{i} * s{j} / mass) / mass", global_covariance
        )
        second_moments[f"s{i}_{j}"] = (
            f"{covariance} + {means[f's{i}']} * {means[f's{j}']}"
        )
    terms = {"mass": "1D"} | means | second_moments
    return moments_df.selectExpr(
        "cohort", *(f"{term} AS {name}" for name, term in terms.items())
    )


def _fit_mcd(
    points_df: DataFrame,
    builder: _MatrixSqlBuilder,
    support: float,
    prior_points: float,
) -> tuple[DataFrame, int]:
    """Return each cohort's estimate and the cohort count. Trials start from the sample covariance and the identity."""
    moments_df = points_df.groupBy("cohort").agg(
        F.count("*").alias("n_points"), *builder.sums()
    )
    state = IterationState("scatter")
    trials_df = state.store(
        builder.estimates(
            moments_df.withColumn("start", F.explode(F.lit([0, 1]))), "start"
        )
    )
    n_groups = trials_df.filter("start = 0").count()
    for _ in range(MAX_STEPS):
        trials_df = state.store(
            _concentration_step(
                _join_estimates(points_df, trials_df.drop(*builder.moments), n_groups),
                builder,
                support,
            )
        )
        if trials_df.filter(
            F.abs(F.col("previous") - F.col("log_det")) > TOLERANCE
        ).isEmpty():
            break
    else:
        raise ArithmeticError(
            f"The robust estimates haven't converged in {MAX_STEPS} steps"
        )

    trial_rank = F.row_number().over(
        Window.partitionBy("cohort").orderBy(F.round("log_det", 9), "start")
    )
    best_df = _shrink_moments(
        trials_df.withColumn("place", trial_rank).filter("place = 1"),
        builder,
        prior_points,
    )
    # The central subset of a normal distribution underestimates the full covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, len(builder.axes)), len(builder.axes) + 2
    )
    estimates_df = builder.estimates(
        best_df.select("cohort", *builder.moments), f"{consistency_factor}D"
    )
    return state.store(estimates_df.drop(*builder.moments)), n_groups


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    coordinates: Sequence[Column],
    is_eligible: Column,
    *,
    support: float = 0.75,
    prior_points: float = 20,
) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of each eligible row from the MCD estimate of its group.

    Eligible points are deduplicated before fitting, so heavily repeated points can't dominate an estimate.
    ``support`` is the fraction of them used for an estimate. For a group of ``n`` points, the global
    estimate has weight ``1 / (1 + (n / prior_points) ** 2)``. Null is treated as a regular group value.
    Ineligible rows get a null distance. ``df`` is read twice, so it should be materialised.
    """
    builder = _MatrixSqlBuilder(len(coordinates))
    # The hash is made odd so it can't collide with the global cohort; JSON distinguishes nulls in different columns.
    cohort = F.xxhash64(F.to_json(F.struct(F.lit(0), *group_cols))).bitwiseOR(1)
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.when(is_eligible, cohort).alias("cohort"),
        *(
            F.when(is_eligible, coordinate).cast("double").alias(f"x{i}")
            for i, coordinate in enumerate(coordinates)
        ),
    )
    points_df = materialise(
        keyed_df.drop("row").filter("cohort IS NOT NULL").distinct(), "points"
    )
    with_global_df = points_df.withColumn(
        "cohort", F.explode(F.array("cohort", F.lit(_GLOBAL_COHORT)))
    )
    joined_df = _join_estimates(
        keyed_df, *_fit_mcd(with_global_df, builder, support, prior_points), "left"
    )
    distance = F.round(F.sqrt(builder.squared_distance()), 6)
    return joined_df.select(
        F.col("row").withField("distance", distance).alias("row")
    ).select("row.*")
