"""Plausibility checks that compare values with their history and their peers.

A window partition over one organisation's series has at most one row per reporting date.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.dates import is_month_end, month_index
from tallypress.functions.numbers import safe_divide
from tallypress.keys import CELL_KEY, PEER_KEY, SERIES_KEY
from tallypress.operators import feeds
from tallypress.operators.cells import with_rate
from tallypress.operators.conform import map_distinct_measures
from tallypress.operators.joins import join_lookup
from tallypress.operators.register import filter_practices
from tallypress.storage.scratch import materialise

# Smaller cohorts can spike, stay constant or have an extreme rate by chance.
MIN_COHORT = 10

# A cohort that grows by at least this factor between consecutive returns is flagged.
JUMP_FACTOR = 10

# Prevents floating-point error from pushing a rate just outside its limits.
TOLERANCE = 1e-9


def implausible_counts(cells: DataFrame) -> DataFrame:
    """Find counts inconsistent with each other or with the previous return, one row per cell and ``problem``."""
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    previous_denominator = F.col("previous_denominator")
    checks = {
        "negative": (numerator < 0) | (denominator < 0),
        "numerator_above_denominator": numerator > denominator,
        "no_denominator": numerator.isNotNull() & denominator.isNull(),
        "tenfold_jump": (previous_denominator >= MIN_COHORT)
        & (denominator >= F.try_multiply(previous_denominator, F.lit(JUMP_FACTOR))),
    }
    preceding_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("ach_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    problems = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    ).alias("problem")
    with_previous = cells.withColumn(
        "previous_denominator",
        F.last(denominator, ignorenulls=True).over(preceding_window),
    )
    return feeds.filter_not_null(
        with_previous.select(
            *CELL_KEY, problems, numerator, denominator, previous_denominator
        ),
        "problem",
    )


def find_stale_runs(cells: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an indicator's numerator and denominator are unchanged."""
    value_cols = ["numerator", "denominator"]
    ach_date = F.col("ach_date")
    monthly_cells = cells.filter(
        is_month_end(ach_date)
        & (F.col("numerator") > 0)
        & (F.col("denominator") >= MIN_COHORT)
    )
    run_id = month_index(ach_date) - F.row_number().over(
        Window.partitionBy(*SERIES_KEY, *value_cols).orderBy(ach_date)
    )
    return (
        monthly_cells.withColumn("run", run_id)
        .groupBy(*SERIES_KEY, *value_cols, "run")
        .agg(
            F.min(ach_date).alias("first_date"),
            F.max(ach_date).alias("last_date"),
            F.count(ach_date).alias("month_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .select(*SERIES_KEY, "first_date", "last_date", "month_count", *value_cols)
    )


def compute_national_trends(
    submissions: DataFrame, register: DataFrame, field_map: DataFrame
) -> DataFrame:
    """Compute each measure's current and previous monthly national totals, and the change for practices in both."""
    measure_keys = ["ind_code", "measure"]
    ach_date = F.col("ach_date")

    def lag_one_month(column: str, *partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(ach_date)
        return F.when(
            month_index(F.lag(ach_date).over(window)) == month_index(ach_date) - 1,
            F.lag(column).over(window),
        )

    mapped_rows = map_distinct_measures(
        feeds.filter_usable_rows(
            feeds.filter_not_null(feeds.filter_current_rows(submissions), "ind_code")
        ),
        field_map,
    )
    practice_values = filter_practices(
        mapped_rows.filter(is_month_end(ach_date)).select(
            "org_code", ach_date, *measure_keys, "value"
        ),
        register,
    )
    current_value = F.col("now")
    previous_value = F.col("then")
    return (
        practice_values.groupBy("org_code", ach_date, *measure_keys)
        .agg(F.sum_distinct("value").alias("now"))
        .withColumn("then", lag_one_month("now", "org_code", *measure_keys))
        .groupBy(ach_date, *measure_keys)
        .agg(
            F.sum(current_value).alias("total"),
            F.count(current_value).alias("org_count"),
            F.count(previous_value).alias("common_orgs"),
            safe_divide(
                F.sum(current_value - previous_value), F.sum(previous_value)
            ).alias("like_for_like_change"),
        )
        .withColumn("previous_total", lag_one_month("total", *measure_keys))
        .select(
            ach_date,
            *measure_keys,
            "total",
            "org_count",
            "previous_total",
            "common_orgs",
            "like_for_like_change",
        )
    )


def find_trimmed_outliers(cells: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Find outlier rates by iteratively trimming those more than ``num_stddevs`` from their peer group's mean.

    Extreme outliers inflate the standard deviation and hide smaller ones, so trimming repeats until none
    remain; ``round_no`` is the iteration that removed a cell. A group's remaining rates always lie
    between two limits, so each iteration is one aggregation and carries forward only those limits, for
    the groups that have not converged.
    """
    rate = F.col("rate")
    mean = F.col("mean")
    max_deviation = F.col("reach")
    eligible_cells = feeds.filter_not_null(cells, "numerator").filter(
        F.col("denominator") >= MIN_COHORT
    )
    rates = materialise(with_rate(eligible_cells).select(*CELL_KEY, "rate"), "rates")

    is_within_limits = rate.between(F.col("low"), F.col("high"))
    limits_by_round = []
    remaining = rates.withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    while True:
        peer_stats = remaining.groupBy(*PEER_KEY, "low", "high").agg(
            F.avg(rate).alias("mean"),
            (num_stddevs * F.stddev_pop(rate) + TOLERANCE).alias("reach"),
            F.min(rate).alias("lowest"),
            F.max(rate).alias("highest"),
        )
        new_limits = peer_stats.filter(
            (F.col("lowest") < mean - max_deviation)
            | (F.col("highest") > mean + max_deviation)
        ).select(
            *PEER_KEY,
            F.lit(len(limits_by_round) + 1).alias("round_no"),
            F.greatest("low", mean - max_deviation).alias("low"),
            F.least("high", mean + max_deviation).alias("high"),
        )
        limits = materialise(new_limits, "limits")
        limits_by_round.append(limits)
        if limits.isEmpty():
            break
        remaining = join_lookup(
            rates.drop("org_code"), limits, PEER_KEY, condition=is_within_limits
        )

    limit_history = (
        reduce(DataFrame.union, limits_by_round)
        .groupBy(PEER_KEY)
        .agg(
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.collect_list(F.struct("round_no", "low", "high")).alias("passes"),
        )
    )
    violated_limits = F.filter(
        "passes", lambda limits: ~rate.between(limits["low"], limits["high"])
    )
    return (
        join_lookup(rates, limit_history, PEER_KEY, condition=~is_within_limits)
        .withColumn("first", F.array_min(violated_limits))
        .withColumn(
            "direction", F.when(rate > F.col("first.high"), "high").otherwise("low")
        )
        .select(*CELL_KEY, rate, "first.round_no", "direction")
    )
