"""Forecast achievement rates, which reset each April and accumulate until March."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.dates import month_index, month_of_service_year
from tallypress.keys import SERIES_KEY
from tallypress.operators.cells import filter_valid_rates
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import materialise

MIN_COHORT_SIZE = 20

# A rate's weight decays by this factor per month. Age is capped so the weight never underflows to zero.
DECAY_FACTOR = 0.6
MAX_AGE = 600


def _fit_growth_exponents(history_df: DataFrame) -> DataFrame:
    """Fit the ``exponent`` in ``rate = level * month ** exponent`` per indicator, where month 1 is April.

    The exponent is the slope of a log-log regression of the national mean rate on the month, weighted
    by each month's cell count. An indicator observed in only one month of the year is treated as flat.
    """
    weight = F.col("cells")
    x = F.log("month")
    y = F.log("rate")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(weight * expr) / F.sum(weight)

    slope = F.try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    return (
        history_df.groupBy("ind_code", "month")
        .agg(F.avg("rate").alias("rate"), F.count("*").alias("cells"))
        .filter(F.col("rate") > 0)
        .groupBy("ind_code")
        .agg(F.when(F.count("*") > 1, slope).alias("exponent"))
    )


def forecast_rates(cells_df: DataFrame, target_date: date) -> DataFrame:
    """Return each series' ``forecast_rate`` for the target date, with its last rate and actual rate, if known.

    Each indicator's growth curve is fitted across all organisations. Each organisation's level is fitted
    to its own rates, weighted towards recent ones. Both fits use only cells dated before the target date.
    """
    ach_date, rate = F.col("ach_date"), F.col("rate")
    valid_df = filter_valid_rates(
        cells_df.filter(ach_date <= target_date), MIN_COHORT_SIZE
    )
    rates_df = materialise(
        valid_df.select(
            *SERIES_KEY, ach_date, rate, month_of_service_year(ach_date).alias("month")
        ),
        "rates",
    )
    is_history = ach_date < target_date
    exponent = F.coalesce("exponent", F.lit(0.0))
    age_months = F.least(
        month_index(F.lit(target_date)) - month_index(ach_date), F.lit(MAX_AGE)
    )
    weight = F.when(is_history, F.pow(F.lit(DECAY_FACTOR), age_months))
    growth_ratio = F.pow(
        F.col("month") / month_of_service_year(F.lit(target_date)), exponent
    )
    return (
        join_lookup(
            rates_df,
            _fit_growth_exponents(rates_df.filter(is_history)),
            ["ind_code"],
            "left",
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.max_by(rate, F.when(is_history, ach_date)).alias("last_rate"),
            F.max(F.when(~is_history, rate)).alias("actual_rate"),
            F.least(
                F.try_divide(F.sum(weight * rate), F.sum(weight * growth_ratio)),
                F.lit(1.0),
            ).alias("forecast_rate"),
        )
        .filter(F.col("last_rate").isNotNull())
    )
