"""Impute cohort sizes for months that are missing from an organisation's series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.dates import is_month_end, month_index
from tallypress.keys import SERIES_KEY

# Cohort sizes change slowly, so if adjacent values differ by more than this factor, one is an outlier.
MAX_DRIFT = 1.5


def impute_denominators(cells_df: DataFrame, hidden: date | None = None) -> DataFrame:
    """Return an ``estimate`` for each month end with a missing denominator between two known ones.

    The estimate is a linear interpolation of the two known values. If they differ too much, the one
    closer to the series median is used instead. Denominators on the ``hidden`` date are held out:
    they are treated as missing and returned as ``actual``, so the error can be measured.
    """
    ach_date = F.col("ach_date")
    denominator = F.col("denominator")
    is_held_out = ach_date.eqNullSafe(hidden)
    series_window = Window.partitionBy(SERIES_KEY)
    date_window = series_window.orderBy(ach_date)
    gaps_df = (
        cells_df.filter(is_month_end(ach_date) & (denominator >= 0))
        .withColumn(
            "held_out", F.lead(F.when(is_held_out, denominator)).over(date_window)
        )
        .filter(~is_held_out)
        .withColumns(
            {
                "after": F.lead(denominator).over(date_window),
                "months": F.lead(month_index(ach_date)).over(date_window)
                - month_index(ach_date),
                "usual": F.median(denominator).over(series_window),
            }
        )
        .filter(F.col("months") > 1)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("months") - 1)))
    )
    prev_value = denominator.cast("double")
    next_value = F.col("after").cast("double")
    median = F.col("usual")
    estimate = (
        F.when(
            F.greatest(prev_value, next_value) + 1
            <= MAX_DRIFT * (F.least(prev_value, next_value) + 1),
            prev_value + (next_value - prev_value) * F.col("step") / F.col("months"),
        )
        .when(F.abs(prev_value - median) <= F.abs(next_value - median), prev_value)
        .otherwise(next_value)
    )
    return gaps_df.withColumn(
        "ach_date", F.last_day(F.add_months(ach_date, "step"))
    ).select(
        *SERIES_KEY,
        ach_date,
        F.when(is_held_out, F.col("held_out")).alias("actual"),
        estimate.alias("estimate")
    )
