"""Operations on date intervals. Both bounds are inclusive, and a null end date means open-ended."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.dates import date_array, is_within_intervals


def compute_coverage_runs(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    up_to: int = 1,
) -> DataFrame:
    """Split each key's timeline, from its earliest start date, into maximal runs of constant ``depth``.

    A day's depth is the number of intervals that cover it, capped at ``up_to``. Runs are returned as
    ``from_date`` and ``to_date``, and each key's last run is open-ended. Input intervals must be valid.
    This is a sweep line: start and end events are aggregated per day before windowing, so each key has
    at most one row per calendar day regardless of its interval count, and no self-join is needed.
    """
    start_event = F.struct(
        F.col(start_col).alias("from_date"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.date_add(end_col, 1).alias("from_date"), F.lit(-1).alias("change")
    )
    changes_df = (
        intervals_df.select(*keys, F.inline(F.array(start_event, end_event)))
        .filter(F.col("from_date").isNotNull())
        .groupBy(*keys, "from_date")
        .agg(F.sum("change").alias("change"))
    )
    date_window = Window.partitionBy(*keys).orderBy("from_date")
    depth = F.least("held_by", F.lit(up_to))
    return (
        changes_df.withColumn("held_by", F.sum("change").over(date_window))
        .filter(depth != F.least(F.col("held_by") - F.col("change"), F.lit(up_to)))
        .select(
            *keys,
            depth.alias("depth"),
            "from_date",
            F.date_sub(F.lead("from_date").over(date_window), 1).alias("to_date"),
        )
    )


def explode_by_valid_dates(
    df: DataFrame, reporting_dates: Sequence[date], *intervals: tuple[str, str]
) -> DataFrame:
    """Explode each row into one row per reporting date that falls within all its intervals, as ``ach_date``."""
    return df.withColumn(
        "ach_date",
        F.explode(
            F.filter(
                date_array(reporting_dates),
                lambda day: is_within_intervals(day, *intervals),
            )
        ),
    )
