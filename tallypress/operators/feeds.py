"""Preprocess raw feeds: detect the layout, parse dates and times, and filter out unusable rows."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.functions import dates
from tallypress.functions.evaluation import evaluate_once
from tallypress.vocabulary import CURRENT, NEW, OLD, UNALLOCATED


class LayoutError(ValueError):
    """Raised when a feed matches neither the legacy nor the new layout."""


def detect_layout(feed_df: DataFrame) -> str:
    """Return ``old`` for exactly the legacy columns in order, or ``new`` if all the new columns are present."""
    columns = [name.lower() for name in feed_df.columns]
    if columns == schemas.OLD_LAYOUT.names:
        return OLD
    missing = [name for name in schemas.NEW_LAYOUT.names if name not in columns]
    if missing:
        raise LayoutError(
            f"The feed isn't in the old layout and lacks these columns: {', '.join(missing)}"
        )
    return NEW


def _is_date_column(df: DataFrame, column: str) -> bool:
    return (column, "date") in [
        (name.lower(), data_type) for name, data_type in df.dtypes
    ]


def _with_parsed_date(
    df: DataFrame, column: str, formats: Iterable[str], into: str
) -> DataFrame:
    if _is_date_column(df, column):
        return df.withColumn(into, F.col(column))
    formats_by_col = {f"_digits_{index}": fmt for index, fmt in enumerate(formats)}
    digit_cols = {
        name: dates.parse_digits(F.col(column).cast("string"), fmt)
        for name, fmt in formats_by_col.items()
    }
    parsed_date = F.coalesce(
        *(
            dates.date_from_digits(F.col(name), fmt)
            for name, fmt in formats_by_col.items()
        )
    )
    return (
        df.withColumns(digit_cols)
        .withColumn(into, evaluate_once(parsed_date))
        .drop(*digit_cols)
    )


def with_reporting_date(df: DataFrame, into: str = "ach_date") -> DataFrame:
    """Parse ``ach_date`` (yyyyMMdd) as a date, or null if invalid. A date-typed column is used as is."""
    return _with_parsed_date(df, "ach_date", [dates.COMPACT], into)


def with_run_date(history_df: DataFrame) -> DataFrame:
    """Parse a check history's ``run_date``, which has been stored as both dd/MM/yyyy and yyyy-MM-dd."""
    return _with_parsed_date(
        history_df, "run_date", [dates.DAY_FIRST, dates.ISO], "run_date"
    )


def with_sent_time(df: DataFrame) -> DataFrame:
    """Add ``sent_at`` from ``submit_date`` and ``submit_time`` (UTC), or null if either fails to parse."""
    digit_cols = {
        "_sent_day": dates.parse_digits(F.col("submit_date"), dates.DAY_FIRST),
        "_sent_time": dates.parse_digits(F.col("submit_time"), dates.CLOCK),
    }
    sent_date = dates.date_from_digits(F.col("_sent_day"), dates.DAY_FIRST)
    seconds = dates.seconds_of_day(F.col("_sent_time"))
    return (
        df.withColumns(digit_cols)
        .withColumn(
            "sent_at", evaluate_once(dates.make_utc_timestamp(sent_date, seconds))
        )
        .drop(*digit_cols)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse ``ach_date`` and keep rows with a valid reporting date."""
    return filter_not_null(with_reporting_date(df), "ach_date")


def filter_valid_sent_times(df: DataFrame) -> DataFrame:
    """Add ``sent_at`` and keep rows with a valid sent time."""
    return filter_not_null(with_sent_time(df), "sent_at")


def filter_usable_rows(feed_df: DataFrame) -> DataFrame:
    """Keep publishable rows: those with a non-null value and a valid reporting date."""
    return filter_valid_dates(filter_not_null(feed_df, "value"))


def get_rejected_rows(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`filter_usable_rows` drops, with the rejection ``reason``."""
    reason = F.when(F.col("_day").isNull(), "bad_date").when(
        F.col("value").isNull(), "no_value"
    )
    return filter_not_null(
        with_reporting_date(feed_df, into="_day").withColumn("reason", reason), "reason"
    ).drop("_day")


def has_missing_code() -> Column:
    """Return a predicate for rows with a null organisation, indicator or field name."""
    return (
        F.col("org_code").isNull()
        | F.col("ind_code").isNull()
        | F.col("field_name").isNull()
    )


def is_current() -> Column:
    """Return a predicate for new-layout rows flagged as the current version of their return."""
    return F.col("last_submission").eqNullSafe(CURRENT)


def filter_current_rows(submissions_df: DataFrame) -> DataFrame:
    """Keep rows that belong to current versions."""
    return submissions_df.filter(is_current())


def fill_missing_codes(facts_df: DataFrame) -> DataFrame:
    """Fill null organisation, indicator and measure codes with ``UNALLOCATED``."""
    return facts_df.fillna(UNALLOCATED, ["org_code", "ind_code", "measure"])


def get_distinct_dates(*feed_dfs: DataFrame) -> DataFrame:
    """Return the feeds' distinct valid reporting dates. Deduplicating first avoids parsing every row."""
    date_dfs = (
        filter_valid_dates(feed_df.select("ach_date").distinct())
        for feed_df in feed_dfs
    )
    return reduce(DataFrame.union, date_dfs).distinct()


def collect_reporting_dates(*feed_dfs: DataFrame) -> list[date]:
    """Collect :func:`get_distinct_dates` as a sorted list. Its length is bounded by the calendar, not feed size."""
    return sorted(row.ach_date for row in get_distinct_dates(*feed_dfs).collect())


def filter_by_dates(feed_df: DataFrame, reporting_dates: Iterable[date]) -> DataFrame:
    """Keep rows for the given reporting dates, filtering on the column's stored type to allow predicate pushdown."""
    if _is_date_column(feed_df, "ach_date"):
        return feed_df.filter(
            F.col("ach_date").isin([dates.date_literal(day) for day in reporting_dates])
        )
    return feed_df.filter(
        F.col("ach_date").isin(
            [day.isoformat().replace("-", "") for day in reporting_dates]
        )
    )
