"""Strict parsing and formatting of the dates and times in the input feeds.

A string that doesn't exactly match the expected format, or that isn't a valid date or time,
parses to null. Nothing here depends on the session's time zone, locale or ANSI mode.
"""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported input formats for dates and times.
COMPACT = "yyyyMMdd"
DAY_FIRST = "dd/MM/yyyy"
ISO = "yyyy-MM-dd"
CLOCK = "HH:mm:ss"

# Scheme years and financial years run from April to March.
SERVICE_YEAR_START_MONTH = 4


def date_literal(value: date) -> Column:
    """Return a date literal, cast from a string because ``lit`` fails on a mistyped year like 0999."""
    return F.lit(value.isoformat()).cast("date")


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as a single array literal."""
    return F.from_json(
        F.lit(json.dumps([value.isoformat() for value in dates])), "array<string>"
    ).cast("array<date>")


def parse_digits(text: Column, fmt: str) -> Column:
    """Parse the digits of a string in format ``fmt`` as one integer; null or negative if it doesn't match.

    This runs on every input row, so it uses a cast, which is cheaper than a regular expression.
    """
    separators = {
        pos: char for pos, char in enumerate(fmt, start=1) if not char.isalpha()
    }
    matches_format = F.octet_length(text) == len(fmt)
    digits = text
    for pos, char in separators.items():
        matches_format &= F.locate(char, text, pos) == pos
    for char in set(separators.values()):
        digits = F.replace(digits, F.lit(char))
    # Prefixing a 1 makes the cast reject signs and spaces. If it trims a trailing space, the result is negative.
    number = F.concat(F.lit("1"), digits).try_cast("int") - 10 ** (
        len(fmt) - len(separators)
    )
    return F.when(matches_format, number)


def _parts(digits: Column, fmt: str, symbols: str) -> list[Column]:
    reversed_pattern = "".join(filter(str.isalpha, fmt))[::-1]

    def extract_part(symbol: str) -> Column:
        leading_digits = F.call_function(
            "div", digits, F.lit(10 ** reversed_pattern.index(symbol))
        )
        return leading_digits.cast("int") % 10 ** reversed_pattern.count(symbol)

    return [extract_part(symbol) for symbol in symbols]


def date_from_digits(digits: Column, fmt: str) -> Column:
    """Convert the output of :func:`parse_digits` to a date, or null if the date is invalid."""
    year, month, day = _parts(digits, fmt, "yMd")
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return F.when(
        (year > 0) & month.between(1, 12) & day.between(1, days_in_month),
        F.make_date(year, month, day),
    )


def seconds_of_day(digits: Column) -> Column:
    """Convert the output of :func:`parse_digits` to seconds since midnight, or null if the time is invalid."""
    hours, minutes, seconds = _parts(digits, CLOCK, "Hms")
    is_valid = (digits >= 0) & (hours < 24) & (minutes < 60) & (seconds < 60)
    return F.when(is_valid, hours * 3600 + minutes * 60 + seconds)


def make_utc_timestamp(date_col: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and the number of seconds since midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400 + seconds)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def zero_pad(number: Column, width: int) -> Column:
    """Format a number as a string left-padded with zeros."""
    return F.lpad(number.cast("string"), width, "0")


def format_release_date(date_col: Column) -> Column:
    """Format a date as dd/MM/yyyy, the format used in releases."""
    slash = F.lit("/")
    return F.concat(
        zero_pad(F.day(date_col), 2),
        slash,
        zero_pad(F.month(date_col), 2),
        slash,
        zero_pad(F.year(date_col), 4),
    )


def service_year(date_col: Column) -> Column:
    """Return the scheme year containing a date, formatted like ``2025-26``."""
    start_year = F.year(date_col) - (F.month(date_col) < SERVICE_YEAR_START_MONTH).cast(
        "int"
    )
    return F.concat(
        zero_pad(start_year, 4), F.lit("-"), zero_pad((start_year + 1) % 100, 2)
    )


def month_of_service_year(date_col: Column) -> Column:
    """Return the month number within the scheme year, from 1 for April to 12 for March."""
    return F.pmod(F.month(date_col) - SERVICE_YEAR_START_MONTH, F.lit(12)) + 1


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_month_end(date_col: Column) -> Column:
    """Check whether a date is the last day of its month."""
    return date_col == F.last_day(date_col)


def is_within_intervals(date_col: Column, *intervals: tuple[str, str]) -> Column:
    """Check whether a date falls within all the intervals, each given as its start and end column names.

    Both bounds are inclusive. A null end means open-ended, and a null start never matches.
    """
    condition = F.lit(True)
    for start_col, end_col in intervals:
        condition &= (F.col(start_col) <= date_col) & (
            F.col(end_col).isNull() | (date_col <= F.col(end_col))
        )
    return F.coalesce(condition, F.lit(False))
