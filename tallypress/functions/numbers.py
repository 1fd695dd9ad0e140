"""Numeric functions that Spark doesn't provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two decimal places, or null if the denominator is zero."""
    unrounded = F.try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return unrounded.cast("decimal(5,2)")


def format_plain_decimal(number: Column) -> Column:
    """Format a finite decimal or float without scientific notation: ``0.0``, ``1.5``, ``10000000.0``.

    Uses the fewest decimal places that represent the number, with a minimum of one.
    """
    text, zero = number.cast("string"), F.lit("0")
    # In Spark's scientific notation, the mantissa has one digit before the decimal point.
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    shifted = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    with_point = (
        F.when(number == 0, "0.")
        .when(
            text.contains("E"), F.concat(F.when(number < 0, "-").otherwise(""), shifted)
        )
        .when(text.contains("."), text)
        .otherwise(F.concat(text, F.lit(".")))
    )
    # Strip trailing zeros and append a space as a sentinel, so a trailing "." can be replaced with ".0".
    with_sentinel = F.concat(F.rtrim(with_point, zero), F.lit(" "))
    return F.rtrim(F.replace(with_sentinel, F.lit(". "), F.lit(".0")))


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive ``x``, accurate to about 1e-9.

    Evaluates Stirling's series at ``x + 6``, where it is accurate, then shifts back using the gamma recurrence.
    """
    z = x + 6
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    stirling = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series
    return stirling - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
