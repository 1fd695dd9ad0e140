import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallypress.functions import dates
from tallypress.functions.numbers import log_gamma, percent, format_plain_decimal
from tallypress.operators import feeds
from tests.builders import to_multiset, create_df


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reporting_date_parses_only_valid_yyyymmdd(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    expected = {
        f"{year:04}{month:02}{day:02}": date_or_none(year, month, day)
        for year in (0, 1, 1582, 1900, 2000, 2024, 2025, 9999)
        for month in (0, 1, 2, 4, 10, 12, 13)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2025013",
            "202501311",
            "20250131\n",
            " 2025013",
            "+2025013",
            "２０２５０１３１",
        ]
    )
    df = create_df(spark, "ach_date string", [(text,) for text in expected])
    assert dict(feeds.with_reporting_date(df, into="day").collect()) == expected


def test_sent_times_are_parsed_strictly_as_utc(spark):
    # 01:30 on this date falls in a daylight saving gap in the session time zone.
    valid = {
        ("30/03/2025", "01:30:00"): datetime(2025, 3, 30, 1, 30, tzinfo=UTC).timestamp()
    }
    invalid = [
        ("31/02/2025", "01:00:00"),
        ("1/2/2025", "01:00:00"),
        ("01/02/202 ", "01:00:00"),
    ]
    invalid += [
        ("01/02/2025", time)
        for time in ("24:00:00", "+1:00:00", "01:00:0 ", "0::00:00", "01.00.00", None)
    ]
    df = create_df(spark, "submit_date string, submit_time string", [*valid, *invalid])
    result = (
        feeds.filter_valid_sent_times(df)
        .withColumn("sent_at", F.unix_seconds("sent_at"))
        .collect()
    )
    assert {(day, time): seconds for day, time, seconds in result} == valid


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = create_df(spark, "part long, whole long", [(1, 800), (1, 3), (7, 7), (0, 0)])
    result = [
        row[0] for row in df.select(percent(F.col("part"), F.col("whole"))).collect()
    ]
    assert result == [Decimal("0.13"), Decimal("33.33"), Decimal("100.00"), None]


def test_log_gamma_matches_math_lgamma(spark):
    df = create_df(
        spark, "x double", [(x,) for x in (1e-12, 0.01, 0.5, 1.0, 2.0, 7.3, 1e4, 1e9)]
    )
    for x, value in df.select("x", log_gamma(F.col("x"))).collect():
        assert value == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_format_plain_decimal_avoids_scientific_notation_and_trims_zeros(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    texts = [
        "0.0",
        "1.5",
        "-0.75",
        "100.0",
        "10000000.0",
        "-12345678.9",
        "7499999999.25",
        "0.00000001",
        "-0.00012",
    ]
    df = create_df(spark, "text string", zip([*texts, "-0.0"]))
    for number_type in ("double", "decimal(38,18)"):
        assert to_multiset(
            df.select(format_plain_decimal(df.text.cast(number_type)))
        ) == to_multiset(zip([*texts, "0.0"]))
    assert (
        spark.range(1)
        .select(format_plain_decimal(F.lit(120).cast("decimal(5,0)")))
        .first()[0]
        == "120.0"
    )
