"""Organisation register lookups: practice codes and point-in-time names."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.dates import date_array, date_literal, is_within_intervals
from tallypress.operators.feeds import collect_reporting_dates
from tallypress.operators.intervals import compute_coverage_runs, explode_by_valid_dates
from tallypress.operators.joins import join_lookup
from tallypress.vocabulary import PRACTICE_SETTING

# A register row is valid while the organisation is open and this version of its record is in effect.
VALIDITY_INTERVALS = (
    ("open_date", "close_date"),
    ("record_start_date", "record_end_date"),
)
PERIOD_COLUMNS = ("valid_from", "valid_to")


def is_practice_row() -> Column:
    """Return whether a register row describes a practice."""
    return F.col("prescribing_setting").eqNullSafe(PRACTICE_SETTING)


def get_practice_codes(register: DataFrame) -> DataFrame:
    """Return the ``org_code`` of every current or former practice."""
    return (
        register.filter(is_practice_row())
        .select(F.col("code").alias("org_code"))
        .distinct()
    )


def filter_practices(df: DataFrame, register: DataFrame) -> DataFrame:
    """Keep the rows whose ``org_code`` is a practice."""
    return join_lookup(df, get_practice_codes(register), ["org_code"], "left_semi")


def get_valid_organisations(register: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the distinct codes and names that were valid on each of the given dates."""
    return (
        explode_by_valid_dates(register, dates, *VALIDITY_INTERVALS)
        .select("ach_date", "code", "name")
        .distinct()
    )


def build_name_periods(register: DataFrame) -> DataFrame:
    """Return the contiguous validity periods of each code and name. Null is treated as a distinct name."""
    start_date = F.greatest(*(start for start, _ in VALIDITY_INTERVALS))
    end_date = F.least(*(end for _, end in VALIDITY_INTERVALS))
    versions_df = register.filter(
        is_within_intervals(start_date, *VALIDITY_INTERVALS)
    ).withColumns({"start": start_date, "end": end_date})
    return (
        compute_coverage_runs(versions_df, ["code", "name"], "start", "end")
        .filter(F.col("depth") > 0)
        .select(
            "code",
            "name",
            F.col("from_date").alias("valid_from"),
            F.col("to_date").alias("valid_to"),
        )
    )


def get_name_periods_for_dates(register: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the name periods containing any of the dates, as ``org_code``, ``practice_name`` and ``PERIOD_COLUMNS``."""
    periods_df = build_name_periods(register).filter(
        F.exists(
            date_array(dates), lambda day: is_within_intervals(day, PERIOD_COLUMNS)
        )
    )
    return periods_df.withColumnsRenamed({"code": "org_code", "name": "practice_name"})


def attach_names(
    facts: DataFrame, register: DataFrame, on: date | None = None
) -> DataFrame:
    """Add the ``practice_name`` as of each fact's reporting date, or as of ``on`` if given.

    A fact appears once per valid name, or once with a null name if there is none. It is joined only
    against its code's periods that contain a reporting date, however many versions the register has.
    """
    periods_df = get_name_periods_for_dates(
        register, collect_reporting_dates(facts) if on is None else [on]
    )
    is_valid = is_within_intervals(
        F.col("ach_date") if on is None else date_literal(on), PERIOD_COLUMNS
    )
    return join_lookup(
        facts, periods_df, ["org_code"], "left", condition=is_valid
    ).drop(*PERIOD_COLUMNS)
