"""Helpers for building small test DataFrames. All data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallypress import schemas
from tallypress.sources.literals import create_literal_df

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
APRIL = date(2025, 4, 30)
RUN_DATE = date(2025, 12, 1)


def create_df(spark, schema: str | StructType, rows) -> DataFrame:
    return create_literal_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def table(spark, schema: StructType, rows: list[dict], **defaults) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted columns from ``defaults`` or with null."""
    return create_literal_df(
        spark,
        [[(defaults | row).get(name) for name in schema.names] for row in rows],
        schema,
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_submission(field_name: str | None, value: int | None, **extra_fields) -> dict:
    return {"field_name": field_name, "value": value} | extra_fields


_SUBMISSION_DEFAULTS = {"org_code": "A", "ach_date": "20250131", "ind_code": "I1"}


def make_legacy_feed_df(spark, rows: list[dict]) -> DataFrame:
    return table(
        spark,
        schemas.OLD_LAYOUT,
        rows,
        **_SUBMISSION_DEFAULTS,
        **{schemas.OLD_SERVICE_COLUMN: "S"}
    )


def make_current_feed_df(spark, rows: list[dict]) -> DataFrame:
    audit_fields = {
        "submit_user_id": "u",
        "submit_date": "03/02/2025",
        "submit_time": "09:00:00",
        "last_submission": "Y",
    }
    return table(
        spark,
        schemas.NEW_LAYOUT,
        rows,
        quality_service="S",
        **_SUBMISSION_DEFAULTS,
        **audit_fields
    )


def register(spark, rows: list[dict]) -> DataFrame:
    start_date = date(2000, 1, 1)
    return table(
        spark,
        schemas.ORG_REGISTER,
        rows,
        prescribing_setting=4,
        open_date=start_date,
        record_start_date=start_date,
    )


def make_network_members_df(spark, network_by_practice: dict[str, str]) -> DataFrame:
    rows = [
        {"practice_code": practice, "network_code": network}
        for practice, network in network_by_practice.items()
    ]
    return table(spark, schemas.NETWORK_MEMBERS, rows, start_date=date(2000, 1, 1))


MEASURE_TYPES = {
    "Numerator": "Numerator",
    "Denominator": "Denominator",
    "P1": "PCA",
    "P2": "PCA",
    "P3": "PCA",
    "X": "Exclusion",
}


def metadata(spark) -> DataFrame:
    """Create metadata for indicators I1 (ruleset Sleep) and I2 (ruleset Senses), each with every measure."""
    rows = [
        {
            "indicator_id": indicator,
            "ruleset": ruleset,
            "short_code": code,
            "measure_type": measure_type,
        }
        for indicator, ruleset in (("I1", "Sleep"), ("I2", "Senses"))
        for code, measure_type in MEASURE_TYPES.items()
    ]
    return table(spark, schemas.INDICATOR_METADATA, rows)


def field_map(spark) -> DataFrame:
    """Create an identity field mapping, where each field name equals its measure code."""
    return create_df(
        spark,
        schemas.FIELD_MAP,
        [("2025-26", i, code, code) for i in ("I1", "I2") for code in MEASURE_TYPES],
    )


def make_indicator_counts_df(spark, rows) -> DataFrame:
    return create_df(
        spark,
        "org_code string, ach_date date, ind_code string, numerator long, denominator long",
        rows,
    )


def make_facts_df(spark, rows) -> DataFrame:
    return create_df(
        spark,
        "org_code string, ach_date date, ind_code string, measure string, value long",
        rows,
    )
