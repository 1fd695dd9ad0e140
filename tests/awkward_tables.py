"""Small test tables with a high density of edge cases and data quality issues.

All data is synthetic, including the deliberately malformed strings.
"""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from tallypress.sources.tables import TABLE_SCHEMAS

CODES = ["HOT", "UNALLOCATED", "É1", "", *(f"A{i}" for i in range(14))]
ORGANISATIONS = [*CODES, "a1", " A2 ", "é1", "N1", "Z9", None, *["HOT"] * 12]
VALID_DATES = [
    "20241031",
    "20241130",
    "20241231",
    "20250131",
    "20250228",
    "20250415",
    "20250430",
    "20250731",
]
EDGE_CASE_DATES = [
    *[
        "20090331",
        "19990430",
        "20000131",
        "09990430",
        "99991231",
        "19250430",
        "20240229",
    ],
    *[
        None,
        "",
        "20250229",
        "20251301",
        "2025-01-31",
        "20250131 ",
        "20250131\n",
        "+2025013",
        "00000131",
        "２０２５０１３１",
    ],
]
SENT_DAYS = [
    "01/02/2025",
    "02/02/2025",
    "09/10/2025",
    "10/10/2025",
    "31/12/1969",
    "30/03/2025",
]
SENT_TIMES = [
    "00:00:00",
    "00:30:00",
    "01:00:01",
    "01:29:59",
    "02:30:00",
    "06:00:00",
    "23:59:59",
]
VALUES = [0, 0, 0, 0, 1, 1, 2, 3, -3, -1, 10, 25, 40, 400, 9_999_999_999, None]
NAMES = [
    "Elm",
    "Elm ",
    ' Oak, "Old" ',
    "Two\nlines",
    "Two\r\nlines",
    "Half\rway",
    "#1\\",
    "🌿 Santé",
    "",
    '"',
    None,
]
MEASURES = {
    "BRW11": ["Numerator", "Denominator", "Denominator", "DIARYNO", "TOOYOUNG"],
    "BRW12": ["Numerator", "Denominator", "METERNO", "AWAYLONG"],
    "SLR42": ["Numerator", "Denominator", "PLANNO", "LOGLAPSE", "Untyped"],
    "SNS31": ["Numerator", "Denominator", "Stray", None],
    "n/a": ["Denominator", "DIARYNO"],
    None: ["Denominator", "METERNO", None],
}
METADATA = [
    ("BRW11", "Diary", ' Breath, "deep" ', "Numerator", "n/a", "Numerator"),
    ("BRW11", "Diary", ' Breath, "deep" ', "Denominator", None, "Denominator"),
    ("BRW11", "Diary", ' Breath, "deep" ', "PCA", "DIARYNO", "Declined"),
    ("BRW11", "Diary", ' Breath, "deep" ', "Single Count", "DIARYNO", "Declined"),
    ("BRW11", "Diary again", ' Breath, "deep" ', "Exclusion", "TOOYOUNG", "Young"),
    ("BRW12", "Meter", "Régimes/2 *%+_[a]", "PCA", "METERNO", "Returned"),
    ("BRW12", "Meter", "Régimes/2 *%+_[a]", "n/a", "METERNO", "Returned"),
    ("BRW12", "Meter", "", "PCA", "AWAYLONG", "Away"),
    ("BRW12", "Meter", "n/a", "PCA", "AWAYLONG", "Away. "),
    ("SLR42", None, "n/a", "Denominator", "COHORT", "Denominator"),
    ("SLR42", None, "n/a", "PCA", "PLANNO", None),
    ("SLR42", None, "n/a", "PCA", "LOGLAPSE", "Lapsed"),
    ("SLR42", None, "n/a", "Exclusion", "LOGLAPSE", "Lapsed"),
    ("SLR42", None, "n/a", None, "Untyped", "No type"),
    ("SLR42", None, "n/a", "PCA", "n/a", "No code"),
    ("n/a", "Nameless", "Senses", "PCA", "TALKNO", "Never sent"),
    ("JGB21", "Never sent", "Senses", "Numerator", "n/a", "Numerator"),
]
REMOVAL_RULES = [
    ("indicator", "n/a", None),
    ("indicator", "n/a", "DIARYNO"),
    ("indicator", None, "Numerator"),
    ("measure", None, "Stray"),
    ("measure", None, "Stray"),
    ("pair", "SNS31", "Stray"),
    ("pair", "BRW12", "AWAYLONG"),
    ("pair", "UNALLOCATED", "UNALLOCATED"),
    ("pair", "SNS31", None),
    ("Indicator", "BRW11", None),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _get_field_name(measure: str | None) -> str | None:
    return {
        "Numerator": 'Those who said "yes",\r\nor \\ nodded',
        "Denominator": "Cohört",
    }.get(measure, measure)
