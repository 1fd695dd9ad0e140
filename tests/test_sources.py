import csv
import io
import logging
import random
from datetime import UTC, date, datetime

import pytest

from tallypress import schemas
from tallypress.operators.conform import conform
from tallypress.reports.reconciliation import (
    ReleaseBlockedError,
    validate_release_feeds,
)
from tallypress.sources.register import conform_to_register_schema
from tests.builders import (
    JANUARY,
    to_multiset,
    create_df,
    make_legacy_feed_df,
    make_submission,
)


def files(spark, contents: dict[str, str]):
    landed_at = datetime(2025, 11, 1, tzinfo=UTC)
    return create_df(
        spark,
        schemas.DROP_FILES,
        [(name, landed_at, text) for name, text in contents.items()],
    )


def write_sheet(path, df, format_header=str.upper) -> str:
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [map(format_header, df.columns), *df.collect()]
        )
    return str(path)


def test_external_register_columns_are_renamed_and_cast(spark):
    schema = "ID string, NAME string, prescribing_setting string, open_date string, close_date date"
    schema += ", since date, until date"
    external_df = create_df(
        spark, schema, [("A", "Ash", "4", "2001-02-03", None, JANUARY, None)]
    )
    conformed_df = conform_to_register_schema(
        external_df,
        {"code": "ID", "record_start_date": "since", "record_end_date": "until"},
    )
    assert conformed_df.schema == schemas.ORG_REGISTER
    assert to_multiset(conformed_df) == to_multiset(
        [("A", "Ash", 4, date(2001, 2, 3), None, JANUARY, None)]
    )


def test_strict_validation_reports_failing_dates(spark):
    valid_rows = [make_submission("P1", 1), make_submission("P1", -1, org_code=None)]
    assert (
        validate_release_feeds(
            make_legacy_feed_df(spark, valid_rows), strict=True
        ).count()
        == 1
    )
    invalid_dates = [f"202513{day:02d}" for day in range(60)]
    mixed_rows = [
        *valid_rows,
        make_submission("P1", None, ach_date="20250228"),
        *(make_submission("P1", 1, ach_date=text) for text in invalid_dates),
    ]
    with pytest.raises(
        ReleaseBlockedError,
        match=".*".join(["61 reporting dates", "20250228", *invalid_dates]),
    ) as exc_info:
        validate_release_feeds(make_legacy_feed_df(spark, mixed_rows), strict=True)
    assert to_multiset(exc_info.value.failing) == to_multiset(
        spark.read.parquet(exc_info.value.path)
    )
    assert exc_info.value.failing.count() == 61
