"""Example-based tests for name lookups, register interval faults and field mapping."""

from datetime import date

from tallypress import schemas
from tallypress.operators.conform import conform
from tallypress.operators.register import attach_names, build_name_periods
from tallypress.reports.register_quality import find_interval_faults
from tests.builders import (
    FEBRUARY,
    JANUARY,
    to_multiset,
    make_facts_df,
    create_df,
    metadata,
    make_current_feed_df,
    register,
    make_submission,
)


def january_date(day: int | None) -> date | None:
    return day and date(2025, 1, day)


def make_versions_df(spark, intervals: list[tuple]):
    """Build register versions for code A from (name, start day, end day) tuples in January."""
    rows = [
        {
            "code": "A",
            "name": name,
            "record_start_date": january_date(start),
            "record_end_date": january_date(end),
        }
        for name, start, end in intervals
    ]
    return register(spark, rows)


def test_name_periods_merge_overlapping_and_adjacent_intervals(spark):
    intervals = [
        ("Ash", 1, 5),
        ("Ash", 2, 3),
        ("Ash", 6, 9),
        ("Ash", 11, None),
        (None, 4, 4),
        ("Elm", 9, 8),
    ]
    expected = [("Ash", 1, 9), ("Ash", 11, None), (None, 4, 4)]
    assert to_multiset(
        build_name_periods(make_versions_df(spark, intervals))
    ) == to_multiset(
        [
            ("A", name, january_date(start), january_date(end))
            for name, start, end in expected
        ]
    )


def test_detects_each_interval_fault_type(spark):
    intervals = [
        ("Ash", 1, 5),
        ("Ash", 1, 5),
        ("Ash", 6, 9),
        ("Elm", 8, 12),
        ("Oak", 9, 10),
        ("Ash", 15, None),
    ]
    intervals += [("Elm", 20, None), ("Ash", None, 3), ("Ash", 14, 13)]
    expected = [
        ("overlap", 8, 10),
        ("gap", 13, 14),
        ("overlap", 20, None),
        ("no_start", None, 3),
        ("reversed", 14, 13),
    ]
    result_df = find_interval_faults(make_versions_df(spark, intervals))
    assert to_multiset(result_df) == to_multiset(
        [
            ("A", fault, january_date(start), january_date(end))
            for fault, start, end in expected
        ]
    )


def test_attach_names_returns_one_row_per_valid_name(spark):
    register_df = make_versions_df(
        spark, [("Ash", 1, 31), ("Ash", 20, 31), ("Elm", 31, 31), ("Oak", 1, 30)]
    )
    fact_keys = [("A", JANUARY), ("A", FEBRUARY), (None, JANUARY)]
    facts_df = make_facts_df(
        spark, [(code, day, "I1", "P1", 1) for code, day in fact_keys]
    )
    assert to_multiset(
        attach_names(facts_df, register_df), "org_code", "ach_date", "practice_name"
    ) == to_multiset(
        [
            ("A", JANUARY, "Ash"),
            ("A", JANUARY, "Elm"),
            ("A", FEBRUARY, None),
            (None, JANUARY, None),
        ]
    )
    assert to_multiset(
        attach_names(facts_df, register_df, on=january_date(2)), "practice_name"
    ) == to_multiset([("Ash",), ("Oak",)] * 2 + [(None,)])


def test_field_name_mapped_in_two_service_years_produces_two_facts(spark):
    mappings = [
        ("2024-25", "I1", "Declined", "P1"),
        ("2025-26", "I1", "Declined", "P1"),
        ("2025-26", "I1", None, "P2"),
    ]
    rows = [
        make_submission("Declined", 1),
        make_submission("Declined", 1),
        make_submission(None, 2),
        make_submission("declined", 3),
    ]
    rows += [
        make_submission("Declined", 4, last_submission="y"),
        make_submission("Declined", 5, org_code="a"),
    ]
    field_map_df = create_df(spark, schemas.FIELD_MAP, mappings)
    conformed_df = conform(
        make_current_feed_df(spark, rows),
        make_versions_df(spark, [("Ash", 1, 2)]),
        field_map_df,
    )
    assert to_multiset(conformed_df, "measure", "value", "service_year") == to_multiset(
        [
            ("P1", 1, "2024-25"),
            ("P1", 1, "2025-26"),
            ("P2", 2, "2025-26"),
            (None, 3, None),
        ]
    )
