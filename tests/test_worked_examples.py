"""Check queries against hand-calculated results on small synthetic inputs with nulls, duplicates and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallypress.queries.catalogue import catalogue
from tallypress.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import write_tables
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MEASURE_TYPES,
    to_multiset,
    make_submission,
)

LONG_AGO = date(2000, 1, 1)
MARCH = date(2025, 3, 31)
CELL, NOBODY = (JANUARY, "I1"), "UNALLOCATED"
IN_FEBRUARY, IN_MARCH, IN_APRIL = (
    {"ach_date": day} for day in ("20250228", "20250331", "20250430")
)

# Default column values for every input table; individual rows can override them.
SUBMISSION_DEFAULTS = {
    "org_code": "A",
    "ach_date": "20250131",
    "ind_code": "I1",
    "submit_user_id": "u",
    "submit_date": "03/02/2025",
    "submit_time": "09:00:00",
    "last_submission": "Y",
    "service_year": "2024-25",
    "prescribing_setting": 4,
    "open_date": LONG_AGO,
    "record_start_date": LONG_AGO,
    "start_date": LONG_AGO,
    "effective_date": LONG_AGO,
    "indicator_id": "I1",
    "ruleset": "Sleep",
}
FIELD_MAP = [{"field_name": code, "short_name": code} for code in MEASURE_TYPES]
METADATA = [
    {"short_code": code, "measure_type": measure_type}
    for code, measure_type in MEASURE_TYPES.items()
]
LOOKUPS = {
    "org_register": [
        {"code": "A", "name": "Ash"},
        {"code": "B", "name": "Birch"},
        {"code": "H", "prescribing_setting": 1},
    ],
    "field_map": FIELD_MAP,
    "indicator_metadata": METADATA,
    "network_members": [
        {"practice_code": code, "network_code": "N", "region_code": "R"}
        for code in "AB"
    ],
}


def make_measure_rows(
    org_code: str | None, overrides: dict | None = None, **measures
) -> list[dict]:
    """Build submission rows for an organisation from a value or list of values per measure."""
    measure_values = (
        (measure, values if isinstance(values, list) else [values])
        for measure, values in measures.items()
    )
    return [
        make_submission(measure, value, org_code=org_code, **overrides or {})
        for measure, values in measure_values
        for value in values
    ]


def make_submission_metadata(hour: int, latest_flag: str | None = "Y") -> dict:
    return {"submit_time": f"{hour:02d}:00:00", "last_submission": latest_flag}


def make_timestamp(hour: int) -> datetime:
    return datetime(2025, 2, 3, hour, tzinfo=UTC)


# I1 has one PCA: A and the rows with a null org_code are masked; B is exactly at the threshold, so it is not.
SINGLE_PCA_ROWS = [
    *make_measure_rows("A", Denominator=[1, 1], P1=[0, 4], X=9),
    *make_measure_rows("B", Denominator=2, P1=[3, None]),
    *make_measure_rows(None, Denominator=0, P1=1),
]
# I2 has two PCAs: one nets to zero for A, they tie for B, and both are zero for C.
TWO_PCA_ROWS = [
    *make_measure_rows(
        "A", {"ind_code": "I2"}, Denominator=0, P1=[3, -3], P2=[2, 2, 5]
    ),
    *make_measure_rows("B", {"ind_code": "I2"}, Denominator=0, P1=1, P2=1),
    *make_measure_rows("C", {"ind_code": "I2"}, Denominator=0, P1=0, P2=[0, None]),
]

# Query name -> (input tables, expected rows).
EXAMPLES = {
    "pivot_pca_measures": (
        {
            "legacy_submissions": make_measure_rows(
                "A", AWAYLONG=[1, 1, 4, None], TALKNO=-2
            )
            + make_measure_rows(None, BOXFAULT=3)
            + make_measure_rows("B", talkno=1)
        },
        [("A", *CELL, 2.0, *[0.0] * 10, -2.0), (NOBODY, *CELL, 0.0, 3.0, *[0.0] * 10)],
    ),
    "masking_summary": (
        {"legacy_submissions": SINGLE_PCA_ROWS + TWO_PCA_ROWS},
        [
            ("I1", 8, 6, 2, Decimal("75.00")),
            ("I2", 12, 5, 1, Decimal("41.67")),
            (None, 20, 11, 2, Decimal("55.00")),
        ],
    ),
    "single_pca_masking_log": (
        {"legacy_submissions": SINGLE_PCA_ROWS + TWO_PCA_ROWS},
        [("A", *CELL, "P1", 1, 4, 4), (NOBODY, *CELL, "P1", 0, 1, 2)],
    ),
    "multiple_pca_masking_log": (
        {"legacy_submissions": SINGLE_PCA_ROWS + TWO_PCA_ROWS},
        [("A", JANUARY, "I2", "P2", 3.0, 5)],
    ),
    "pca_count_per_indicator": (
        {
            "legacy_submissions": SINGLE_PCA_ROWS
            + TWO_PCA_ROWS
            + make_measure_rows("A", {"ind_code": None}, X=1)
        },
        [
            (*CELL, 1, "single", 3),
            (JANUARY, "I2", 2, "multiple", 0),
            (JANUARY, NOBODY, 0, "none", 0),
        ],
    ),
    "masking_information_loss": (
        {
            "legacy_submissions": SINGLE_PCA_ROWS
            + make_measure_rows("A", IN_FEBRUARY, Denominator=0)
        },
        [
            (*CELL, "Denominator", 4, 2, 3, 0.5),
            (*CELL, "P1", 8, 3, 3, 0.625),
            (FEBRUARY, "I1", "Denominator", 0, 0, 0, None),
        ],
    ),
    "masking_threshold_sensitivity": (
        {"legacy_submissions": SINGLE_PCA_ROWS + TWO_PCA_ROWS},
        [
            (*CELL, 2, 3, 2, 6),
            *((*CELL, threshold, 3, 3, 8) for threshold in (3, 5, 8, 10)),
        ],
    ),
    "differencing_risk_audit": (
        {"legacy_submissions": SINGLE_PCA_ROWS},
        [
            (JANUARY, "N", "I1", "Denominator", "A", 2, 2),
            (JANUARY, "N", "I1", "P1", "A", 4, 2),
        ],
    ),
    "neighbouring_month_risk_audit": (
        {
            "legacy_submissions": SINGLE_PCA_ROWS
            + make_measure_rows("A", IN_FEBRUARY, Denominator=5, P1=4)
            + make_measure_rows(None, IN_MARCH, P1=1)
        },
        [
            ("A", *CELL, "Denominator", 2, None, 5, False),
            ("A", *CELL, "P1", 4, None, 4, True),
        ],
    ),
    "merge_feeds_history": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1], Unmapped=2)
            + make_measure_rows("B", make_submission_metadata(9, "N"), P1=3)
            + make_measure_rows("H", P1=4),
            "legacy_submissions": make_measure_rows("A", P2=5)
            + make_measure_rows("B", P1=[6, 6])
            + make_measure_rows(None, P1=7),
        },
        [
            (None, "A", *CELL, "P1", 1, "new"),
            (None, "A", *CELL, None, 2, "new"),
            *[(None, "B", *CELL, "P1", 6, "old")] * 2,
            (None, None, *CELL, "P1", 7, "old"),
        ],
    ),
    "achievement_rates": (
        {
            "submissions": make_measure_rows(
                "A", Numerator=[3, 3], Denominator=[2, 4], P1=1, P2=1
            )
            + make_measure_rows("B", Denominator=0, Numerator=None)
        },
        [("A", *CELL, 3, 6, 2, 0.5, 0.25), ("B", *CELL, None, 0, 0, None, None)],
    ),
    "geography_rollup": (
        {
            "legacy_submissions": make_measure_rows(
                "A", Numerator=[1, 1], Denominator=8
            )
            + make_measure_rows("B", Numerator=5)
            + make_measure_rows("C", Numerator=2, Denominator=0)
        },
        [
            (*CELL, "nation", None, None, None, 2, 4, 8, 0.5),
            (*CELL, "region", "R", None, None, 1, 2, 8, 0.25),
            (*CELL, "district", "R", NOBODY, None, 1, 2, 8, 0.25),
            (*CELL, "network", "R", NOBODY, "N", 1, 2, 8, 0.25),
            (*CELL, "region", NOBODY, None, None, 1, 2, 0, None),
            (*CELL, "district", NOBODY, NOBODY, None, 1, 2, 0, None),
            (*CELL, "network", NOBODY, NOBODY, NOBODY, 1, 2, 0, None),
        ],
    ),
    "practice_rate_ranks": (
        {
            "legacy_submissions": [
                row
                for code, numerator in {
                    "A": 16,
                    "B": 12,
                    "C": [6, 6],
                    "D": 4,
                    "E": 17,
                    "F": None,
                    None: 1,
                }.items()
                for row in make_measure_rows(code, Numerator=numerator, Denominator=16)
            ]
        },
        [
            ("A", *CELL, 1.0, 1, 4, 0.75, 0.75),
            *((code, *CELL, 0.75, 2, 4, 0.25, 0.75) for code in "BC"),
            ("D", *CELL, 0.25, 4, 4, 0.0, 0.75),
        ],
    ),
    "merger_family_totals": (
        {
            "legacy_submissions": [
                row
                for code in "BCD"
                for row in make_measure_rows(
                    code, Numerator=[1, 1, None], Denominator=5
                )
            ],
            "code_history": [
                {"old_code": old, "new_code": new}
                for old, new in ("BA", "BA", "CA", "DD")
            ],
        },
        [("A", *CELL, 3, 2, 4, 10), ("D", *CELL, 1, 1, 2, 5)],
    ),
    "trend_monitor": (
        {
            "submissions": make_measure_rows("A", P1=[4, 4])
            + make_measure_rows("B", P1=4)
            + make_measure_rows("A", IN_FEBRUARY, P1=5)
            + make_measure_rows("A", IN_APRIL, P1=[1, None])
        },
        [
            (*CELL, "P1", 8, 2, None, 0, None),
            (FEBRUARY, "I1", "P1", 5, 1, 8, 1, 0.25),
            (APRIL, "I1", "P1", 1, 1, None, 0, None),
        ],
    ),
    "implausible_counts": (
        {
            "legacy_submissions": make_measure_rows(
                "A", Numerator=10, Denominator=[5, 5]
            )
            + make_measure_rows("A", IN_FEBRUARY, Numerator=-1)
            + make_measure_rows("A", IN_MARCH, Numerator=101, Denominator=100)
        },
        [
            *(
                ("A", FEBRUARY, "I1", problem, -1, None, 10)
                for problem in ("negative", "no_denominator")
            ),
            *(
                ("A", MARCH, "I1", problem, 101, 100, 10)
                for problem in ("numerator_above_denominator", "tenfold_jump")
            ),
        ],
    ),
    "stale_value_runs": (
        {
            "legacy_submissions": [
                row
                for code, months in {
                    "A": [None, IN_FEBRUARY, IN_MARCH],
                    "B": [None, IN_FEBRUARY, IN_APRIL],
                }.items()
                for month in months
                for row in make_measure_rows(
                    code, month, Numerator=[2, None], Denominator=[5, 5]
                )
            ]
        },
        [("A", "I1", JANUARY, MARCH, 3, 2, 10)],
    ),
    "conflicting_current_values": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1, 3, None], P2=[2, 2])
            + make_measure_rows("A", {"submit_user_id": None}, P1=7)
            + make_measure_rows("A", make_submission_metadata(9, "y"), P2=9)
        },
        [("A", *CELL, "P1", 3, 1, 7, 1)],
    ),
    "latest_flag_audit": (
        {
            "submissions": [
                row
                for code, flags in {
                    "A": "YN",
                    "B": "YY",
                    "C": ["y", None],
                    "D": "NY",
                }.items()
                for hour, flag in zip((9, 10), flags)
                for row in make_measure_rows(
                    code, make_submission_metadata(hour, flag), P1=[1, 1]
                )
            ]
        },
        [
            (
                "A",
                JANUARY,
                "u",
                "older_flagged",
                2,
                1,
                make_timestamp(10),
                make_timestamp(9),
            ),
            (
                "B",
                JANUARY,
                "u",
                "several_flagged",
                2,
                2,
                make_timestamp(10),
                make_timestamp(10),
            ),
            ("C", JANUARY, "u", "none_flagged", 2, 0, make_timestamp(10), None),
        ],
    ),
    "resubmission_revisions": (
        {
            "submissions": [
                row
                for hour, values in enumerate([[1, 5], [5, 5], [None], [2]])
                for row in make_measure_rows(
                    "A", make_submission_metadata(hour), P1=values
                )
            ]
        },
        [("A", "u", *CELL, "P1", make_timestamp(3), 2, make_timestamp(1), 5)],
    ),
    "submission_timeliness": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1])
            + make_measure_rows("B", P1=None)
            + make_measure_rows("B", {"submit_date": "30/01/2025"}, P1=1)
            + make_measure_rows(None, P1=1)
        },
        [(JANUARY, -1, 1, 0, 0.0), (JANUARY, 3, 2, 2, 1.0)],
    ),
    "preflight_release_gate": (
        {
            "submissions": make_measure_rows("A", P1=[-1, -1])
            + make_measure_rows(None, P1=1),
            "legacy_submissions": make_measure_rows(
                "A", {"ach_date": None}, P1=[None, None]
            ),
        },
        [
            ("new", "20250131", 3, 1, 1, 0, 2, True, True),
            ("old", None, 2, 1, 0, 2, 0, False, False),
        ],
    ),
    "row_reconciliation": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1, None], Unmapped=2)
            + make_measure_rows("A", make_submission_metadata(9, None), P1=3)
            + make_measure_rows("H", P1=4)
            + make_measure_rows("A", {"ach_date": "x"}, P1=5)
        },
        [(JANUARY, 6, 1, 1, 1, 3, 1, 2), (None, 1, 1, 0, 0, 0, 0, 0)],
    ),
    "release_reconciliation": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1], P2=2, X=3),
            "org_register": [{"code": "A", "name": "Ash"}, {"code": "A", "name": None}],
            "removal_rules": [{"kind": "measure", "measure": "P2"}],
        },
        [(JANUARY, 3, 3, 0, 2, 2, 2)],
    ),
    "omitted_organisations": (
        {
            "submissions": [
                row
                for code in ("A", None, "H", "N", " a", "Z")
                for row in make_measure_rows(code, P1=[None, None])
            ]
        },
        [
            (JANUARY, code, reason, 2)
            for code, reason in {
                None: "no_code",
                "H": "other_setting",
                "N": "network",
                " a": "miskeyed",
                "Z": "unlisted",
            }.items()
        ],
    ),
    "parallel_run_differences": (
        {
            "submissions": make_measure_rows("A", P1=[1, 4], P2=2, X=[3, 3]),
            "legacy_submissions": make_measure_rows("A", P1=4, P2=5, P3=6, X=None)
            + make_measure_rows("B", P1=1),
        },
        [
            ("A", *CELL, "P2", 5, 2, "differs"),
            ("A", *CELL, "P3", 6, None, "only_old"),
            ("A", *CELL, "X", None, 3, "only_new"),
        ],
    ),
    "incomplete_returns": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1], P2=1, X=1)
            + make_measure_rows("B", P1=1, X=None, Unmapped=1)
        },
        [("B", *CELL, 3, 2, "P2,X")],
    ),
    "non_submitting_practices": (
        {
            "submissions": make_measure_rows("A", P1=[None, None])
            + make_measure_rows(
                "A", IN_FEBRUARY | make_submission_metadata(9, "N"), P1=1
            )
        },
        [
            (JANUARY, "B", False, None),
            (FEBRUARY, "A", True, JANUARY),
            (FEBRUARY, "B", False, None),
        ],
    ),
    "unallocated_practices": (
        {
            "submissions": [
                row for code in "ABCD" for row in make_measure_rows(code, P1=[1, 1])
            ],
            "org_register": [
                {"code": "A", "name": None},
                *(
                    {"code": "B", "name": name, "close_date": LONG_AGO}
                    for name in ("Birch", "Beech")
                ),
                {
                    "code": "C",
                    "name": "Cedar",
                    "open_date": APRIL,
                    "record_start_date": APRIL,
                },
                {"code": "D", "name": "Damson"},
            ],
        },
        [
            ("A", JANUARY, "no_name", None),
            ("B", JANUARY, "closed", "Beech"),
            ("C", JANUARY, "not_open", None),
        ],
    ),
    "dictionary_conflicts": (
        {
            "field_map": [
                *FIELD_MAP[:-1],
                FIELD_MAP[0],
                {"field_name": "P1", "short_name": "Q"},
            ],
            "indicator_metadata": [
                *METADATA,
                METADATA[0],
                {"short_code": "P2", "measure_type": "Exclusion", "ruleset": "n/a"},
            ],
        },
        [
            ("measure_twice", None, "P2", 2),
            ("indicator_twice", "I1", None, 2),
            ("field_twice", "I1", "P1", 2),
            ("not_in_metadata", "I1", "Q", 0),
            ("not_in_map", "I1", "X", 0),
        ],
    ),
    "ruleset_coverage": (
        {
            "legacy_submissions": make_measure_rows("A", P1=[1, 1])
            + make_measure_rows(None, P1=1)
            + make_measure_rows("A", {"ind_code": None}, P1=1),
            "indicator_metadata": [*METADATA, {"indicator_description": "Reworded"}],
        },
        [(JANUARY, "Sleep", 3, 6, 1, 2), (JANUARY, None, 1, 1, 1, 1)],
    ),
    "unexpected_codes_by_month": (
        {
            "legacy_submissions": make_measure_rows("A", P1=1, p1=[1, 1])
            + make_measure_rows(None, p1=1)
            + [make_submission(None, 1)]
        },
        [
            (JANUARY, "indicator", "No Issues", 0, 0),
            (JANUARY, "measure", "p1", 3, 2),
            (JANUARY, "measure", NOBODY, 1, 1),
        ],
    ),
    "missing_codes_by_month": (
        {
            "submissions": make_measure_rows("A", P1=[1, 1], P2=1)
            + make_measure_rows("A", IN_MARCH, P1=1, P2=None),
            "indicator_metadata": METADATA[2:4],
        },
        [
            *((day, "indicator", "No Issues", None) for day in (JANUARY, MARCH)),
            (JANUARY, "measure", "No Issues", None),
            (MARCH, "measure", "P2", JANUARY),
        ],
    ),
    "check_history_recurrence": (
        {
            "check_history": [
                {"check_name": "missing_measures", "run_date": day, "code": code}
                for day, code in [
                    ("31/01/2025", "Q"),
                    ("2025-01-31", "Q"),
                    ("2025-02-28", None),
                    ("2025-03-31", "Q"),
                    ("30/04/2025", "Q"),
                    (None, "Z"),
                ]
            ]
        },
        [("missing_measures", "Q", JANUARY, APRIL, 3, 2, True)],
    ),
    "removal_impact_report": (
        {
            "legacy_submissions": make_measure_rows("A", P1=[1, 1])
            + make_measure_rows(None, P2=None),
            "removal_rules": [{"kind": "indicator"}] * 2
            + [{"kind": "pair", "measure": "P1"}, {"kind": "measure"}],
        },
        [
            ("indicator", "I1", None, 3, 1, 1),
            ("pair", "I1", "P1", 2, 0, 1),
            ("measure", "I1", None, 0, 0, 0),
        ],
    ),
    "map_fields_by_service_year": (
        {
            "submissions": make_measure_rows("A", W=[1, 1], Unmapped=None)
            + make_measure_rows("A", IN_APRIL, W=2),
            "field_map": [
                {"field_name": "W", "short_name": code, "service_year": year}
                for code, year in (
                    ("B", "2024-25"),
                    ("A", "2024-25"),
                    (None, "2024-25"),
                    ("C", "2023-24"),
                )
            ],
        },
        [
            *[("A", *CELL, "A", 1, "Y", "2024-25", True)] * 2,
            ("A", *CELL, None, None, "Y", None, False),
            ("A", APRIL, "I1", "A", 2, "Y", "2024-25", False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name: str, data_dir) -> list[tuple]:
        tables = {
            table: [
                tuple(
                    (SUBMISSION_DEFAULTS | row).get(column)
                    for column in TABLE_SCHEMAS[table].names
                )
                for row in rows
            ]
            for table, rows in (LOOKUPS | EXAMPLES[name][0]).items()
        }
        return [
            tuple(row.values())
            for row in catalogue()[name](spark, write_tables(data_dir, tables))
            .toArrow()
            .to_pylist()
        ]

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name][1])
