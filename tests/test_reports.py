"""Brute-force checks for reports with no SQL equivalent, and tests for long code succession chains."""

import bisect
import functools
import math
import random
import statistics
import string
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.operators import succession
from tallypress.reports import sketches
from tallypress.reports.completeness import incomplete_returns
from tallypress.reports.dictionary_quality import suggest_field_mappings
from tallypress.reports.plausibility import find_trimmed_outliers
from tests.builders import (
    FEBRUARY,
    JANUARY,
    to_multiset,
    make_indicator_counts_df,
    create_df,
    make_current_feed_df,
    make_submission,
    table,
)


def test_trimmed_outliers_match_reference_implementation(spark):
    rng = random.Random(7)
    groups = {
        "normal": [int(rng.gauss(500, 50)) for _ in range(300)],
        "layered": [rng.randint(480, 520) for _ in range(200)]
        + [600, 0, -5000, *(10**n for n in range(3, 11))],
        "flat": [500] * 50,
        "nearly flat": [100] * 50 + [101],
        "lone": [7],
    }
    rows = [
        (str(n), JANUARY, name, value, 1000)
        for name, values in groups.items()
        for n, value in enumerate(values)
    ]
    rows += [
        ("small", JANUARY, "flat", 900, 9),
        ("no numerator", JANUARY, "flat", None, 50),
    ]

    expected = []
    for name, values in groups.items():
        remaining, round_no = {
            str(n): value / 1000 for n, value in enumerate(values)
        }, 0
        while True:
            mean, stddev = statistics.fmean(remaining.values()), statistics.pstdev(
                remaining.values()
            )
            outliers = [
                code
                for code, rate in remaining.items()
                if abs(rate - mean) > 3 * stddev + 1e-9
            ]
            if not outliers:
                break
            round_no += 1
            expected += [
                (code, name, round_no, "high" if remaining.pop(code) > mean else "low")
                for code in outliers
            ]
    assert max(row[2] for row in expected) > 5
    assert to_multiset(
        find_trimmed_outliers(make_indicator_counts_df(spark, rows)),
        "org_code",
        "ind_code",
        "round_no",
        "direction",
    ) == to_multiset(expected)


@functools.cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_field_mapping_suggestions_match_brute_force(spark):
    rng = random.Random(8)

    # Synthetic field names that deliberately mix case, whitespace and non-ASCII characters.
    def random_field_name():
        return "".join(rng.choices("abAB éÉ🌿\t", k=rng.randrange(7)))

    def normalise(text):
        return text.strip(" ").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    mappings = [
        (None, "I1", random_field_name(), rng.choice(["P1", "P2", "p0", None]))
        for _ in range(12)
    ]
    mappings.append((None, "I1", None, "A"))
    rows = [
        (rng.choice(["I1", "I1", "I2"]), random_field_name()) for _ in range(150)
    ] * 2
    expected = []
    for (indicator, field_name), count in Counter(rows).items():
        if (indicator, field_name) not in {entry[1:3] for entry in mappings}:
            candidates = [
                entry[2:]
                for entry in mappings
                if entry[1] == indicator and None not in entry[2:]
            ]
            best_match = min(
                (
                    (edit_distance(normalise(field_name), normalise(name)), code)
                    for name, code in candidates
                ),
                default=(None, None),
            )
            expected.append(
                (indicator, field_name, count, best_match[1], best_match[0])
            )
    rows += [(None, "a"), ("I1", None)]
    feed_df = make_current_feed_df(
        spark,
        [
            make_submission(field_name, None, ind_code=indicator)
            for indicator, field_name in rows
        ],
    )
    assert to_multiset(
        suggest_field_mappings(feed_df, create_df(spark, schemas.FIELD_MAP, mappings))
    ) == to_multiset(expected)


def test_finds_missing_measures_across_multiple_bitmask_words(spark):
    codes = [f"M{i:03}" for i in range(130)]
    metadata_df = table(
        spark,
        schemas.INDICATOR_METADATA,
        [{"short_code": code} for code in codes],
        indicator_id="I1",
    )
    field_map_df = create_df(
        spark, schemas.FIELD_MAP, [(None, "I1", code, code) for code in codes]
    )
    missing_codes = ["M000", "M063", "M064", "M129"]
    rows = [make_submission(code, 1) for code in codes] + [
        make_submission(code, 1, org_code="B")
        for code in codes
        if code not in missing_codes
    ]
    result_df = incomplete_returns(
        make_current_feed_df(spark, rows), field_map_df, metadata_df
    )
    assert to_multiset(result_df) == to_multiset(
        [("B", JANUARY, "I1", 130, 4, ",".join(missing_codes))]
    )


def test_succession_handles_long_chain_cycle_and_high_degree_node(spark):
    chain = [f"C{i:03}" for i in range(300)]
    random.Random(9).shuffle(chain)
    cycle = ["R1", "R2", "R3", "R4"]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("Tail", "R3"),
        ("Self", "Self"),
    ]
    edges += [(f"Spoke{i}", chain[150]) for i in range(200)]
    history_df = create_df(
        spark, schemas.CODE_HISTORY, [(*edge, JANUARY) for edge in edges * 2]
    )

    expected = [
        (code, chain[-1], 299 - position, False)
        for position, code in enumerate(chain[:-1])
    ]
    expected += [(f"Spoke{i}", chain[-1], 150, False) for i in range(200)]
    expected += [(code, None, None, True) for code in [*cycle, "Tail"]]
    assert to_multiset(succession.resolve_final_successors(history_df)) == to_multiset(
        expected
    )
    assert Counter(
        component
        for _, component in succession.find_connected_components(history_df).collect()
    ) == {"C000": 500, "R1": 5}


def test_distinct_counts_are_estimated_from_stored_monthly_sketches(spark, tmp_path):
    codes_by_date = {
        "20250131": ["", *map(str, range(9000))],
        "20250228": list(map(str, range(6000, 20_000))),
    }
    sketch_table = sketches.open_organisation_sketches(spark, str(tmp_path))
    for day, codes in codes_by_date.items():
        rows = [
            make_submission("P1", None, org_code=code, ach_date=day)
            for code in [*codes, *codes[:500], None]
        ]
        rows += [
            make_submission("P1", 1, org_code="", ach_date=day, ind_code="rare"),
            make_submission("P1", 1, ach_date="never"),
        ]
        sketches.write_organisation_sketches(
            make_current_feed_df(spark, rows), sketch_table
        )
    estimates = {
        tuple(row[:2]): row[2:]
        for row in sketches.estimate_reporting_organisations(sketch_table).collect()
    }
    exact_counts = {("I1", JANUARY): (9001, 9001), ("I1", FEBRUARY): (14_000, 20_001)}
    exact_counts |= {("rare", day): (1, 1) for day in (JANUARY, FEBRUARY)}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimate - exact) <= 0.03 * exact
        for key in exact_counts
        for estimate, exact in zip(estimates[key], exact_counts[key])
    )


def test_quantiles_are_input_values_within_rank_error(spark):
    rng = random.Random(10)
    values_by_field = {
        "wide": [int(rng.lognormvariate(8, 2)) - 50 for _ in range(30_000)],
        "tied": [rng.choice([0, 0, 0, 1]) for _ in range(3000)],
        "huge": [2**62 + offset for offset in range(1, 200, 2)],
        "lone": [-1],
    }
    feed_df = make_current_feed_df(
        spark,
        [
            make_submission(name, value)
            for name, values in values_by_field.items()
            for value in [*values, None]
        ],
    )
    result = sketches.estimate_value_quantiles(feed_df).collect()
    assert {row.field_name for row in result} == set(values_by_field)
    for row in result:
        values = sorted(values_by_field[row.field_name])
        assert (row.row_count, row.lowest_value, row.highest_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect.bisect_left(values, row[name])
            upper_rank = bisect.bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * len(values) + 1
                and upper_rank >= (quantile - 0.005) * len(values) - 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"hot": 10_000, None: 3000, "warm": 700, "mild": 250} | {
        str(i): 1 for i in range(16_000)
    }
    codes = list(Counter(counts).elements())
    random.Random(11).shuffle(codes)
    result = sketches.find_heavy_submitters(
        make_current_feed_df(
            spark, [make_submission("P1", 1, org_code=code) for code in codes]
        )
    ).collect()
    expected = {("organisation", "hot"), ("organisation", "warm"), ("sender", "u")}
    assert {(row.source_kind, row.source) for row in result} == expected
    for row in result:
        assert row.date_rows == len(codes)
        assert abs(
            row.estimated_rows - counts.get(row.source, len(codes))
        ) <= 0.005 * len(codes)


def test_audit_sample_is_exact_size_unbiased_and_deterministic(spark):
    codes = [f"{i:05}" for i in range(12_001)]
    regions = {code: "North" if i % 3 else None for i, code in enumerate(codes[1:])} | {
        codes[0]: "Isles"
    }
    rows = [
        {"practice_code": code, "region_code": region}
        for code, region in regions.items()
    ]
    members_df = table(
        spark, schemas.NETWORK_MEMBERS, rows, network_code="N", start_date=JANUARY
    )
    submitter_codes = [*codes, *codes[:3000], None]
    days = ("20250131", "20250228")
    feed_df = make_current_feed_df(
        spark,
        [
            make_submission("P1", 1, org_code=code, ach_date=day)
            for code in submitter_codes
            for day in days
        ],
    )

    sample = sketches.draw_audit_sample(feed_df, members_df).collect()
    codes_by_stratum = defaultdict(set)
    for row in sample:
        codes_by_stratum[
            row.ach_date, row.region_code, row.stratum_size, row.sample_size
        ].add(row.org_code)
    stratum_sizes = {"Isles": 1, "North": 8000, "UNALLOCATED": 4000}
    assert {
        key: len(sampled_codes) for key, sampled_codes in codes_by_stratum.items()
    } == {
        (day, region, size, math.ceil(size / 20)): math.ceil(size / 20)
        for day in (JANUARY, FEBRUARY)
        for region, size in stratum_sizes.items()
    }
    assert abs(statistics.fmean(row.org_code < "06000" for row in sample) - 0.5) < 0.05
    assert (
        len(
            codes_by_stratum[JANUARY, "North", 8000, 400]
            & codes_by_stratum[FEBRUARY, "North", 8000, 400]
        )
        < 40
    )
    assert to_multiset(
        sketches.draw_audit_sample(feed_df.orderBy(F.desc("org_code")), members_df)
    ) == to_multiset(sample)
    assert to_multiset(
        sketches.draw_audit_sample(feed_df, members_df, seed=1)
    ) != to_multiset(sample)
