import itertools
import random
from collections import defaultdict

from tallypress.reports import disclosure_risk
from tests.builders import (
    JANUARY,
    to_multiset,
    make_facts_df,
    make_network_members_df,
    metadata,
)
from tests.test_masking import reference_mask_rows


def generate_random_facts(
    rng: random.Random, organisations: list[str], pcas: dict[str, list[str]]
) -> list[tuple]:
    return [
        (organisation, JANUARY, indicator, measure, rng.choice([0, 0, 0, 1, 2, 3]))
        for indicator, codes in pcas.items()
        for organisation in organisations
        for measure in ["Denominator", *codes]
        if rng.random() < 0.9
    ]


def test_secondary_suppression_matches_reference_implementation(spark):
    rng = random.Random(4)
    organisations = [f"O{i}" for i in range(60)]
    networks = {code: rng.choice("NNNNMLKJIH") for code in organisations[5:]}
    pcas = {"one": ["P1"], "two": ["P1", "P2"]} | {
        f"three {i}": ["P1", "P2", "P3"] for i in range(12)
    }
    rows = generate_random_facts(rng, organisations, pcas)
    rows += [(*row[:4], -row[4]) for row in rng.sample(rows, 20)] + rng.sample(rows, 20)

    values = defaultdict(int)
    cell_groups = defaultdict(set)
    for organisation, _, indicator, measure, value in rows:
        if measure != "Denominator":
            cell = (organisation, measure, indicator)
            values[cell] += value
            cell_groups[indicator, organisation].add(cell)
            if organisation in networks:
                cell_groups[indicator, networks[organisation], measure].add(cell)
    masked = {
        (r[0], r[3], r[2]): 0
        for r in reference_mask_rows(rows, False)
        if r[4] == "*" and r[3] != "Denominator"
    }
    for round_no in itertools.count(1):
        candidate_sets = [
            group - masked.keys()
            for group in cell_groups.values()
            if len(group & masked.keys()) == 1
        ]
        secondary_cells = {
            min(candidates, key=lambda cell: (values[cell], cell))
            for candidates in candidate_sets
            if candidates
        }
        if not secondary_cells:
            break
        masked |= dict.fromkeys(secondary_cells, round_no)

    result_df = disclosure_risk.apply_secondary_suppression(
        make_facts_df(spark, rows),
        metadata(spark),
        make_network_members_df(spark, networks),
    )
    assert max(masked.values()) >= 3
    assert to_multiset(
        result_df, "org_code", "measure", "ind_code", "round_no"
    ) == to_multiset([(*c, n) for c, n in masked.items()])


def compute_bounds(spark, rows, networks) -> dict[tuple, tuple]:
    bounds_df = disclosure_risk.compute_masked_value_bounds(
        make_facts_df(spark, rows),
        metadata(spark),
        make_network_members_df(spark, networks),
    )
    return {
        (r.ind_code, r.org_code, r.measure): (
            r.lower_bound,
            r.true_value,
            r.upper_bound,
        )
        for r in bounds_df.collect()
    }


def test_bounds_under_single_pca_rule(spark):
    values_by_org = {
        "alone": (1, 7),
        "A": (0, 1),
        "B": (1, 4),
        "C": (1, 1),
        "D": (1, 1),
        "open": (30, 2),
    }
    rows = [
        (o, JANUARY, "I", m, v)
        for o, pair in values_by_org.items()
        for m, v in zip(("Denominator", "P1"), pair)
    ]
    bounds = compute_bounds(
        spark, rows, {"alone": "L", "open": "L", "A": "M", "B": "M", "C": "N", "D": "N"}
    )
    assert {key[1:]: (lower, upper) for key, (lower, _, upper) in bounds.items()} == {
        ("alone", "Denominator"): (1, 1),
        ("alone", "P1"): (7, 7),
        **{(code, "Denominator"): (0, 1) for code in "AB"},
        **{(code, "P1"): (1, 4) for code in "AB"},
        **{
            (code, measure): (1, 1)
            for code in "CD"
            for measure in ("Denominator", "P1")
        },
    }


def test_bounds_contain_all_feasible_values_and_are_exact_for_most_determined_cells(
    spark,
):
    rng, codes = random.Random(5), ["P1", "P2", "P3"]
    rows, feasible_values = [], defaultdict(set)
    for indicator in map(str, range(40)):
        totals = {
            f"O{n}": rng.choice([1, 2, 3, 5, -2]) for n in range(rng.randint(1, 4))
        }

        def sum_by_pca(assignment, totals=totals):
            return [
                sum(
                    total
                    for total, assigned_code in zip(totals.values(), assignment)
                    if assigned_code == code
                )
                for code in codes
            ]

        true_assignment = rng.choices(codes, k=len(totals))
        for (organisation, total), assigned_code in zip(
            totals.items(), true_assignment
        ):
            for code in ["Denominator", *codes]:
                rows.append(
                    (
                        organisation,
                        JANUARY,
                        indicator,
                        code,
                        total * (code == assigned_code),
                    )
                )
        for assignment in itertools.product(codes, repeat=len(totals)):
            if sum_by_pca(assignment) == sum_by_pca(true_assignment):
                for ((organisation, total), assigned_code), code in itertools.product(
                    zip(totals.items(), assignment), codes
                ):
                    feasible_values[indicator, organisation, code].add(
                        total * (code == assigned_code)
                    )

    bounds = compute_bounds(spark, rows, {f"O{n}": "N" for n in range(4)})
    assert bounds.keys() == feasible_values.keys()
    assert all(
        bounds[cell][0] <= min(values) and max(values) <= bounds[cell][2]
        for cell, values in feasible_values.items()
    )
    determined_cells = [
        cell for cell, values in feasible_values.items() if len(values) == 1
    ]
    assert sum(
        bounds[cell][0] == bounds[cell][2] for cell in determined_cells
    ) >= 0.85 * len(determined_cells)


def test_bounds_contain_true_value_with_duplicate_keys_and_reversals(spark):
    rng = random.Random(6)
    organisations = [f"O{i}" for i in range(40)]
    rows = generate_random_facts(
        rng, organisations, {"one": ["P1"], "two": ["P1", "P2"]}
    )
    rows += [(*row[:4], rng.choice([-3, -1, 50])) for row in rng.sample(rows, 40)]
    bounds = compute_bounds(
        spark, rows, {code: rng.choice("NML") for code in organisations[8:]}
    )
    assert bounds and all(
        lower <= value and (upper is None or value <= upper)
        for lower, value, upper in bounds.values()
    )


def test_unmasked_numerator_discloses_masked_denominator(spark):
    # Each network has one Denominator of 1 and one of 0. Only M's Numerators reveal which is which; N's are invalid.
    values_by_org = {
        "A": (1, 1),
        "B": (0, 0),
        "C": (0, 1),
        "D": (0, 0),
        "E": (1, 1),
        "F": (1, 0),
    }
    rows = [
        (code, JANUARY, "I", measure, value)
        for code, pair in values_by_org.items()
        for measure, value in zip(("Numerator", "Denominator", "P1"), (*pair, 5))
    ]
    networks_df = make_network_members_df(spark, dict(zip("ABCDEF", "MMLLNN")))
    result_df = disclosure_risk.filter_tightly_bounded(
        disclosure_risk.compute_masked_value_bounds(
            make_facts_df(spark, rows), metadata(spark), networks_df
        )
    )
    assert to_multiset(result_df, "measure", "lower_bound", "upper_bound") == {
        ("Denominator", 0, 1): 6
    }
    assert to_multiset(
        result_df, "org_code", "likely_lower_bound", "likely_upper_bound", "exposure"
    ) == to_multiset(
        [
            ("A", 1, 1, "exact"),
            ("B", 0, 0, "exact"),
            *((code, 0, 1, "narrow") for code in "CDEF"),
        ]
    )
