import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallypress.operators import masking
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MEASURE_TYPES,
    to_multiset,
    make_facts_df,
    create_df,
    metadata,
)

# Each case is a separate indicator: (one organisation's values by measure, measures expected to be masked).
CASES = {
    "one PCA beside a tiny denominator": (
        {"Denominator": 1, "Numerator": 1, "P1": 1},
        {"Denominator", "P1"},
    ),
    "one PCA beside a negative denominator": (
        {"Denominator": -1, "P1": 4},
        {"Denominator", "P1"},
    ),
    "one PCA that is zero": ({"Denominator": 0, "P1": 0}, set()),
    "one PCA at the threshold": ({"Denominator": 2, "P1": 5}, set()),
    "one PCA without a denominator": ({"P1": 5}, set()),
    "one of two PCAs explains all": (
        {"Denominator": 0, "P1": 3, "P2": 0},
        {"P1", "P2"},
    ),
    "a negative PCA counts as nonzero": (
        {"Denominator": 0, "P1": -3, "P2": 0},
        {"P1", "P2"},
    ),
    "two nonzero PCAs": ({"Denominator": 0, "P1": 3, "P2": 1}, set()),
    "two PCAs that are zero": ({"Denominator": 0, "P1": 0, "P2": 0}, set()),
    "two PCAs beside a denominator of one": (
        {"Denominator": 1, "P1": 3, "P2": 0},
        set(),
    ),
    "no PCA": ({"Denominator": 0, "Numerator": 0}, set()),
    "an unknown measure": ({"Denominator": 0, "Mystery": 1}, set()),
}


def test_each_masking_rule_branch(spark):
    rows = [
        ("A", JANUARY, case, *measure_value)
        for case, (values, _) in CASES.items()
        for measure_value in values.items()
    ]
    expected = [
        (*row[:4], "*" if row[3] in CASES[row[2]][1] else str(row[4])) for row in rows
    ]
    assert to_multiset(
        masking.mask_small_counts(make_facts_df(spark, rows), metadata(spark))
    ) == to_multiset(expected)


def reference_mask_rows(rows: list[tuple], pooled: bool) -> list[tuple]:
    pcas = defaultdict(set)
    groups = defaultdict(lambda: defaultdict(list))
    for organisation, day, indicator, measure, value in rows:
        run_key = (indicator, None if pooled else day)
        groups[organisation, run_key][measure].append(value)
        if MEASURE_TYPES.get(measure) == "PCA":
            pcas[run_key].add(measure)
    output_rows = []
    for organisation, day, indicator, measure, value in rows:
        run_key = (indicator, None if pooled else day)
        values, masked_measures = groups[organisation, run_key], set()
        if len(pcas[run_key]) == 1 and any(d < 2 for d in values["Denominator"]):
            masked_measures = (
                pcas[run_key] | {"Denominator"}
                if any(v > 0 for p in pcas[run_key] for v in values[p])
                else set()
            )
        elif len(pcas[run_key]) > 1 and 0 in values["Denominator"]:
            masked_measures = (
                pcas[run_key]
                if sum(sum(values[p]) != 0 for p in pcas[run_key]) == 1
                else set()
            )
        if measure != "X":
            output_rows.append(
                (
                    organisation,
                    day,
                    indicator,
                    measure,
                    "*" if measure in masked_measures else str(value),
                )
            )
    return output_rows


@pytest.mark.parametrize(
    "columns",
    [masking.PER_DATE_COLUMNS, masking.POOLED_COLUMNS],
    ids=["by date", "pooled"],
)
def test_masking_matches_reference_implementation_on_random_data(spark, columns):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["A", "B", None]),
            rng.choice([JANUARY, FEBRUARY]),
            indicator,
            measure,
            value,
        )
        for indicator in [None, *map(str, range(300))]
        for measures in [
            [
                "Denominator",
                "Denominator",
                *rng.sample(["P1", "P2", "P3", "X", "Other", None], 3),
            ]
        ]
        for measure, value in zip(
            rng.choices(measures, k=16), rng.choices([0, 0, 0, 1, 2, 3, -3], k=16)
        )
    ]
    expected = reference_mask_rows(rows, pooled=not columns.run)
    assert sum(row[4] == "*" for row in expected) > 300
    assert to_multiset(
        masking.mask_small_counts(make_facts_df(spark, rows), metadata(spark), columns)
    ) == to_multiset(expected)

    masked_cells_df = masking.compute_masked_cells(
        make_facts_df(spark, rows), metadata(spark), columns
    ).filter("masked")
    assert set(to_multiset(masked_cells_df, "org_code", "ind_code", "measure")) == {
        (r[0], r[2], r[3]) for r in expected if r[4] == "*"
    }


def test_masking_and_report_support_custom_column_names(spark):
    rows = [(7, "I", "Denominator", 1, "kept"), (7, "I", "P1", 2, "kept")]
    rows += [(8, "I", "P1", 2, "kept"), (8, "I", "X", 2, "")]
    df = create_df(
        spark, "site int, topic string, item string, people int, note string", rows
    )
    columns = masking.FactColumns("site", "topic", "item", "people", run=())
    masked_df = masking.mask_small_counts(df, metadata(spark), columns)
    assert masked_df.columns == df.columns
    assert to_multiset(masked_df, "site", "people", "note") == to_multiset(
        [(7, "*", "kept"), (7, "*", "kept"), (8, "2", "kept")]
    )
    assert [str(metric) for metric in masking.report_masking(masked_df, "people")] == [
        "2",
        "3",
        "66.67",
    ]


@pytest.mark.parametrize(
    "number_type", ["decimal(38,18)", "decimal(12,2)", "double", "float"]
)
def test_fractional_values_are_compared_unrounded_and_summed_exactly(
    spark, number_type
):
    cases = [
        ("A", "one", "Denominator", "1.99", "*"),
        ("A", "one", "P1", "0.01", "*"),
        ("B", "one", "Denominator", "2", "2.0"),
        ("B", "one", "P1", "10000000", "10000000.0"),
        # In floating point these three wouldn't sum to zero, so P2 wouldn't be the only nonzero PCA.
        *(("A", "several", "P1", value, "*") for value in ("0.1", "0.2", "-0.3")),
        ("A", "several", "P2", "0.25", "*"),
        ("A", "several", "Denominator", "0", "0.0"),
        ("B", "several", "Denominator", "0.25", "0.25"),
        ("B", "several", "P2", "1.50", "1.5"),
    ]
    df = create_df(
        spark,
        "org_code string, ind_code string, measure string, value string, expected string",
        cases,
    )
    typed_df = df.withColumn("value", df.value.cast(number_type))
    masked_df = masking.mask_small_counts(
        typed_df, metadata(spark), masking.POOLED_COLUMNS
    )
    assert to_multiset(masked_df, "value", "expected") == to_multiset(
        [(case[4], case[4]) for case in cases]
    )


def test_masking_report_collects_metrics_during_write(spark, tmp_path):
    df = create_df(spark, "value string", [("*",), ("2",), ("3",)])
    for name, input_df, expected in (
        ("some", df, ["1", "3", "33.33"]),
        ("none", df.limit(0), ["0", "0", "None"]),
    ):
        report = masking.MaskingReport(input_df)
        report.rows.write.parquet(str(tmp_path / name))
        assert [str(metric) for metric in report.result()] == expected


def test_masking_rejects_null_nan_and_non_numeric_values(spark):
    df = make_facts_df(spark, [("A", JANUARY, "I", "Denominator", None)])
    with pytest.raises(Exception, match="value is null"):
        masking.mask_small_counts(df, metadata(spark)).collect()
    with pytest.raises(Exception, match="value is out of range"):
        masking.mask_small_counts(
            df.withColumn("value", F.lit(float("nan"))), metadata(spark)
        ).collect()
    with pytest.raises(TypeError, match="must hold numbers"):
        masking.mask_small_counts(
            df.withColumn("value", df.value.cast("string")), metadata(spark)
        )
