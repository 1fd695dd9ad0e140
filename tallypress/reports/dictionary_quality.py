"""Consistency checks of the manually maintained lookup tables against each other and the facts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.text import tidy_lower
from tallypress.keys import CELL_KEY, FIELD_KEY
from tallypress.operators import feeds
from tallypress.operators.dictionaries import (
    build_indicator_dictionary,
    get_listed_measures,
    build_measure_dictionary,
    with_ruleset,
)
from tallypress.operators.joins import broadcast_if_small
from tallypress.vocabulary import NO_ISSUES


def dictionary_conflicts(field_map_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Find duplicate keys that would fan out published rows, and measures in only the field map or the metadata."""

    def find_duplicate_keys(
        problem: str, entries_df: DataFrame, **key_cols: str
    ) -> DataFrame:
        keys_df = (
            feeds.filter_not_null(entries_df, *key_cols.values())
            .select(list(key_cols.values()))
            .toDF(*key_cols)
        )
        key_counts_df = keys_df.groupBy(*key_cols).agg(
            F.count("*").alias("entry_count")
        )
        return key_counts_df.filter(F.col("entry_count") > 1).withColumn(
            "problem", F.lit(problem)
        )

    def find_unmatched(
        problem: str, left_df: DataFrame, right_df: DataFrame
    ) -> DataFrame:
        unmatched_df = feeds.filter_not_null(left_df, "ind_code", "item").subtract(
            right_df
        )
        return unmatched_df.withColumns(
            {"problem": F.lit(problem), "entry_count": F.lit(0)}
        )

    mapped_df = field_map_df.select("ind_code", F.col("short_name").alias("item"))
    listed_df = get_listed_measures(metadata_df).select(
        "ind_code", F.col("measure").alias("item")
    )
    conflict_dfs = [
        find_duplicate_keys(
            "measure_twice", build_measure_dictionary(metadata_df), item="measure_id"
        ),
        find_duplicate_keys(
            "indicator_twice",
            build_indicator_dictionary(metadata_df),
            ind_code="indicator_id",
        ),
        find_duplicate_keys(
            "field_twice",
            field_map_df.distinct(),
            ind_code="ind_code",
            item="field_name",
        ),
        find_unmatched("not_in_metadata", mapped_df, listed_df),
        find_unmatched("not_in_map", listed_df, mapped_df),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), conflict_dfs
    )
    return combined_df.select("problem", "ind_code", "item", "entry_count")


def suggest_field_mappings(
    submissions_df: DataFrame, field_map_df: DataFrame
) -> DataFrame:
    """Suggest a measure for each unmapped field name, using the closest mapped name for the same indicator.

    Edit distances are computed once per distinct field name, against only its indicator's few field map entries.
    """
    mapped_fields_df = broadcast_if_small(field_map_df.select(FIELD_KEY))
    unmapped_df = (
        feeds.filter_not_null(submissions_df, *FIELD_KEY)
        .join(mapped_fields_df, FIELD_KEY, "left_anti")
        .groupBy(FIELD_KEY)
        .count()
    )
    candidates_df = (
        feeds.filter_not_null(field_map_df, "field_name", "short_name")
        .groupBy("ind_code")
        .agg(
            F.collect_set(
                F.struct(tidy_lower(F.col("field_name")).alias("wording"), "short_name")
            ).alias("known")
        )
    )

    def score_candidate(candidate):
        distance = F.levenshtein(tidy_lower(F.col("field_name")), candidate["wording"])
        return F.struct(
            distance.alias("edit_distance"),
            candidate["short_name"].alias("suggested_measure"),
        )

    return (
        unmapped_df.join(broadcast_if_small(candidates_df), "ind_code", "left")
        .withColumn("best", F.array_min(F.transform("known", score_candidate)))
        .select(
            *FIELD_KEY,
            F.col("count").alias("row_count"),
            "best.suggested_measure",
            "best.edit_distance"
        )
    )


def ruleset_coverage(facts_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Count facts per date and ruleset. Facts with a null ruleset are not written to any ruleset file.

    ``paired_rows`` is the row count the files would have: each fact counts once per dictionary entry for its indicator.
    """
    cell_counts_df = feeds.fill_missing_codes(facts_df).groupBy(CELL_KEY).count()
    return (
        with_ruleset(cell_counts_df, metadata_df)
        .groupBy(*CELL_KEY, "ruleset")
        .agg(F.max("count").alias("facts"), F.sum("count").alias("pairs"))
        .groupBy("ach_date", "ruleset")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum("pairs").alias("paired_rows"),
            F.count_distinct("ind_code").alias("indicator_count"),
            F.count_distinct("org_code").alias("org_count"),
        )
    )


def summarise_recurring_findings(history_df: DataFrame) -> DataFrame:
    """Summarise each check and code by run count, longest streak and whether the finding is still open.

    ``run_date`` may be a date or a string in either logged format. The windows operate on distinct run dates.
    """
    dated_df = feeds.filter_not_null(feeds.with_run_date(history_df), "run_date")
    recency_window = Window.partitionBy("check_name").orderBy(F.col("run_date").desc())
    runs_df = (
        dated_df.select("check_name", "run_date")
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
    )
    finding_key = ["check_name", "code"]
    findings_df = (
        dated_df.filter(F.col("code") != NO_ISSUES)
        .select(*finding_key, "run_date")
        .distinct()
    )
    streak_id = F.col("age") - F.row_number().over(
        Window.partitionBy(finding_key).orderBy("age")
    )
    return (
        findings_df.join(runs_df, ["check_name", "run_date"])
        .withColumn("streak", streak_id)
        .withColumn(
            "length", F.count("*").over(Window.partitionBy(*finding_key, "streak"))
        )
        .groupBy(finding_key)
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count("*").alias("run_count"),
            F.max("length").alias("longest_streak"),
            (F.min("age") == 1).alias("still_open"),
        )
    )
