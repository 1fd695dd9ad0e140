"""Conform both feed layouts to the common facts schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress import schemas, sizing
from tallypress.functions.dates import service_year
from tallypress.keys import FIELD_KEY
from tallypress.operators import feeds
from tallypress.operators.joins import (
    broadcast_if_small,
    find_skewed_buckets,
    equi_join,
    hash_key_bucket,
)
from tallypress.operators.register import filter_practices
from tallypress.vocabulary import OLD

# Raw feed columns shared by all duplicates of a conformed row, regardless of their field name.
_DEDUP_COLUMNS = ["org_code", "ach_date", "ind_code", "value"]


def join_on_field_keys(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a lookup derived from the field map. The join is null-safe, as the map may list a null field name."""
    return equi_join(
        df, broadcast_if_small(lookup_df), FIELD_KEY, how, nulls_match=True
    )


def map_fields(df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Add ``measure`` and ``service_year`` from every matching field map entry, regardless of year.

    A field mapped in two years produces two rows. Unmapped rows are kept, with both columns null.
    """
    mappings_df = field_map_df.select(
        *FIELD_KEY, F.col("short_name").alias("measure"), "service_year"
    ).distinct()
    return join_on_field_keys(df, mappings_df, "left")


def map_distinct_measures(df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Return each row once per distinct ``measure`` that its field maps to. Unmapped rows are dropped."""
    mappings_df = feeds.filter_not_null(field_map_df, "short_name").select(
        *FIELD_KEY, F.col("short_name").alias("measure")
    )
    return join_on_field_keys(df, mappings_df.distinct(), "inner")


def map_fields_by_year(df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Map each dated row to one ``measure``, using its own service year and falling back to the latest year.

    Ties within a year go to the smallest code. ``service_year`` is the year used, and ``own_year`` flags
    whether it matches the row's. Candidates are ranked on the field map, so the join never fans out.
    """
    candidates_df = (
        field_map_df.groupBy(*FIELD_KEY, "service_year")
        .agg(F.min("short_name").alias("measure"))
        .groupBy(*FIELD_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("service_year", "measure")), asc=False
            ).alias("choices")
        )
        .select(
            *FIELD_KEY,
            F.col("choices.service_year").alias("_years"),
            F.col("choices.measure").alias("_codes"),
        )
    )
    own_year_index = F.coalesce(
        F.array_position("_years", service_year(F.col("ach_date"))).cast("int"),
        F.lit(0),
    )
    selected_index = F.greatest("_own_place", F.lit(1))
    return (
        join_on_field_keys(df, candidates_df, "left")
        .withColumn("_own_place", own_year_index)
        .withColumns(
            {
                "measure": F.element_at("_codes", selected_index),
                "service_year": F.element_at("_years", selected_index),
                "own_year": F.col("_own_place") > 0,
            }
        )
        .drop("_years", "_codes", "_own_place")
    )


def map_current_rows(submissions_df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Map the usable rows of current versions to measure codes, keeping all organisations and duplicates."""
    return map_fields(
        feeds.filter_usable_rows(feeds.filter_current_rows(submissions_df)),
        field_map_df,
    ).select(schemas.CONFORMED.names)


def map_and_combine_current_rows(
    submissions_df: DataFrame, field_map_df: DataFrame
) -> DataFrame:
    """Apply :func:`map_current_rows` and deduplicate hot keys map-side, as a shuffle can't split identical rows."""
    if not (
        skewed_buckets := list(find_skewed_buckets(submissions_df, _DEDUP_COLUMNS))
    ):
        return map_current_rows(submissions_df, field_map_df)
    is_skewed = hash_key_bucket(_DEDUP_COLUMNS).isin(skewed_buckets)
    unskewed_df, skewed_df = (
        map_current_rows(submissions_df.filter(predicate), field_map_df)
        for predicate in (~is_skewed, is_skewed)
    )
    return unskewed_df.union(skewed_df.distinct())


def conform(
    feed_df: DataFrame, register_df: DataFrame, field_map_df: DataFrame
) -> DataFrame:
    """Filter a new-layout feed to the usable rows of practices' current versions, then map and deduplicate them.

    A legacy feed is already conformed and is returned unchanged. Any other feed
    raises :class:`~tallypress.operators.feeds.LayoutError`, listing the missing columns.
    """
    if feeds.detect_layout(feed_df) == OLD:
        return feed_df
    if feed_df.isStreaming or (row_count := feed_df.count()) <= sizing.ROWS_PER_TASK:
        return filter_practices(
            map_current_rows(feed_df, field_map_df), register_df
        ).distinct()
    # A scan can't split a row group, which may be any size, so repartition before distinct() buffers any rows.
    num_partitions = sizing.estimate_shuffle_partitions(
        feed_df.sparkSession, row_count * sizing.DISTINCT_TABLES
    )
    practice_rows_df = filter_practices(
        map_and_combine_current_rows(feed_df, field_map_df), register_df
    )
    return practice_rows_df.repartition(
        num_partitions, *practice_rows_df.columns
    ).distinct()


def legacy_feed_to_facts(feed_df: DataFrame) -> DataFrame:
    """Convert the usable rows of a legacy feed to facts, keeping all organisations and duplicates."""
    renames = {schemas.OLD_SERVICE_COLUMN: "quality_service", "field_name": "measure"}
    return (
        feeds.filter_usable_rows(feed_df)
        .withColumnsRenamed(renames)
        .select(schemas.FACTS.names)
    )


def to_facts(
    feed_df: DataFrame, register_df: DataFrame, field_map_df: DataFrame
) -> DataFrame:
    """Convert a feed in either layout to facts."""
    if feeds.detect_layout(feed_df) == OLD:
        return legacy_feed_to_facts(feed_df)
    return conform(feed_df, register_df, field_map_df).select(schemas.FACTS.names)
