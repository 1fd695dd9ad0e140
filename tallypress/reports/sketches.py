"""Approximate feed profiling with fixed-size sketches, and sampling of returns for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallypress.keys import FIELD_KEY, RETURN_KEY
from tallypress.operators import feeds
from tallypress.operators.geography import get_active_memberships
from tallypress.operators.ordering import compute_rank_counts
from tallypress.schemas import DATE, TEXT, schema
from tallypress.storage.scratch import materialise
from tallypress.storage.tables import DatePartitionedTable
from tallypress.vocabulary import UNALLOCATED

# 2^14 registers: a standard error of 0.8 percent in about 8 kB.
HLL_LG_CONFIG_K = 14
ORGANISATION_SKETCH_SCHEMA = schema(
    ind_code=TEXT, ach_date=DATE, organisations=BinaryType()
)

# KLL sketch size; gives a rank error of about 0.15 percent.
QUANTILE_SKETCH_SIZE = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Tracking this many sources keeps each count's error within 0.1 percent of the date's row count.
MAX_TRACKED_SOURCES = 3000
SOURCE_COLUMNS_BY_KIND = {"organisation": "org_code", "sender": "submit_user_id"}


def open_organisation_sketches(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table of HyperLogLog sketches of reporting organisations per indicator and date."""
    return DatePartitionedTable(spark, path, ORGANISATION_SKETCH_SCHEMA)


def write_organisation_sketches(
    submissions: DataFrame, sketch_table: DatePartitionedTable
) -> None:
    """Write sketches for the dates in a feed. Loading a new month requires only that month's rows."""
    current_rows = feeds.filter_not_null(
        feeds.filter_current_rows(submissions), "org_code", "ind_code"
    )
    # Hash first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("org_code"), HLL_LG_CONFIG_K).alias(
        "organisations"
    )
    sketch_table.replace(
        feeds.filter_valid_dates(
            current_rows.groupBy("ind_code", "ach_date").agg(sketch)
        )
    )


def estimate_reporting_organisations(sketch_table: DatePartitionedTable) -> DataFrame:
    """Estimate per-date and cumulative distinct organisation counts for each indicator from the stored sketches."""
    cumulative_window = Window.partitionBy("ind_code").orderBy("ach_date")
    return sketch_table.read().select(
        "ind_code",
        "ach_date",
        F.hll_sketch_estimate("organisations").alias("orgs_on_date"),
        F.hll_sketch_estimate(
            F.hll_union_agg("organisations").over(cumulative_window)
        ).alias("orgs_to_date"),
    )


def estimate_value_quantiles(submissions: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of each field's current values, without interpolation."""
    current_rows = feeds.filter_not_null(
        feeds.filter_current_rows(submissions), *FIELD_KEY, "value"
    )
    field_stats = current_rows.groupBy("ach_date", *FIELD_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("value").alias("lowest_value"),
        F.max("value").alias("highest_value"),
        F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return feeds.filter_valid_dates(field_stats.withColumns(estimates).drop("sketch"))


def find_heavy_submitters(
    submissions: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find the organisations and senders that account for at least ``min_share`` of a date's rows.

    Builds a frequent-items sketch per date and source kind in one pass, avoiding a shuffle by source.
    """
    # At most 1 / min_share sources can reach the threshold; the extra slot is for the null source.
    top_k = int(1 / min_share) + 1
    top_k_aggs = [
        F.call_function(
            "approx_top_k",
            F.col(column),
            F.lit(top_k),
            F.lit(max(MAX_TRACKED_SOURCES, top_k)),
        ).alias(kind)
        for kind, column in SOURCE_COLUMNS_BY_KIND.items()
    ]
    per_date = (
        feeds.filter_valid_dates(submissions)
        .groupBy("ach_date")
        .agg(F.count("*").alias("date_rows"), *top_k_aggs)
    )
    return (
        per_date.unpivot(
            ["ach_date", "date_rows"],
            list(SOURCE_COLUMNS_BY_KIND),
            "source_kind",
            "leaders",
        )
        .select(
            "ach_date",
            "source_kind",
            F.inline("leaders").alias("source", "estimated_rows"),
            "date_rows",
        )
        .filter(
            F.col("source").isNotNull()
            & (F.col("estimated_rows") >= min_share * F.col("date_rows"))
        )
    )


def draw_audit_sample(
    submissions: DataFrame, members: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of one in ``one_in`` returns, stratified by date and region, at least one per stratum.

    Returns are ranked by a hash of the seed, organisation code and date, and the lowest are selected. The
    sample is therefore deterministic regardless of row order or partitioning, and independent between months.
    """
    distinct_returns = (
        feeds.filter_not_null(feeds.filter_current_rows(submissions), "org_code")
        .select(RETURN_KEY)
        .distinct()
    )
    returns = materialise(feeds.filter_valid_dates(distinct_returns), "returns")
    regions = (
        get_active_memberships(returns, members)
        .groupBy(RETURN_KEY)
        .agg(F.min("region_code").alias("region_code"))
    )
    sample_hash = F.xxhash64(F.lit(seed), *RETURN_KEY)
    # org_code is the tiebreaker for rare hash collisions.
    hashed_returns = materialise(
        returns.join(regions, RETURN_KEY, "left")
        .fillna(UNALLOCATED, ["region_code"])
        .select(
            "ach_date",
            "region_code",
            F.struct(sample_hash.alias("draw"), "org_code").alias("lot"),
        ),
        "lots",
    )
    ranked = compute_rank_counts(
        hashed_returns,
        ["ach_date", "region_code"],
        "lot",
        position=F.col("lot.draw") / 2.0**64 + 0.5,
    )
    sample_size = F.ceil(F.col("group_size") / one_in)
    return ranked.filter(F.col("below") < sample_size).select(
        "ach_date",
        "lot.org_code",
        "region_code",
        F.col("group_size").alias("stratum_size"),
        sample_size.alias("sample_size"),
    )
