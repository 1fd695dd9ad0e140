"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document's id is hashed to a sampling hash (``draw``). A source is repeated for as many full epochs as its
target allows, and documents whose hash is below a threshold get one extra copy. The threshold comes from a
histogram of sizes by source and hash prefix; only the bucket that contains the target is refined, using the
next bits of the hash. Documents are never sorted, and their texts are never shuffled.

The hashes don't depend on the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.evaluation import unique_column_name
from tallypress.llm.columns import with_struct_fields
from tallypress.operators.joins import join_lookup, equi_join
from tallypress.storage.scratch import materialise

HASH_BITS = 60
BITS_PER_LEVEL = 12


def _sampling_hash(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - HASH_BITS)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``thresholds`` has one row per ``source`` and ``share``, with ``source_size``, ``target``, ``epochs`` and ``threshold``.
    """

    thresholds: DataFrame
    shares: tuple[float, ...]
    id_col: str
    source_col: str
    seed: int

    def assign(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Add ``source_size``, the source's ``target``, and the number of ``copies`` of each row in the mix.

        Existing columns with these three names are replaced, and all others pass through.
        """
        if share not in self.shares:
            raise ValueError(
                f"The mix was planned for the shares {self.shares}, not for {share}"
            )
        plan_col = unique_column_name(docs, "plan")
        plans = self.thresholds.filter(F.col("share") == share)
        plans = plans.select(
            F.col("source").alias(self.source_col), F.struct("*").alias(plan_col)
        )
        plan = F.col(plan_col)
        copies = plan["epochs"] + (
            _sampling_hash(self.id_col, self.seed) < plan["threshold"]
        ).cast("long")
        assignment = F.struct(
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            F.coalesce(copies, F.lit(0)).alias("copies"),
        )
        return with_struct_fields(
            join_lookup(docs, plans, [self.source_col], "left", nulls_match=True),
            assignment,
        ).drop(plan_col)

    def take(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mix: each row of ``docs``, unchanged, repeated by the ``copies`` from :meth:`assign`."""
        row_col = unique_column_name(docs, "row")
        assigned = self.assign(
            docs.select(self.id_col, self.source_col, F.struct("*").alias(row_col)),
            share,
        )
        return assigned.select(
            row_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select(f"{row_col}.*")


def _water_fill_level(sources: DataFrame, share: float, max_epochs: int) -> float:
    """Find the size per unit of weight at which the capped targets sum to the budget."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        # An increase within rounding error means that no further source has reached its cap.
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _compute_targets(
    sources: DataFrame, shares: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target per source and share, split into full ``epochs`` and a remainder (``wanted``)."""
    levels = (
        F.struct(F.lit(share), F.lit(_water_fill_level(sources, share, max_epochs)))
        for share in shares
    )
    target = F.least(
        F.col("weight") * F.col("level"),
        (F.col("source_size") * max_epochs).cast("double"),
    )
    targets = sources.select(
        "*", F.inline(F.array(*levels)).alias("share", "level")
    ).withColumn("target", target)
    return targets.selectExpr(
        "source",
        "share",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )


def _build_histogram(doc_sizes: DataFrame, bits: int) -> DataFrame:
    """Sum sizes by source and the leading ``bits`` of the sampling hash. ``prefix`` is the parent bucket."""
    buckets = doc_sizes.groupBy(
        "source", F.shiftright("draw", HASH_BITS - bits).alias("bucket")
    )
    totals = buckets.agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    return totals.withColumn("prefix", F.shiftright("bucket", BITS_PER_LEVEL))


def _find_boundary_buckets(histogram: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search to the bucket where the cumulative size reaches ``wanted``.

    The threshold is resolved once that bucket holds a single hash value.
    """
    buckets = equi_join(
        histogram, searches.drop("threshold"), ["source", "prefix"], nulls_match=True
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    ) - F.col("size")
    boundary = buckets.withColumn("wanted", F.col("wanted") - preceding_size).filter(
        "wanted >= 0 AND wanted < size"
    )
    round_up = (2 * F.col("wanted") >= F.col("size")).cast("long")
    threshold = F.when(F.col("lowest") == F.col("highest"), F.col("lowest") + round_up)
    return boundary.withColumns(
        {"prefix": F.col("bucket"), "threshold": threshold}
    ).select(searches.columns)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Compute each source's sampling threshold for one or more budgets, given as ``shares`` of the total size.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight, but each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed among the other sources.
    Documents are never split, so a source misses its target by at most half the size of its boundary document.

    A null source is treated like any other. A source with no positive weight or zero total size contributes
    nothing, and multiple weights for a source are summed. A null size counts as 0. Rows with the same id (null
    included) get the same hash and the same number of copies. Empty input gives an empty plan.
    """
    shares = tuple(sorted({float(share) for share in shares}))
    clamped_size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    doc_sizes = docs.select(
        F.col(source_col).alias("source"),
        clamped_size,
        _sampling_hash(id_col, seed).alias("draw"),
    )
    doc_sizes = materialise(doc_sizes, "sizes")
    histogram = materialise(_build_histogram(doc_sizes, BITS_PER_LEVEL), "histogram")

    source_sizes = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialise(
        equi_join(
            source_sizes, source_weights, ["source"], "left", nulls_match=True
        ).fillna(0, "weight"),
        "sources",
    )

    initial_state = {
        "prefix": F.lit(0).cast("long"),
        "threshold": F.when(F.col("wanted") == 0, 0).cast("long"),
    }
    levels = [_compute_targets(sources, shares, max_epochs).withColumns(initial_state)]
    for prefix_bits in range(0, HASH_BITS, BITS_PER_LEVEL):
        searches = levels[-1].filter("threshold IS NULL")
        if searches.isEmpty():
            break
        if prefix_bits:
            prefixed_docs = doc_sizes.withColumn(
                "prefix", F.shiftright("draw", HASH_BITS - prefix_bits)
            )
            join_keys = ["source", "prefix"]
            boundary_docs = join_lookup(
                prefixed_docs,
                searches.select(join_keys),
                join_keys,
                "left_semi",
                nulls_match=True,
            )
            histogram = _build_histogram(boundary_docs, prefix_bits + BITS_PER_LEVEL)
        levels.append(
            materialise(_find_boundary_buckets(histogram, searches), "thresholds")
        )

    thresholds = (
        reduce(DataFrame.unionByName, levels)
        .filter("threshold IS NOT NULL")
        .drop("prefix", "wanted")
    )
    return MixPlan(thresholds, shares, id_col, source_col, seed)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources in code point order, nulls last.

    Sources are numbered within range partitions and only the partition counts go through a global window,
    so this scales to any number of sources.
    """
    sort_order = F.col("source").asc_nulls_last()
    sources = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    partitioned = materialise(
        sources.withColumn("range", F.spark_partition_id()), "source-order"
    )
    counts = partitioned.groupBy("range").count()
    offsets = counts.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("offset"),
    )
    source_index = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (source_index % len(cycle)).cast("int")
    ]
    return partitioned.join(offsets, "range").select("source", weight.alias("weight"))
