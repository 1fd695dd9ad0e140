"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Anchors and candidates are each hash-partitioned by id into blocks of bounded size. Every pair of an anchor block
and a candidate block is searched exactly within one task, using :mod:`~tallypress.llm.shared_lists`, and only its
top-k results are emitted. Partitioning is independent of labels and vectors, so frequent values don't cause skew.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.llm.batches import prepare_session
from tallypress.llm.groups import get_shuffle_partitions
from tallypress.llm.shared_lists import SCORE_LIMIT, ScoreBands, Points, CandidateIndex
from tallypress.storage.scratch import materialise


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives and negatives to mine, and a negative's score range as percentages of its positive's score.

    Vector components are quantised (multiplied by ``scale`` and rounded down), so scores are exact integers.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: int = 256


@dataclass(frozen=True)
class BlockSizes:
    """Number of anchor and candidate vector components that a task holds in memory. Does not affect the result."""

    anchor_components: int = 1 << 19
    candidate_components: int = 1 << 21


def _points(table: pa.Table, labels: pa.Array, dim: int) -> Points:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return Points(
        table["id"].to_numpy(),
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        matrix,
    )


def _search_block(
    count: int, same_label: bool, anchors: pa.Table, candidates: pa.Table
) -> pa.Table:
    output_cols = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    if not (anchors.num_rows and candidates.num_rows):
        return pa.schema(dict.fromkeys(output_cols, pa.int64())).empty_table()
    labels = anchors["label"].unique()
    band_lists = anchors["bands"].combine_chunks()
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (anchors, candidates)
    )
    anchor_indices = pc.list_parent_indices(band_lists).to_numpy()
    bands = band_lists.flatten()
    matches = CandidateIndex(_points(candidates, labels, dim), count, same_label).best(
        _points(anchors, labels, dim),
        ScoreBands(
            anchor_indices,
            bands.field("low").to_numpy(),
            bands.field("high").to_numpy(),
        ),
    )
    positives = (
        bands.field(name).take(matches.bands)
        for name in ("positive_id", "positive_score")
    )
    return pa.table(
        [
            anchors["id"].take(anchor_indices[matches.bands]),
            *positives,
            matches.ids,
            matches.scores,
        ],
        output_cols,
    )


class _BlockGrid:
    """Partitions materialised points into a grid of anchor blocks by candidate blocks."""

    def __init__(self, points: DataFrame, block_sizes: BlockSizes) -> None:
        num_rows, num_anchors, dim = points.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        # Account for per-row memory overhead, even when vectors are short.
        dim = max(dim or 0, 16)
        self._points = points
        self._anchor_blocks = max(
            math.ceil(num_anchors * dim / block_sizes.anchor_components), 1
        )
        self._candidate_blocks = max(
            math.ceil(num_rows * dim / block_sizes.candidate_components), 1
        )
        # Use smaller blocks, down to 1,000 candidates each, if tasks would otherwise be idle.
        min_candidate_blocks = min(
            get_shuffle_partitions(points) // self._anchor_blocks, num_rows // 1000
        )
        self._candidate_blocks = max(self._candidate_blocks, min_candidate_blocks)

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return ``id``, ``score`` and ``rank`` of the top ``count`` candidates in each of the anchors' ``bands``."""

        def hash_to_block(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

        def replicate_to_blocks(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def group_by_block_pair(
            df: DataFrame, anchor_block: Column, candidate_block: Column
        ):
            with_blocks = df.withColumn("anchor_block", anchor_block).withColumn(
                "candidate_block", candidate_block
            )
            block_cols = ["anchor_block", "candidate_block"]
            # An explicit partition count stops AQE from coalescing partitions that are small but slow to search.
            return with_blocks.repartition(
                get_shuffle_partitions(df), *block_cols
            ).groupBy(*block_cols)

        candidates = self._points.select(
            *(F.col(name).alias(name) for name in ("id", "label", "vector"))
        )
        cogrouped = group_by_block_pair(
            anchors,
            hash_to_block(self._anchor_blocks),
            replicate_to_blocks(self._candidate_blocks),
        ).cogroup(
            group_by_block_pair(
                candidates,
                replicate_to_blocks(self._anchor_blocks),
                hash_to_block(self._candidate_blocks),
            )
        )
        search = partial(_search_block, count, same_label)
        matches = cogrouped.applyInArrow(
            lambda left, right: search(left, right),
            "anchor_id long, positive_id long, positive_score long, id long, score long",
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )


def _quantise_vectors(df: DataFrame, scale: int) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda component: (F.abs(component) < math.inf).eqNullSafe(True)
    )
    valid_df = df.filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    point = F.struct(
        "label",
        F.transform("vector", lambda component: F.floor(scale * component)).alias(
            "vector"
        ),
    )
    deduplicated_df = valid_df.groupBy("id").agg(
        F.min(point).alias("point"), F.bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated_df.select("id", "point.*", "is_anchor")


def _make_score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_sizes: BlockSizes = BlockSizes(),
    *,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find hard negatives for each anchor-positive pair by exact search.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row's score is its inner product with the anchor. Rows are ordered by descending score, with ties broken by
    the smaller id. An anchor's positives are the top rows with the same label, excluding the anchor itself. For each
    positive, the top rows with a different label within the configured score range are ranked from 1. A positive
    with no negatives, such as one with a score below 0, produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows with the same
    integer id are deduplicated, keeping the smallest label and vector. Shorter vectors are zero-padded. Other
    columns are ignored, and empty input yields empty output. The job fails if a score exceeds 62 bits.
    """
    prepare_session(df.sparkSession)
    input_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    points = materialise(_quantise_vectors(input_df, config.scale), "points")
    grid = _BlockGrid(points, block_sizes)
    anchors = points.filter("is_anchor").drop("is_anchor")

    full_range_band = _make_score_band(
        F.lit(0), F.lit(0), F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT)
    )
    positives = grid.best(
        anchors.withColumn("bands", F.array(full_range_band)),
        config.positives,
        same_label=True,
    )

    one_percent = F.col("score").cast("decimal(19,0)") / 100
    low = F.ceil(one_percent * config.lowest_percent)
    high = F.floor(one_percent * config.highest_percent)
    band = _make_score_band(
        F.col("id"),
        F.col("score"),
        F.greatest(low, F.lit(-SCORE_LIMIT)),
        F.least(high, F.lit(SCORE_LIMIT)),
    )
    bands = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(F.collect_list(band))
        .toDF("id", "bands")
    )
    return grid.best(
        anchors.join(bands, "id"), config.negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
