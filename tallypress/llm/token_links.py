"""Count aligned token id pairs between two vocabularies across a corpus.

The counts table maps one vocabulary to the other, as needed for cross-tokenizer distillation. The scores
measure how typical each document's links are.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypress.llm.alignment import ID_BITS, AlignmentGroups, alignment_or_empty
from tallypress.llm.batches import (
    to_list_array,
    cache_per_process,
    iter_chunks,
    prepare_session,
    release_unused_memory,
)
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import materialise

# Broadcast at most this many of the most common pairs, at 17 bytes each. The rest use a shuffle join.
MAX_COMMON_PAIRS = 1 << 21

_ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1

_SCORES_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, copies: long>>"
)


def _pair_key() -> Column:
    return (F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")).alias(
        "pair"
    )


def _distinct_links(alignments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, pair key and occurrence count of each distinct link, sorted by text and pair."""
    text_indices, a_ids, b_ids, weights = AlignmentGroups.of(alignments).links()
    link_keys = (text_indices << ID_BITS | a_ids) << ID_BITS | b_ids
    weighted_indices = np.flatnonzero(weights > 1)
    unique_keys, link_counts = np.unique(link_keys, return_counts=True)
    np.add.at(
        link_counts,
        np.searchsorted(unique_keys, link_keys[weighted_indices]),
        weights[weighted_indices] - 1,
    )
    return unique_keys >> 2 * ID_BITS, unique_keys & _PAIR_MASK, link_counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    for batch in batches:
        chunk_pairs = [
            _distinct_links(chunk)[1] for chunk in iter_chunks(batch.column(0))
        ]
        pairs, doc_counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *chunk_pairs]), return_counts=True
        )
        a_ids = (pairs >> ID_BITS).astype(np.int32)
        b_ids = (pairs & _ID_MASK).astype(np.int32)
        yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "documents": doc_counts})


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return a materialised table of each linked ``a_id`` and ``b_id`` pair with its ``documents`` count.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties. Every row of ``aligned_df``
    counts as a document, including duplicates. Null and empty alignments add no links. Empty input gives empty output.
    """
    prepare_session(aligned_df.sparkSession)
    batch_counts_df = aligned_df.select(alignment_or_empty()).mapInArrow(
        _count_pairs, "a_id int, b_id int, documents long"
    )
    counts_df = materialise(
        batch_counts_df.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        ),
        "id-pairs",
    )
    # Small enough to broadcast: one row per vocabulary token.
    max_counts_df = F.broadcast(
        counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    is_best = (F.col("documents") == F.col("highest")).alias("is_best")
    return counts_df.join(max_counts_df, "a_id").select(*counts_df.columns, is_best)


def _common_pair_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    histogram = dict(counts_df.groupBy(F.length(F.bin("documents"))).count().collect())
    bit_lengths = sorted(histogram, reverse=True)
    cumulative_counts = zip(
        bit_lengths, accumulate(histogram[bits] for bits in bit_lengths), strict=True
    )
    return next(
        (1 << bits for bits, total in cumulative_counts if total > max_pairs), 1
    )


class _CommonPairScorer:
    """Scores links of common pairs from an in-memory lookup, and returns the rare pairs for a later join."""

    def __init__(self, table: pa.Table) -> None:
        sorted_table = table.sort_by("pair")
        # Append a sentinel greater than every pair key, so that searchsorted always returns a valid index.
        self._pairs = np.append(sorted_table["pair"].to_numpy(), _PAIR_MASK + 1)
        self._documents, self._is_best = (
            np.append(sorted_table[name].to_numpy(), False)
            for name in table.schema.names[1:]
        )

    def __call__(self, alignments: pa.Array) -> Sequence:
        text_indices, pairs, link_counts = _distinct_links(alignments)
        lookup_indices = np.searchsorted(self._pairs, pairs)
        text_offsets = np.searchsorted(text_indices, np.arange(len(alignments) + 1))
        is_rare = self._pairs[lookup_indices] != pairs

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[text_offsets])

        rare_links = pa.StructArray.from_arrays(
            [pairs[is_rare], link_counts[is_rare]], ["pair", "copies"]
        )
        sums = (
            sum_per_text(link_counts * ~is_rare * values[lookup_indices])
            for values in (self._is_best, self._documents)
        )
        return *sums, to_list_array(rare_links, sum_per_text(is_rare))


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Replace ``alignment`` with ``n_best`` (number of ``is_best`` links) and ``count_sum`` (sum of their pair counts).

    ``count_sum`` covers all of a document's links, not only the best ones. ``counts_df`` is the output of
    :func:`count_links` for this or another corpus; pairs missing from it count as 0. A null or empty alignment
    scores zeros, duplicate rows are preserved, existing columns with the output names are overwritten, and empty
    input gives empty output. ``max_common_pairs`` affects the query plan but not the result.
    """
    is_common = F.col("documents") >= _common_pair_threshold(
        counts_df, max_common_pairs
    )
    pair_counts_df = counts_df.select(_pair_key(), "documents", "is_best")
    get_scorer = cache_per_process(
        aligned_df.sparkSession,
        partial(_CommonPairScorer, pair_counts_df.filter(is_common).toArrow()),
    )
    passthrough = F.struct("*").withField("n_best", F.lit(0)).dropFields("alignment")
    input_df = aligned_df.select(
        passthrough.alias("row"), alignment_or_empty().alias("alignment")
    )
    output_schema = StructType(
        [input_df.schema["row"], *StructType.fromDDL(_SCORES_SCHEMA)]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = get_scorer()
        release_unused_memory()
        for batch in batches:
            offset = 0
            for chunk in iter_chunks(batch["alignment"]):
                yield pa.record_batch(
                    [batch["row"].slice(offset, len(chunk)), *scorer(chunk)],
                    output_schema.names,
                )
                offset += len(chunk)

    # Use mapInArrow: with a scalar UDF, Spark would buffer the alignments on the JVM heap until their scores return.
    scored_df = input_df.mapInArrow(score_batches, output_schema)
    indexed_df = materialise(
        scored_df.withColumn("row_no", F.monotonically_increasing_id()), "link-scores"
    )

    link_count = F.col("copies")
    rare_scores_df = (
        join_lookup(
            indexed_df.select("row_no", F.inline("rare")),
            pair_counts_df.filter(~is_common),
            ["pair"],
        )
        .groupBy("row_no")
        .agg(
            F.sum(link_count * F.col("is_best").cast("long")),
            F.sum(link_count * F.col("documents")),
        )
        .toDF("row_no", "rare_n_best", "rare_count_sum")
    )
    row = F.col("row")
    for name in ("n_best", "count_sum"):
        row = row.withField(name, F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)))
    return (
        indexed_df.join(rare_scores_df, "row_no", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
