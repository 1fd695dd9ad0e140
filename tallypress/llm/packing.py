"""Pack chunks into training sequences under three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). One sequence is open at a
time. Among the chunks that fit, it takes the one whose demand vector has the largest dot product with the
remaining capacity. A sequence that is low on loss budget therefore fills up with long prompts, and one that is
low on segments with long chunks.

Chunks are hash-partitioned into shards of bounded size. Each shard is an unbiased sample, packed independently.
"""

import math
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypress.llm.batches import prepare_session
from tallypress.llm.examples import SequenceLimits
from tallypress.llm.groups import get_shuffle_partitions
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import materialise

CHUNKS_PER_SHARD = 8192

# Number of low bits in a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_INDEX_BITS = 32


def bin_pack(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence index and offset. Ties go to the smaller, then the earlier chunk."""
    capacity = np.array(astuple(limits))
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity).any():
        raise ValueError(f"A piece is too large for {limits}")
    # Group chunks with identical demands. The groups are sorted by token count.
    group_demands, group_ids, group_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    chunks_by_group = np.argsort(group_ids.ravel(), kind="stable")
    group_ends = np.cumsum(group_counts)
    group_tokens = group_demands[:, 0].copy()
    group_loss = group_demands[:, 2].astype(float)
    # Normalise demand and remaining capacity by each limit, and weight each dimension by its total demand.
    weighted_demands = group_demands * (demands.sum(axis=0) / capacity) / capacity**2

    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_index = 0
    remaining = capacity
    n_unpacked = len(lengths)
    while n_unpacked:
        n_candidates = (
            group_tokens.searchsorted(remaining[0], "right") if remaining[1] else 0
        )
        scores = (weighted_demands[:n_candidates] @ remaining) * (
            group_loss[:n_candidates] <= remaining[2]
        )
        if not n_candidates or not scores[best_group := scores.argmax()]:
            sequence_index = sequence_index + 1
            remaining = capacity
            continue
        chunk_index = chunks_by_group[group_ends[best_group] - group_counts[best_group]]
        sequence_indices[chunk_index], offsets[chunk_index] = (
            sequence_index,
            limits.tokens - remaining[0],
        )
        remaining = remaining - group_demands[best_group]
        n_unpacked = n_unpacked - 1
        group_counts[best_group] -= 1
        if not group_counts[best_group]:
            group_loss[best_group] = np.inf
    return sequence_indices, offsets


def _assign_shards(df: DataFrame, shard_pieces: int) -> DataFrame:
    """Shard chunks by the hash of their key, so that packing doesn't depend on how the input is split into files."""
    materialised_df = materialise(
        df.withColumn("row_no", F.monotonically_increasing_id()), "pieces"
    )
    n_shards = F.lit(max(math.ceil(materialised_df.count() / shard_pieces), 1))
    sharded_df = materialised_df.withColumn("shard", F.pmod("draw", n_shards))
    # Only duplicate keys can skew a shard. Redistribute the chunks of skewed shards by row id.
    skewed_df = (
        sharded_df.groupBy("shard").count().filter(F.col("count") > 2 * shard_pieces)
    )
    shard = F.when(F.col("count").isNull(), F.col("shard")).otherwise(
        F.pmod(F.xxhash64("row_no"), n_shards)
    )
    return (
        join_lookup(sharded_df, skewed_df, ["shard"], "left")
        .withColumn("shard", shard)
        .drop("count", "row_no")
    )


def pack_chunks(
    chunks_df: DataFrame, limits: SequenceLimits, shard_pieces: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``example_id``, ``start``, ``length`` and ``loss_tokens``.

    Chunks in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all others pass through. Duplicate chunks and
    chunks with a null id are all packed, null counts are treated as 0, and empty input yields empty output.
    A chunk that exceeds the limits fails the job.
    """
    prepare_session(chunks_df.sparkSession)
    keyed_df = chunks_df.select(
        F.struct("*").alias("piece"),
        F.xxhash64("example_id", "start").alias("draw"),
        *(
            F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name)
            for name in ("length", "loss_tokens")
        ),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("draw")
        sequence_indices, offsets = bin_pack(
            ordered["length"].to_numpy(), ordered["loss_tokens"].to_numpy(), limits
        )
        sequence_ids = (
            ordered["shard"].to_numpy() << _SEQUENCE_INDEX_BITS | sequence_indices
        )
        return pa.table(
            {"piece": ordered["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded_df = _assign_shards(keyed_df, shard_pieces)
    schema = StructType(
        [
            sharded_df.schema["piece"],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    # An explicit partition count stops Spark from coalescing shards, which are small in bytes but slow to pack.
    packed_df = (
        sharded_df.repartition(get_shuffle_partitions(sharded_df), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed_df.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``token_ids``, ``loss_mask`` and ``segments`` (example id, start, length).

    A sequence is padded to the token limit unless its length is a power of two. Padding is masked out of the loss.
    """
    chunk = F.struct(
        "offset", "example_id", "start", "length", "token_ids", "loss_mask"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(limits.tokens - n_tokens)
        .cast("int")
    )

    def concat_and_pad(col_name: str, pad_value: bytes) -> Column:
        values = F.aggregate(
            F.col("pieces")[col_name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.concat(
            values, F.unhex(F.repeat(F.lit(pad_value.hex()), pad_length))
        ).alias(col_name)

    return grouped_df.select(
        "sequence_id",
        n_tokens,
        concat_and_pad("token_ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
        F.transform(
            "pieces", lambda x: x.dropFields("offset", "token_ids", "loss_mask")
        ).alias("segments"),
    )
