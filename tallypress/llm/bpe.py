"""Byte-level byte-pair encoding (BPE) and decoding, producing the same token ids as tiktoken.

Each pre-token is stored as a linked list of bytes. Adjacent pairs that form a token go into a bucket
queue keyed by rank, and a two-level bitmap of non-empty buckets gives the next rank by find-first-set.
Entries invalidated by a merge are deleted lazily: they stay queued and are skipped when popped. Nothing
is rescanned, so the cost per byte is the same for a million-byte pre-token as for a single word.

All uncached pre-tokens in a batch share one queue, and each bucket is merged in one vectorised step.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallypress.llm.batches import (
    BatchProcessor,
    to_list_array,
    sanitize_utf8,
    with_computed_columns,
)

# Pre-tokenisation pattern used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate memory limit for each task's pre-token cache. The cache is cleared once it exceeds this.
REMEMBERED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 160

# Bytes of text to pre-tokenise at a time. As Python strings, the pre-tokens take about 40x as much memory.
SPLIT_BYTES = 1 << 19

_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token to rank. A rank is both the token's id and its merge priority."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one Base64 token and its rank per line. Executors don't need access to the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )


class RankQueue:
    """Bucket queue of positions, keyed by rank.

    Each leaf word has one bit per non-empty bucket, and ``occupied`` has one bit per non-zero leaf.
    """

    def __init__(self, n_ranks: int) -> None:
        self.occupied = 0
        self._leaves = [0] * ((n_ranks >> _LEAF_BITS) + 1)
        self._buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring negative ranks."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            elif rank >= 0:
                self._buckets[rank] = [positions[start:end]]
                self._leaves[rank >> _LEAF_BITS] |= 1 << (rank & _LEAF_MASK)
                self.occupied |= 1 << (rank >> _LEAF_BITS)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        leaf = _lowest_set_bit(self.occupied)
        rank = leaf << _LEAF_BITS | _lowest_set_bit(self._leaves[leaf])
        self._leaves[leaf] &= self._leaves[leaf] - 1
        if not self._leaves[leaf]:
            self.occupied &= self.occupied - 1
        return rank, np.concatenate(self._buckets.pop(rank))


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


class BpeMerger:
    """Applies BPE merges to pre-tokens. Each token is indexed by the position of its first byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # Sentinel that separates pre-tokens. It is larger than any token id, so it never merges.
        self._wall = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_rules = (
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[split_at:] in ranks and token[:split_at] in ranks
        )
        table = np.array([*merge_rules, ((self._wall + 1) << 32, _NONE)])
        self._pairs, self._pair_ranks = np.ascontiguousarray(
            table[table[:, 0].argsort()].T
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._pair_ranks[indices], _NONE)

    def _is_undercut(self, rank: int, before: np.ndarray, after: np.ndarray) -> bool:
        """Check whether a merged token forms a lower-ranked pair with a neighbour.

        This can only happen with an edited vocabulary.
        """
        new_ranks = np.concatenate(
            [self._rank_of(before, rank), self._rank_of(rank, np.append(after, rank))]
        )
        return bool(((new_ranks != _NONE) & (new_ranks < rank)).any())

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's token ids as little-endian 32-bit integers. Merges apply by rank, then left to right."""
        boundaries = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *pieces, b" "]), np.uint8)
        ]
        tokens[boundaries] = self._wall
        piece_idx = np.cumsum(tokens == self._wall)
        next_pos = np.arange(1, len(tokens) + 1)
        # pair_rank is the rank of each token merged with the next. Queue entries that don't match it are stale.
        prev_pos = next_pos - 2
        pair_rank = np.full(len(tokens), _NONE)
        queue = RankQueue(self._wall)

        def enqueue(left_pos: np.ndarray) -> None:
            pair_rank[left_pos] = ranks = self._rank_of(
                tokens[left_pos], tokens[next_pos[left_pos]]
            )
            queue.push(ranks, left_pos)

        enqueue(np.arange(len(tokens) - 1))
        while queue.occupied:
            rank, starts = queue.pop()
            starts = starts[pair_rank[starts] == rank]
            if not len(starts):
                continue
            starts.sort()
            same_piece = piece_idx[starts[1:]] == piece_idx[starts[:-1]]
            if same_piece.any():
                if self._is_undercut(
                    rank, tokens[prev_pos[starts]], tokens[next_pos[next_pos[starts]]]
                ):
                    enqueue(starts[1:][same_piece])
                    starts = starts[np.append(True, ~same_piece)]
                starts = _drop_overlapping_pairs(starts, next_pos[starts])

            right_pos = next_pos[starts]
            next_pos[starts] = ends = next_pos[right_pos]
            tokens[starts], tokens[right_pos], pair_rank[right_pos], prev_pos[ends] = (
                rank,
                _NONE,
                _NONE,
                starts,
            )
            left_neighbours = prev_pos[starts]
            enqueue(
                np.concatenate(
                    [starts, left_neighbours[pair_rank[left_neighbours] != rank]]
                )
            )

        is_token = (tokens != _NONE) & (tokens != self._wall)
        packed = tokens[is_token].astype("<u4").tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((4 * np.cumsum(is_token)[boundaries]).tolist())
        ]


def _drop_overlapping_pairs(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    indices = np.arange(len(left_pos))
    run_starts = np.maximum.accumulate(
        indices * np.append(True, right_pos[:-1] != left_pos[1:])
    )
    return left_pos[(indices - run_starts) % 2 == 0]


class Encoder:
    """Splits texts into pre-tokens and applies BPE merges to those not already cached."""

    def __init__(self, vocabulary: Vocabulary, merger: BpeMerger) -> None:
        self._ranks = vocabulary.ranks
        self._merger = merger
        self._split = regex.compile(vocabulary.split_pattern).findall
        self._known: dict[str, bytes] = {}
        self._held_bytes = 0

    def _learn(self, pre_tokens: set[str]) -> None:
        if self._held_bytes > REMEMBERED_BYTES:
            self._known, self._held_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._known))
        pieces = [pre_token.encode() for pre_token in uncached]
        for pre_token, piece, ids in zip(
            uncached, pieces, self._merger.merge(pieces), strict=True
        ):
            # A pre-token in the vocabulary maps directly to its id, even if no sequence of merges produces it.
            self._known[pre_token] = (
                self._ranks[piece].to_bytes(4, "little")
                if piece in self._ranks
                else ids
            )
        self._held_bytes += _BYTES_PER_ENTRY * len(uncached) + 5 * sum(map(len, pieces))

    def packed(self, texts: pa.Array) -> Sequence:
        """Return each text's token ids as packed bytes, along with the token counts."""
        split_texts = [self._split(text) for text in texts.to_pylist()]
        self._learn(set(chain.from_iterable(split_texts)))
        packed = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        return pa.array(packed, pa.binary()), np.array(
            [len(ids) // 4 for ids in packed]
        )

    def listed(self, texts: pa.Array) -> Sequence:
        """Return each text's token ids as a list, along with the token counts."""
        packed, counts = self.packed(texts)
        return (
            to_list_array(np.frombuffer(b"".join(packed.to_pylist()), "<i4"), counts),
            counts,
        )


class Decoder:
    """Decodes sequences of token ids to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def _joined(self, ids: np.ndarray, counts: np.ndarray) -> Sequence:
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return [pc.binary_join(to_list_array(tokens, counts), b"")]

    def packed(self, values: pa.Array) -> Sequence:
        """Decode packed token ids to bytes. A truncated final id is treated as unknown."""
        padded = [value + b"\xff" * (-len(value) % 4) for value in values.to_pylist()]
        return self._joined(
            np.frombuffer(b"".join(padded), "<i4"),
            np.array([len(value) // 4 for value in padded]),
        )

    def listed(self, id_lists: pa.Array) -> Sequence:
        """Decode lists of token ids to bytes."""
        return self._joined(
            id_lists.flatten().fill_null(-1).to_numpy(),
            pc.list_value_length(id_lists).to_numpy(),
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each text in full and add or replace the ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    The ids are an array or, if ``packed``, little-endian 32-bit integers that training data loaders can memory-map.
    ``round_trip`` also adds the output of :func:`decode_tokens`, avoiding a second Python worker per task.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text produces no ids.
    Rows are encoded independently, so duplicate rows get identical ids and empty input gives empty output.
    """
    merger = BpeMerger(vocabulary.ranks)
    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded binary" * round_trip
    )

    def make_processor() -> BatchProcessor:
        encoder = Encoder(vocabulary, merger)
        decoder = Decoder(vocabulary)
        encode, decode = (
            (encoder.packed, decoder.packed)
            if packed
            else (encoder.listed, decoder.listed)
        )

        def encode_and_decode(texts: pa.Array) -> Sequence:
            ids, counts = encode(texts)
            return ids, counts, *decode(ids)

        return encode_and_decode if round_trip else encode

    return with_computed_columns(
        docs, sanitize_utf8(text_col), schema, make_processor, piece_bytes=SPLIT_BYTES
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or array token ids and add or replace the ``decoded`` column.

    The output is binary because a token sequence may end mid-character. A null or empty sequence decodes
    to empty bytes, and a sequence containing a null or unknown id decodes to null.
    """
    if rows.select(ids_col).schema[0].dataType == BinaryType():
        ids = F.coalesce(ids_col, F.lit(b""))
        return with_computed_columns(
            rows, ids, "decoded binary", lambda: Decoder(vocabulary).packed
        )
    return with_computed_columns(
        rows,
        F.coalesce(ids_col, F.array()),
        "decoded binary",
        lambda: Decoder(vocabulary).listed,
    )
