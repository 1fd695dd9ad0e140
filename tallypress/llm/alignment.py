"""Align the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) produce for the same text.

Every token covers a byte range of the text. The ranges from both tokenizers are sorted by start offset and
merged: a *group* ends where the next start reaches the running maximum end, which is where an A token and
a B token both end. Within a group, every A token is *linked* to every B token.

An alignment is serialised as little-endian 32-bit codes ``2 * id + side``, group by group, A (0) before B (1).
A new group therefore starts wherever an A token follows a B token.

Neither tokenizer merges a space with the preceding word, so texts are aligned word by word, with results cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallypress.llm.arrays import concat_ranges
from tallypress.llm.batches import (
    BatchProcessor,
    to_binary_array,
    from_binary_array,
    cache_per_process,
    iter_chunks,
    sanitize_utf8,
    with_computed_columns,
)
from tallypress.llm.word_memory import WordCache

# Token ids from both vocabularies must fit in this many bits.
ID_BITS = 21

# SentencePiece's whitespace marker.
SPACE_MARK = "\u2581"

_WORDS_PER_CALL = 64
_LONG_GROUP_THRESHOLD = 32

# Bytes of text per cache lookup, and the word cache's capacity. An alignment is about 3x the size of its text.
_TEXT_BYTES, _REMEMBERED_BYTES = 2 << 20, 64 << 20

# Sentinel code for a word that either tokenizer fails to round-trip byte for byte.
_UNALIGNED = -1


@dataclass(frozen=True)
class TokenizerPair:
    """Serialised tokenizers A and B. B must prepend a space to the text and apply no other normalisation."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentence_piece_path: str) -> Self:
        """Load a ``tokenizers`` file and a SentencePiece model file. Executors don't need access to the files."""
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentence_piece_path).read_bytes(),
        )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. Printable bytes map to themselves, and the rest to code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(byte_decoder).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    vocab = list(enumerate(model.id_to_piece(list(range(model.get_piece_size())))))
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for _, piece in vocab):
        raise ValueError("The SentencePiece model has pieces that span words")
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in vocab
    ]


def coalesce(starts: np.ndarray, ends: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Merge overlapping byte ranges into groups and return the indices that sort them by group, side and start."""
    by_start = np.lexsort((sides, starts))
    running_max_end = np.maximum.accumulate(ends[by_start])
    group_ids = np.cumsum(starts[by_start] >= np.append(0, running_max_end[:-1]))
    return by_start[np.lexsort((sides[by_start], group_ids))]


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is definitely neither whitespace nor ``SPACE_MARK``."""
    last, second_last, third_last = (
        data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3)
    )
    # Outside ASCII, all such characters have a UTF-8 lead byte of C2, E1, E2 or E3.
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, splitting at each space that follows a word and isn't the last byte of its text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces[_follows_word(data, spaces) & ~is_boundary[spaces + 1]]] = True
    return np.flatnonzero(is_boundary)


class _Aligner:
    def __init__(self, tokenizer_pair: TokenizerPair) -> None:
        self._a = Tokenizer.from_str(tokenizer_pair.byte_level)
        self._b = SentencePieceProcessor(model_proto=tokenizer_pair.sentence_piece)
        self._a.encode_special_tokens = True
        self._spellings = [
            pa.array(vocab)
            for vocab in (
                _byte_level_token_bytes(self._a),
                _sentencepiece_token_bytes(self._b),
            )
        ]
        if max(map(len, self._spellings)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} tokens")
        self._memory = WordCache(self._align_words, _REMEMBERED_BYTES)

    def _encode(self, data: np.ndarray, word_offsets: np.ndarray) -> list[np.ndarray]:
        """Encode words in batches with both tokenizers.

        A word that may end in whitespace ends its batch, because it would otherwise merge with the next word.
        """
        is_batch_end = ~_follows_word(data, word_offsets)
        is_batch_end[::_WORDS_PER_CALL] = is_batch_end[-1] = True
        texts = (
            to_binary_array(data, word_offsets[is_batch_end])
            .cast(pa.large_string())
            .to_pylist()
        )
        a_ids = (self._a.encode(text, add_special_tokens=False).ids for text in texts)
        b_ids = (self._b.encode(text[1:]) for text in texts)
        return [
            np.fromiter(chain.from_iterable(side_ids), np.int32)
            for side_ids in (a_ids, b_ids)
        ]

    def _align_words(self, words: pa.Array) -> pa.Array:
        """Return the alignment codes for each word. Every word must include its leading space."""
        data, word_offsets = from_binary_array(words)
        ids = self._encode(data, word_offsets)
        decoded = [
            from_binary_array(vocab.take(side_ids))
            for vocab, side_ids in zip(self._spellings, ids, strict=True)
        ]
        if not all(np.array_equal(decoded_bytes, data) for decoded_bytes, _ in decoded):
            if len(words) == 1:
                return to_binary_array(np.array([_UNALIGNED], "<i4"), [0, 1])
            halves = words[: len(words) // 2], words[len(words) // 2 :]
            return pa.concat_arrays([self._align_words(half) for half in halves])

        starts = np.concatenate([offsets[:-1] for _, offsets in decoded])
        ends = np.concatenate([offsets[1:] for _, offsets in decoded])
        sides = np.repeat([0, 1], [len(side_ids) for side_ids in ids])
        codes = (2 * np.concatenate(ids) + sides).astype("<i4")[
            coalesce(starts, ends, sides)
        ]
        return to_binary_array(
            codes, sum(np.searchsorted(offsets, word_offsets) for _, offsets in decoded)
        )

    def align(self, texts: pa.Array) -> pa.Array:
        """Return the serialised alignment of each text."""
        data, text_offsets = from_binary_array(texts)
        is_non_empty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_non_empty], ord(" "))
        text_offsets = text_offsets + np.append(0, np.cumsum(is_non_empty))
        word_offsets = _find_word_boundaries(data, text_offsets)
        codes, code_offsets = from_binary_array(
            self._memory(to_binary_array(data, word_offsets)), "<i4"
        )
        offsets = code_offsets[np.searchsorted(word_offsets, text_offsets)]

        is_aligned = (
            np.diff(np.searchsorted(np.flatnonzero(codes == _UNALIGNED), offsets)) == 0
        )
        if not is_aligned.all():
            codes = codes[np.repeat(is_aligned, np.diff(offsets))]
            offsets = np.append(0, np.cumsum(np.diff(offsets) * is_aligned))
        return to_binary_array(codes, offsets).cast(pa.binary())


class AlignmentGroups(NamedTuple):
    """The groups in a batch of alignments, with each group's start offset in ``codes`` and token count per side."""

    codes: np.ndarray
    starts: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    text_edges: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> Self:
        """Parse serialised alignments into groups."""
        codes, offsets = from_binary_array(alignments, "<i4")
        side_changes = np.flatnonzero(
            np.diff((codes & 1).astype(bool), prepend=True, append=False)
        )
        sizes = np.diff(side_changes)
        starts = side_changes[:-1:2]
        return cls(
            codes, starts, sizes[::2], sizes[1::2], np.searchsorted(starts, offsets)
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-group values for each text."""
        return np.diff(np.append(0, np.cumsum(values))[self.text_edges])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the links as parallel arrays of text index, A token id, B token id and link count."""
        groups, token_counts = self._without_repeats()
        ids = groups.codes >> 1
        fan_out = np.repeat(groups.n_b, groups.n_a)
        a_indices = np.repeat(np.flatnonzero(groups.codes & 1 == 0), fan_out)
        b_indices = concat_ranges(
            np.repeat(groups.starts + groups.n_a, groups.n_a), fan_out
        )
        text_indices = np.repeat(
            np.arange(len(groups.text_edges) - 1),
            groups.per_text(groups.n_a * groups.n_b),
        )
        return (
            text_indices,
            ids[a_indices],
            ids[b_indices],
            token_counts[a_indices] * token_counts[b_indices],
        )

    def _without_repeats(self) -> tuple[Self, np.ndarray]:
        """Deduplicate tokens within each long group, returning the new groups and each token's occurrence count.

        In a long repeating pattern the two sides may never share a boundary, producing billions of duplicate links.
        """
        sizes = self.n_a + self.n_b
        token_counts = np.ones(len(self.codes), np.int64)
        long_groups = np.flatnonzero(sizes > _LONG_GROUP_THRESHOLD)
        if not len(long_groups):
            return self, token_counts
        indices = concat_ranges(self.starts[long_groups], sizes[long_groups])
        dedup_keys = (
            np.repeat(long_groups, sizes[long_groups]) << 32 | self.codes[indices]
        )
        _, first_indices, counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        token_counts[indices] = 0
        token_counts[indices[first_indices]] = counts
        retained_indices = np.flatnonzero(token_counts)
        offsets = np.searchsorted(
            retained_indices, np.append(self.starts, len(self.codes))[self.text_edges]
        )
        return (
            AlignmentGroups.of(to_binary_array(self.codes[retained_indices], offsets)),
            token_counts[retained_indices],
        )


def _sizes(groups: AlignmentGroups) -> list[pa.Array]:
    per_group = (
        groups.n_a,
        groups.n_b,
        np.ones_like(groups.n_a),
        groups.n_a * groups.n_b,
    )
    return [pa.array(groups.per_text(values)) for values in per_group]


class _AlignmentFormatter:
    """Formats alignments as token ids, with ``;`` between groups, ``|`` between sides and ``,`` between tokens."""

    def __init__(self) -> None:
        self._written = pa.array([], pa.large_string())

    def __call__(self, groups: AlignmentGroups) -> pa.Array:
        codes = groups.codes
        delimiter_ids = np.full(len(groups.codes) + 1, 3, np.int32)
        offsets = np.append(groups.starts, len(codes))[groups.text_edges]
        (
            delimiter_ids[groups.starts + groups.n_a],
            delimiter_ids[groups.starts],
            delimiter_ids[offsets],
        ) = (2, 1, 0)
        lookup_indices = 4 * (codes >> 1) + delimiter_ids[:-1]
        if lookup_indices.max(initial=-1) >= len(self._written):
            ids = range(1 << int(codes.max() >> 1).bit_length())
            self._written = pa.array(
                [
                    f"{delimiter}{token_id}"
                    for token_id in ids
                    for delimiter in ("", ";", "|", ",")
                ]
            )
        chars, token_offsets = from_binary_array(self._written.take(lookup_indices))
        return to_binary_array(chars, token_offsets[offsets]).cast(pa.string())


def align_tokens(
    docs: DataFrame,
    tokenizer_pair: TokenizerPair,
    *,
    text_col: str = "text",
    spelt_out: bool = False,
) -> DataFrame:
    """Add or overwrite ``alignment``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, computed on the full text.

    ``spelt_out`` also adds ``groups``, the alignment as a string of token ids like ``a1,a2|b1;a3|b2,b3``.

    A space is prepended to each text before alignment, and special-token strings are treated as plain text.
    A text gets an empty alignment and zero counts if it is null or empty, or if either tokenizer fails to round-trip
    it byte for byte. Duplicate rows get identical results, empty input gives empty output, and there is no shuffle.
    """
    get_aligner = cache_per_process(
        docs.sparkSession, partial(_Aligner, tokenizer_pair)
    )

    def create_processor() -> BatchProcessor:
        formatter = _AlignmentFormatter()

        def process_chunk(texts: pa.Array) -> Sequence:
            alignments = get_aligner().align(texts)
            chunk_results = [
                [*_sizes(groups), formatter(groups)] if spelt_out else _sizes(groups)
                for groups in map(AlignmentGroups.of, iter_chunks(alignments))
            ]
            # Arrow's memory pool would otherwise retain every chunk's large buffers for reuse.
            pa.default_memory_pool().release_unused()
            return alignments, *map(pa.concat_arrays, zip(*chunk_results, strict=True))

        return process_chunk

    output_ddl = (
        "alignment binary, n_a long, n_b long, n_groups long, n_links long"
        + ", groups string" * spelt_out
    )
    return with_computed_columns(
        docs,
        sanitize_utf8(text_col),
        output_ddl,
        create_processor,
        piece_bytes=_TEXT_BYTES,
    )


def alignment_or_empty() -> Column:
    """Return the ``alignment`` column with nulls replaced by an empty alignment."""
    return F.coalesce("alignment", F.lit(b""))
