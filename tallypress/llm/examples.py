"""Tokenise documents or conversations into training examples and split them into chunks that fit a sequence."""

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallypress.llm.batches import (
    to_binary_array,
    from_binary_array,
    cache_per_process,
    sanitize_utf8,
)
from tallypress.llm.word_memory import WordCache

_CHUNK_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, token_ids binary, loss_mask binary"

# Words are tokenised in batches of this size, joined by a separator that encodes to a single token.
_WORDS_PER_CALL, _DIVIDER = 64, "\x01"

# Most words are "plain": ASCII letters followed by at most one of these punctuation marks.
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = rf"\A[A-Za-z]+[{_PUNCTUATION}]?\z"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (chunks) and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def make_example_part(text_col: str, bears_loss: Column) -> Column:
    """Build one element of ``parts``: the text (empty if null) and whether its tokens count towards the loss."""
    return F.struct(
        sanitize_utf8(text_col).alias("text"), bears_loss.alias("bears_loss")
    )


def documents_to_examples(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Convert each document to an example with ``example_id`` and ``parts``.

    The only part is the full text (empty if null), and all of its tokens count towards the loss.
    """
    parts = F.array(make_example_part(text_col, F.lit(True)))
    return docs.select(F.col(id_col).alias("example_id"), parts.alias("parts"))


class _WordEncoder:
    """Encodes texts word by word, which matches whole-text encoding as long as the tokenizer drops whitespace.

    Normalisation and pre-tokenisation take two thirds of a tokenizer's time. If they only lowercase a plain word
    and split off its punctuation, plain words skip both steps and go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer, self._memory = Tokenizer.from_str(tokenizer_json), WordCache(
            self._encode_words
        )
        self._divider = self._ids(_DIVIDER)
        if (
            len(self._divider) != 1
            or self._ids(f" a\t\n{_DIVIDER} \x0b\x0c\r")
            != self._ids("a") + self._divider
        ):
            raise ValueError("The tokenizer must split at white space and drop it")
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        stems = [string.ascii_letters, *string.ascii_letters, *added_tokens]
        probes = pa.array(
            [stem + suffix for stem in stems for suffix in ("", *_PUNCTUATION)],
            pa.large_string(),
        )
        probes = probes.filter(pc.match_substring_regex(probes, _PLAIN_WORD_PATTERN))
        self._only_lowers = self._encode_plain(probes).equals(self._encode_any(probes))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_together(self, words: tuple[str, ...]) -> list[int]:
        """Return the token ids of the words, with a -1 sentinel after each word."""
        ids, (divider_id,) = (
            self._ids(f" {_DIVIDER} ".join([*words, ""])),
            self._divider,
        )
        if ids.count(divider_id) == len(words):
            return [-1 if token == divider_id else token for token in ids]
        return [token for word in words for token in [*self._ids(word), -1]]

    def _encode_any(self, words: pa.Array) -> pa.Array:
        word_batches = batched(words.to_pylist(), _WORDS_PER_CALL)
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_together, word_batches)), "<i4"
        )
        return to_binary_array(
            ids[ids >= 0], np.append(0, np.flatnonzero(ids < 0) - np.arange(len(words)))
        )

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        distinct = pre_tokens.dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        ids = [
            [token.id for token in tokenize(text)] if text else []
            for text in distinct.dictionary.to_pylist()
        ]
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(ids), "<i4"), np.cumsum([0, *map(len, ids)])
        )
        return packed.take(distinct.indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        punctuation = pc.ascii_ltrim(words, string.ascii_letters)
        empty_separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(
            self._merged(letters), self._merged(punctuation), empty_separator
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._only_lowers
        )
        encoded = [
            self._encode_any(words.filter(~is_plain)),
            self._encode_plain(words.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = pc.ascii_split_whitespace(texts)
        ids, word_offsets = from_binary_array(self._memory(words.flatten()), "<i4")
        return ids, word_offsets[_list_offsets(words)]


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))


def _find_chunk_starts(
    example_offsets: np.ndarray, loss_cumsum: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the chunk start offsets, greedily making each chunk of an example as long as the limits allow."""
    chunk_starts = [example_offsets[:0]]
    start = example_offsets[:-1]
    end = example_offsets[1:]
    while (unfinished := start < end).any():
        start, end = start[unfinished], end[unfinished]
        chunk_starts.append(start)
        loss_limit_offset = (
            np.searchsorted(
                loss_cumsum, loss_cumsum[start] + limits.loss_tokens, "right"
            )
            - 1
        )
        start = np.minimum(start + limits.tokens, loss_limit_offset)
    return np.sort(np.concatenate(chunk_starts))


def _chunk_batch(
    batch: pa.RecordBatch, encoder: _WordEncoder, eos_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    parts = batch["parts"].flatten()
    ids, part_offsets = encoder.encode(parts.field("text"))
    ids = np.insert(ids, part_offsets[1:], eos_id)
    part_offsets = part_offsets + np.arange(len(part_offsets))
    loss_mask = np.repeat(
        parts.field("bears_loss").to_numpy(zero_copy_only=False), np.diff(part_offsets)
    )
    loss_cumsum = np.append(0, np.cumsum(loss_mask))
    example_offsets = part_offsets[_list_offsets(batch["parts"])]
    starts = _find_chunk_starts(example_offsets, loss_cumsum, limits)
    example_indices = np.searchsorted(example_offsets, starts, "right") - 1
    chunk_offsets = np.append(starts, len(ids))
    return pa.record_batch(
        {
            "example_id": batch["example_id"].take(example_indices),
            "start": starts - example_offsets[example_indices],
            "length": np.diff(chunk_offsets),
            "loss_tokens": np.diff(loss_cumsum[chunk_offsets]),
            "example_tokens": np.diff(example_offsets)[example_indices],
            "token_ids": to_binary_array(ids, chunk_offsets).cast(pa.binary()),
            "loss_mask": to_binary_array(loss_mask, chunk_offsets).cast(pa.binary()),
        }
    )


def chunk_examples(
    examples: DataFrame, tokenizer_path: str, eos_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenise the examples, append ``eos_id`` to each part, and split only the examples that exceed ``limits``.

    Each chunk has ``example_id``, ``start`` (its token offset in the example), ``length``, ``loss_tokens``,
    ``example_tokens``, ``token_ids`` as little-endian 32-bit integers, and a ``loss_mask`` of one byte per token.
    Every token belongs to exactly one chunk. An empty part encodes to just ``eos_id``, an example without parts
    yields no chunks, duplicate examples yield duplicate chunks, and empty input yields empty output. No shuffle
    is required.

    ``tokenizer_path`` must point to a ``tokenizers`` file for a tokenizer that drops whitespace. Executors don't
    need access to the file.
    """
    encoder_factory = partial(
        _WordEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    # Fail fast on the driver if the tokenizer is unsupported, rather than in every task.
    encoder_factory()
    get_encoder = cache_per_process(examples.sparkSession, encoder_factory)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_chunk_batch(batch, get_encoder(), eos_id, limits) for batch in batches)

    input_df = examples.select(
        "example_id", F.coalesce("parts", F.array()).alias("parts")
    )
    return input_df.mapInArrow(
        chunk_partition,
        StructType([input_df.schema["example_id"], *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )
