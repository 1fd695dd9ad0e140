"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

Each character can be kept, replaced by a letter it resembles, or deleted. These candidates form a lattice,
and Viterbi decoding finds the path with the lowest combined cost under the channel model and a character
language model trained on the corpus. All costs are in hundredths of a nat.

The model's context is the previous three letters of the word, so the lattice splits into independent segments
between unambiguous characters. All segments in a batch are decoded together, without truncation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.arrays import (
    all_characters,
    to_code_points,
    concat_ranges,
    find_runs,
    from_code_points,
)
from tallypress.llm.batches import (
    iter_chunks,
    prepare_session,
    sanitize_utf8,
    with_computed_columns,
)

# Maps each look-alike character to its candidate letters (most common first) and the substitution cost.
LOOKALIKES = {
    "0": ("o", 200),
    "1": ("il", 200),
    "2": ("z", 300),
    "3": ("e", 200),
    "4": ("a", 200),
    "5": ("s", 200),
    "6": ("gb", 300),
    "7": ("t", 200),
    "8": ("b", 300),
    "9": ("g", 300),
    "@": ("a", 200),
    "$": ("s", 200),
    "!": ("i", 300),
    "|": ("li", 300),
    "+": ("t", 300),
    "(": ("c", 400),
    "€": ("e", 300),
}
# An asterisk inside a word may mask a vowel.
MASKED_VOWEL = ("aeiou", 400)
# Separators and invisible characters that may be inserted between letters.
SEPARATOR_CHARS = " .-_*/~,"
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Look-alikes that rarely appear inside a word in normal text.
RARELY_ATTACHED_CHARS = "0123456789@$"

# Deletion costs for, in order: the second letter of a double, a repeated letter in a longer run,
# a non-space separator inside a word, and a separator in a run of evenly spaced letters.
DOUBLED = 500
STRETCHED = 70
BROKEN_UP = 400
SPACED_OUT = 1
# Costs of keeping a look-alike inside a word, and a separator in a run of spaced letters. For a gap wider
# than the narrowest in its run, this is reversed: WORD_BREAK is the cost of deleting it.
GLUED, WORD_BREAK = 700, 800
# Extra deletion cost for each doubling of a gap's width.
WIDENED = 15

# Symbol 0 is a word boundary, 1 to 26 are a to z, and all other letters share the remaining five.
_BITS, _LOOK_BACK = 5, 3
_NUM_SYMBOLS = 1 << _BITS
_NUM_CONTEXTS = _NUM_SYMBOLS**_LOOK_BACK
_MAX_COST = 1500
_DROPPED = -1


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from lowercase code point to model symbol."""
    is_letter = np.char.isalpha(all_characters())
    table = ((27 + np.arange(len(is_letter)) % 5) * is_letter).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def _encode_contexts(symbols: np.ndarray) -> np.ndarray:
    """Pack each position's context (the preceding letters in its word) into one integer."""
    packed = np.zeros(len(symbols), np.uint16)
    prev_symbols = np.roll(symbols, 1)
    for distance in range(_LOOK_BACK):
        packed |= prev_symbols.astype(np.uint16) << (_BITS * distance)
        prev_symbols = np.roll(symbols, distance + 2) * (prev_symbols > 0)
    return packed


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = build_symbol_table()
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch.column(0), len(counts)):
            symbols = table[
                to_code_points([text.lower() for text in chunk.to_pylist()])[0]
            ]
            counts += np.bincount(
                _encode_contexts(symbols).astype(np.int32) << _BITS | symbols,
                minlength=len(counts),
            )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


@dataclass(frozen=True)
class CharacterModel:
    """Cost of each symbol given its context. The table has about a million entries regardless of corpus size."""

    costs: np.ndarray


def fit_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Fit a character 4-gram model with Witten-Bell smoothing on the full text of every document."""
    prepare_session(docs.sparkSession)
    partial_counts = docs.select(sanitize_utf8(text_col)).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = (
        partial_counts.filter("gram > 0")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape((_NUM_SYMBOLS,) * (_LOOK_BACK + 1))

    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for backoff_level in range(_LOOK_BACK, -1, -1):
        ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + num_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    costs = (
        np.minimum(np.rint(-100 * np.log(probs)), _MAX_COST).astype(np.int16).ravel()
    )
    # Non-letter characters between words have zero cost.
    costs[0] = 0
    return CharacterModel(costs)


class _PositionCandidates(NamedTuple):
    """Per-position code point, substitution table row, keep cost and deletion cost (0 if it can't be deleted)."""

    codes: np.ndarray
    rows: np.ndarray
    keep: np.ndarray
    drop: np.ndarray


class _Lattice(NamedTuple):
    """Candidate arcs, grouped by position. Each position has ``fan`` arcs starting at offset ``first``."""

    first: np.ndarray
    fan: np.ndarray
    code: np.ndarray
    cost: np.ndarray


class Deobfuscator:
    """Decodes batches of obfuscated text using a character model."""

    def __init__(self, model: CharacterModel) -> None:
        self._costs = model.costs
        self.symbols = build_symbol_table()
        # Row 0 is for characters with no substitutions, and the last row is for an asterisk inside a word.
        substitutions = [("", 0), *LOOKALIKES.values(), MASKED_VOWEL]
        self._reading_counts = np.array([len(letters) for letters, _ in substitutions])
        self._reading_starts = np.cumsum(self._reading_counts) - self._reading_counts
        self._readings = np.array(
            [
                (ord(letter), cost)
                for letters, cost in substitutions
                for letter in letters
            ]
        )
        self._row = np.zeros(len(self.symbols), np.uint8)
        self._usual_symbol = self.symbols.copy()
        for row, (char, (letters, _)) in enumerate(LOOKALIKES.items(), 1):
            self._row[ord(char)], self._usual_symbol[ord(char)] = (
                row,
                self.symbols[ord(letters[0])],
            )
        self._is_spacer, self._is_invisible, self._is_seldom_glued = tables = np.zeros(
            (3, len(self.symbols)), bool
        )
        for table, chars in zip(
            tables, (SEPARATOR_CHARS, INVISIBLE_CHARS, RARELY_ATTACHED_CHARS)
        ):
            table[list(map(ord, chars))] = True

    def _even_gaps(
        self,
        codes: np.ndarray,
        gaps: np.ndarray,
        widths: np.ndarray,
        between_singles: np.ndarray,
    ) -> tuple:
        """Find the gaps in runs of spaced-out characters.

        A gap qualifies if it separates two single characters on the same line, and so does an adjacent gap with
        the same separator. Returns the gap starts, their widths, and a mask of those wider than their run's minimum.
        """
        sep = codes[gaps] * (between_singles & self._is_spacer[codes[gaps]])
        sep_idx = np.flatnonzero(sep)
        line_ends = np.flatnonzero(codes == ord("\n"))
        sep[sep_idx] *= (
            line_ends[np.searchsorted(line_ends, gaps[sep_idx])]
            >= gaps[sep_idx] + widths[sep_idx]
        )
        matches = np.flatnonzero(
            (sep > 0) & ((np.diff(sep, prepend=0) == 0) | (np.diff(sep, append=0) == 0))
        )
        is_run_start = np.diff(matches, prepend=-2) > 1
        min_widths = np.minimum.reduceat(widths[matches], np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        return gaps[matches], widths[matches], widths[matches] > min_widths

    def _choices(self, codes: np.ndarray, symbols: np.ndarray) -> _PositionCandidates:
        canonical = self._usual_symbol[codes]
        rows = self._row[codes]
        keep_cost, drop_cost = np.zeros((2, len(codes)), np.int16)
        in_word = canonical > 0
        is_repeat = in_word & (canonical == np.roll(canonical, 1))
        drop_cost[is_repeat] = DOUBLED
        drop_cost[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
            STRETCHED
        )

        starts, ends = find_runs(in_word)
        gaps, widths = ends[:-1], starts[1:] - ends[:-1]
        inner_gaps = gaps[(widths == 1) & (codes[gaps] != ord(" "))]
        drop_cost[inner_gaps[self._is_spacer[codes[inner_gaps]]]] = BROKEN_UP
        drop_cost[inner_gaps[self._is_invisible[codes[inner_gaps]]]] = SPACED_OUT
        keep_cost[inner_gaps[self._is_invisible[codes[inner_gaps]]]] = WORD_BREAK
        rows[inner_gaps[codes[inner_gaps] == ord("*")]] = len(LOOKALIKES) + 1

        is_single = (ends - starts == 1) | (codes[starts + 1] == ord("!"))
        gaps, widths, is_wider = self._even_gaps(
            codes, gaps, widths, is_single[:-1] & is_single[1:]
        )
        separators = concat_ranges(gaps, widths)
        separators = separators[self._is_spacer[codes[separators]]]
        drop_cost[separators], keep_cost[separators], in_word[separators] = (
            SPACED_OUT,
            WORD_BREAK,
            True,
        )
        drop_cost[gaps] = np.where(
            is_wider, WORD_BREAK, SPACED_OUT + WIDENED * np.log2(widths)
        )
        keep_cost[gaps[is_wider]], in_word[gaps[is_wider]] = 0, False

        lookalikes = np.flatnonzero(rows)
        lookalikes, (starts, ends) = lookalikes[
            self._is_seldom_glued[codes[lookalikes]]
        ], find_runs(in_word)
        words, word_idx = np.unique(
            np.searchsorted(ends, lookalikes, "right"), return_inverse=True
        )
        has_letter = (
            np.maximum.reduceat(
                symbols, np.column_stack([starts[words], ends[words]]).ravel()
            )[::2]
            > 0
        )
        keep_cost[lookalikes[has_letter[word_idx]]] = GLUED
        return _PositionCandidates(codes, rows, keep_cost, drop_cost)

    def _lattice(self, candidates: _PositionCandidates) -> _Lattice:
        """Build each position's arcs in order: original character (which wins ties), substitutions, deletion."""
        codes, rows, keep_cost, drop_cost = candidates
        counts = self._reading_counts[rows]
        droppable = drop_cost > 0
        num_arcs = 1 + counts + droppable
        offsets = np.cumsum(num_arcs) - num_arcs
        code = np.repeat(codes, num_arcs)
        cost = np.repeat(keep_cost, num_arcs).astype(np.int64)
        letter_arcs = concat_ranges(offsets + 1, counts)
        code[letter_arcs], cost[letter_arcs] = self._readings[
            concat_ranges(self._reading_starts[rows], counts)
        ].T
        drop_arcs = (offsets + num_arcs - 1)[droppable]
        code[drop_arcs], cost[drop_arcs] = _DROPPED, drop_cost[droppable]
        return _Lattice(offsets, num_arcs, code, cost)

    def _viterbi(
        self, lattice: _Lattice, starts: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        """Return the best candidate at each position, given each segment's start offset and initial context."""
        lengths = np.diff(starts, append=len(lattice.fan))
        segment = np.arange(len(starts))
        cost = np.zeros(len(starts), np.int64)
        backpointers = []
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths[segment] > step)
            position = starts[segment[active]] + step
            parent = np.repeat(active, lattice.fan[position])
            arc = concat_ranges(lattice.first[position], lattice.fan[position])
            segment = segment[parent]
            context = context[parent]
            code = lattice.code[arc]
            symbol = self.symbols[code]
            emitted = code != _DROPPED
            ngram = context << _BITS | symbol
            cost = cost[parent] + lattice.cost[arc] + self._costs[ngram] * emitted
            ended = lengths[segment] == step + 1
            context = (
                np.where(emitted, (ngram & (_NUM_CONTEXTS - 1)) * (symbol > 0), context)
                * ~ended
            )

            state = segment * _NUM_CONTEXTS + context
            order = np.lexsort((cost, state))
            best = order[np.diff(state[order], prepend=-1) != 0]
            segment = segment[best]
            context = context[best]
            cost = cost[best]
            backpointers.append(
                (
                    parent[best],
                    starts[segment] + step,
                    code[best],
                    np.flatnonzero(ended[best]),
                )
            )

        decoded = np.empty(len(lattice.fan), np.int32)
        paths = np.empty(0, int)
        for parent, position, code, ended in reversed(backpointers):
            paths = np.concatenate([paths, ended])
            decoded[position[paths]] = code[paths]
            paths = parent[paths]
        return decoded

    def restore(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the restored, lowercased texts in the format of :func:`~tallypress.llm.arrays.to_code_points`."""
        codes, ends = to_code_points([text.lower() for text in texts])
        symbols = self.symbols[codes]
        candidates = self._choices(codes, symbols)
        ambiguous = (candidates.rows > 0) | (candidates.drop > 0)
        ambiguous_context = np.zeros(len(codes), bool)
        for _ in range(_LOOK_BACK):
            ambiguous_context = np.roll(
                ambiguous | (ambiguous_context & (symbols > 0)), 1
            )
        positions = np.flatnonzero(ambiguous | ambiguous_context)
        starts = np.flatnonzero(~ambiguous_context[positions])

        lattice = self._lattice(
            _PositionCandidates(*(values[positions] for values in candidates))
        )
        decoded = self._viterbi(
            lattice,
            starts,
            _encode_contexts(symbols)[positions[starts]].astype(np.int64),
        )
        restored = codes.copy()
        restored[positions] = decoded
        return restored[restored != _DROPPED], ends - np.searchsorted(
            positions[decoded == _DROPPED], ends
        )

    def __call__(self, texts: pa.Array) -> Sequence:
        return [from_code_points(*self.restore(texts.to_pylist()))]


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the full text, deobfuscated and lowercased. Null text gives an empty string."""
    return with_computed_columns(
        docs, sanitize_utf8(text_col), "restored string", lambda: Deobfuscator(model)
    )
