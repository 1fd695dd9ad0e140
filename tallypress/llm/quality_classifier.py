"""Score document quality by classifying each line as good or bad.

A conditional random field (CRF) uses the surface features of each line and its neighbours. The document score
is the length-weighted mean of its lines' probabilities of being good. Features describe form rather than
vocabulary, so one model works for all languages with whitespace-delimited words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.llm.arrays import (
    RollingHash,
    all_characters,
    to_code_points,
    find_runs,
    splitmix64,
)
from tallypress.llm.batches import to_list_array, sanitize_utf8, with_computed_columns
from tallypress.llm.crf import LinearChainCRF
from tallypress.llm.sampling import sample_labelled_texts
from tallypress.storage.scratch import materialise

# Labels are per document, so each training chain concatenates this many documents to include label transitions.
DOCUMENTS_PER_CHAIN = 2

_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
_N_FEATURES = 15


class _LineFeatures(NamedTuple):
    """Features and non-whitespace character counts of the non-blank lines, and the number of such lines per text."""

    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes + splitmix64(group_ids), return_index=True)[1]] = (
        False
    )
    return is_duplicate


class _LineFeatureExtractor:
    def __init__(self) -> None:
        characters = all_characters()
        predicates = [
            np.char.isspace,
            np.char.isupper,
            np.char.isalpha,
            np.char.isdigit,
        ]
        char_classes = np.select(
            [predicate(characters) for predicate in predicates],
            [_SPACE, _CAPITAL, _LETTER, _DIGIT],
            _SYMBOL,
        )
        char_classes[list(map(ord, ".?…。"))] = _STOP
        char_classes[list(map(ord, ",;:'\"()-–—‘’“”«»¿、，"))] = _PUNCTUATION
        self._kinds = char_classes.astype(np.uint8)

    def read(self, texts: pa.Array) -> _LineFeatures:
        """Extract line features from a batch of texts."""
        code_points, text_ends = to_code_points(texts.to_pylist())
        char_classes = self._kinds[code_points]
        rolling_hash = RollingHash(code_points)
        word_starts, word_ends = find_runs(char_classes != _SPACE)
        words_per_line = np.diff(
            np.searchsorted(word_starts, np.flatnonzero(code_points == ord("\n"))),
            prepend=0,
        )
        n_words = words_per_line[words_per_line > 0]
        last_word = np.cumsum(n_words) - 1
        line_ids = np.arange(len(n_words))
        line_starts = word_starts[last_word - n_words + 1]
        line_ends = word_ends[last_word]
        line_to_text = np.searchsorted(text_ends, line_starts, "right")
        word_to_line = np.repeat(line_ids, n_words)

        n_chars = np.bincount(word_to_line, word_ends - word_starts).astype(int)
        bins = (
            np.repeat(line_ids * len(_KINDS), n_chars)
            + char_classes[char_classes != _SPACE]
        )
        class_ratios = (
            np.bincount(bins, minlength=len(line_ids) * len(_KINDS)).reshape(
                -1, len(_KINDS)
            )
            / n_chars[:, None]
        )

        word_hashes = splitmix64(rolling_hash.of(word_starts, word_ends))
        word_to_text = line_to_text[word_to_line]
        lag1_hashes, lag2_hashes = (
            np.roll(word_hashes, lag)
            * (
                np.concatenate([[-1] * lag, word_to_text])[: len(word_hashes)]
                == word_to_text
            )
            for lag in (1, 2)
        )
        trigram_hashes = (
            word_hashes + np.uint64(3) * lag1_hashes + np.uint64(7) * lag2_hashes
        )
        word_flags = (
            word_hashes == lag1_hashes,
            _flag_duplicates(word_hashes, word_to_line),
            _flag_duplicates(trigram_hashes, word_to_text),
            word_ends - word_starts <= 3,
        )
        features = np.column_stack(
            [
                np.log(n_chars) / 2 - 2.5,
                np.log(n_chars / n_words) - 1.7,
                *np.sqrt(class_ratios[:, _CAPITAL:].T),
                *(np.bincount(word_to_line, flags) / n_words for flags in word_flags),
                class_ratios[:, _SYMBOL],
                char_classes[line_starts] == _CAPITAL,
                char_classes[line_ends - 1] == _STOP,
                _flag_duplicates(rolling_hash.of(line_starts, line_ends), line_to_text),
            ]
        )
        return _LineFeatures(
            features.astype(np.float32),
            n_chars,
            np.bincount(line_to_text, minlength=len(texts)),
        )

    def __call__(self, texts: pa.Array) -> Sequence:
        lines = self.read(texts)
        return (
            to_list_array(lines.features.ravel(), lines.per_text * _N_FEATURES),
            lines.per_text,
        )


def _add_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Extend each line's features with the deltas to the previous and next lines, and a bias term."""
    chain_ends = np.cumsum(chain_lengths)
    idx = np.arange(len(features))
    prev_idx = np.maximum(idx - 1, np.repeat(chain_ends - chain_lengths, chain_lengths))
    next_idx = np.minimum(idx + 1, np.repeat(chain_ends - 1, chain_lengths))
    return np.column_stack(
        [
            features,
            features[prev_idx] - features,
            features[next_idx] - features,
            np.ones(len(idx)),
        ]
    )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 8_000,
    max_lines: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LinearChainCRF:
    """Train the CRF on up to ``max_examples`` whole documents with at most ``max_lines`` lines in total.

    ``labels_df`` has two columns: an id and a label (1 for good, 0 for bad). Each line inherits its document's
    label. With no training examples, the model predicts a probability of 0.5 for every line.
    """
    sample_df = sample_labelled_texts(
        docs_df, labels_df, max_examples, id_col, text_col
    )
    features_df = with_computed_columns(
        sample_df,
        F.col("text"),
        "features array<float>, n_lines long",
        _LineFeatureExtractor,
    )
    features_df = materialise(features_df.drop("text"), "examples").filter(
        F.col("n_lines").between(1, max_lines)
    )
    running_total_df = features_df.select(
        "draw", F.sum("n_lines").over(Window.orderBy("draw")).alias("running")
    )
    within_budget_df = F.broadcast(
        running_total_df.filter(F.col("running") <= max_lines)
    )
    examples = (
        features_df.join(within_budget_df, "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )

    n_lines = examples["n_lines"].to_numpy()
    chain_lengths = np.bincount(
        np.arange(len(n_lines)) // DOCUMENTS_PER_CHAIN, n_lines
    ).astype(int)
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, _N_FEATURES)
    line_labels = np.repeat(examples["label"].to_numpy(), n_lines)
    return LinearChainCRF.fit(
        _add_neighbour_features(features, chain_lengths), line_labels, chain_lengths
    )


class _QualityScorer:
    def __init__(self, model: LinearChainCRF) -> None:
        self._reader = _LineFeatureExtractor()
        self._chain = model

    def __call__(self, texts: pa.Array) -> Sequence:
        lines = self._reader.read(texts)
        line_probs = self._chain.marginals(
            _add_neighbour_features(lines.features, lines.per_text), lines.per_text
        )
        line_to_text = np.repeat(np.arange(len(texts)), lines.per_text)
        weighted_sum, n_chars = (
            np.bincount(line_to_text, weights, len(texts))
            for weights in (line_probs * lines.sizes, lines.sizes)
        )
        return (weighted_sum / np.maximum(n_chars, 1)).round(9), to_list_array(
            line_probs.astype(np.float32), lines.per_text
        )


def score_quality(
    docs_df: DataFrame, model: LinearChainCRF, *, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``quality`` (0 to 1) and ``line_quality`` columns, without a shuffle.

    ``line_quality`` holds the probability that each non-blank line is good. A null, empty or blank text has no
    such lines and scores 0. Rows are scored independently, so duplicate rows get equal scores and empty input
    yields empty output.
    """
    output_schema = "quality double, line_quality array<float>"
    return with_computed_columns(
        docs_df, sanitize_utf8(text_col), output_schema, lambda: _QualityScorer(model)
    )
