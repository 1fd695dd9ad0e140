"""Score the toxicity of deobfuscated texts.

The classifier is a noisy-OR over the words and word stems of the deobfuscated text: each learnt cue (a selected
feature) makes a document toxic with its own probability. Strong cues, such as unambiguous insults, count the same
at any text length. Weak cues can occur by chance, more often in longer texts, so they are discounted by length
when the labels support it. No cues are hard-coded, so the model works for any language with labelled data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.arrays import RollingHash, find_runs, splitmix64
from tallypress.llm.batches import to_list_array, sanitize_utf8, with_computed_columns
from tallypress.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    fit_character_model,
)
from tallypress.llm.sampling import sample_labelled_texts
from tallypress.storage.scratch import materialise

STEM_LENGTHS = range(4, 9)

# Minimum number of toxic texts that must contain a feature for it to be a candidate cue.
MIN_SUPPORT = 2
# Each round, Spark scores all candidates and collects this many of the best to the driver, until none qualifies.
FEATURES_PER_ROUND = 1000
# A high-confidence word needs this many nats of evidence, this many toxic texts per clean one, and this
# share of all toxic texts. Without the share, some of the many rare words would meet the first two by chance.
CONFIDENT_EVIDENCE = 8.0
CONFIDENT_ODDS = 10
CONFIDENT_SHARE = 0.015
# Any other cue must add this many nats to the log-likelihood, and explain more than one otherwise unexplained text.
MIN_GAIN = 7.0
MIN_EXPLAINED = 1.5
# A feature repeated within toxic texts is less likely to be a coincidence. Training caps the term frequency
# at this value so that no single text dominates. Scoring counts each cue once, regardless of its frequency.
MAX_EMPHASIS = 4

# Cues of at least this strength are strong cues, and are never discounted by text length.
PLAIN_STRENGTH = 0.98
# Search grid, longest first, for the word count up to which weak cues are not discounted.
# The best length is used only if it adds MIN_LENGTH_GAIN nats to the log-likelihood.
TRUSTED_LENGTHS = 2 ** np.arange(14, 2, -0.5)
MIN_LENGTH_GAIN = 3.0

# The low bits of a feature hash hold either the stem length or one of these whole-word tags.
_WORD_AS_SPELT, _WORD = 14, 15
_FEATURE_KIND_MASK = 15


class _FeatureExtractor:
    """Extracts hashed word and stem features from deobfuscated texts.

    It is often ambiguous whether an elongated letter was single or double, so repeated letters are collapsed.
    A word with repeats also gets a feature that includes its original length, which can distinguish two words.
    """

    def __init__(self, char_model: CharacterModel) -> None:
        self._restorer = Deobfuscator(char_model)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every feature occurrence, the index of its text, and the word count of each text."""
        codes, text_ends = self._restorer.restore(texts.to_pylist())
        starts, stops = find_runs(self._restorer.symbols[codes] > 0)
        n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        word_text_indices = np.repeat(np.arange(len(text_ends)), n_words)
        original_lengths = stops - starts
        collapsed = codes[np.diff(codes, prepend=-1) != 0]
        (starts, stops), hasher = find_runs(
            self._restorer.symbols[collapsed] > 0
        ), RollingHash(collapsed)
        word_hashes = hasher.of(starts, stops).view(np.int64)
        has_repeats = original_lengths > stops - starts
        spelling_hashes = splitmix64(
            word_hashes[has_repeats] + original_lengths[has_repeats]
        ).view(np.int64)
        features = [
            word_hashes | _WORD,
            spelling_hashes & ~_FEATURE_KIND_MASK | _WORD_AS_SPELT,
        ]
        text_indices = [word_text_indices, word_text_indices[has_repeats]]
        for length in STEM_LENGTHS:
            longer_words = np.flatnonzero(stops - starts > length)
            starts = starts[longer_words]
            stops = stops[longer_words]
            word_text_indices = word_text_indices[longer_words]
            features.append(
                hasher.of(starts, starts + length).view(np.int64) & ~_FEATURE_KIND_MASK
                | length
            )
            text_indices.append(word_text_indices)
        return np.concatenate(features), np.concatenate(text_indices), n_words

    def __call__(self, texts: pa.Array) -> Sequence:
        features, text_indices, n_words = self.found(texts)
        split_points = np.cumsum(np.bincount(text_indices, minlength=len(texts)))[:-1]
        features_by_text = np.split(
            features[np.argsort(text_indices, kind="stable")], split_points
        )
        unique_features, counts = zip(
            *(np.unique(values, return_counts=True) for values in features_by_text)
        )
        lengths = np.array([len(values) for values in unique_features])
        return (
            to_list_array(np.concatenate(unique_features), lengths),
            to_list_array(np.concatenate(counts), lengths),
            n_words,
        )


def _candidates(examples_df: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return features over-represented in toxic texts, with those texts' ``draws`` and the ``clean`` text count."""
    exploded_df = examples_df.select(
        "label", "draw", F.inline(F.arrays_zip("features", "times"))
    )
    is_toxic = F.col("label") == 1
    counts_df = exploded_df.groupBy(F.col("features").alias("feature")).agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    precision = toxic / (toxic + clean + 1)
    evidence = toxic * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    is_confident = (
        (evidence >= CONFIDENT_EVIDENCE)
        & (toxic >= CONFIDENT_ODDS * clean)
        & (toxic >= CONFIDENT_SHARE * n_toxic)
    )
    is_word = F.col("feature").bitwiseAND(_FEATURE_KIND_MASK) >= _WORD_AS_SPELT
    candidates_df = counts_df.filter(
        (toxic >= MIN_SUPPORT) & (precision > base_rate)
    ).withColumn("is_sure", is_confident & is_word)

    tf_weight = F.round(
        F.avg(1 + F.log(F.least("times", F.lit(MAX_EMPHASIS)))), 9
    ).alias("emphasis")
    occurrences_df = exploded_df.filter(is_toxic).join(
        candidates_df, F.col("features") == F.col("feature")
    )
    return occurrences_df.groupBy(candidates_df.columns).agg(
        tf_weight, F.sort_array(F.collect_list("draw")).alias("draws")
    )


class _CueSelector:
    """Greedy forward selection of cues, tracking the probability that each toxic text is still unexplained.

    High-confidence words are selected first. Further cues are added in order of log-likelihood gain, so a
    feature that only co-occurs with true cues has nothing left to explain.
    """

    def __init__(self, toxic_hashes: np.ndarray, n_clean: int) -> None:
        self._draws = np.sort(toxic_hashes)
        self._unexplained = np.ones(len(toxic_hashes))
        self._n_clean = n_clean
        self.cues: dict[int, float] = {}

    @property
    def leak(self) -> float:
        return float(
            (self._unexplained.sum() + 0.5)
            / (self._unexplained.sum() + self._n_clean + 2)
        )

    def run(self, candidates_df: DataFrame) -> None:
        """Select cues until no remaining candidate reaches ``MIN_GAIN``."""
        while True:
            scored_df = candidates_df.withColumn("gain", F.lit(0.0))
            scored_df = scored_df.mapInArrow(self._with_gains, scored_df.schema).filter(
                F.col("gain") >= MIN_GAIN
            )
            top_candidates = (
                scored_df.orderBy(F.desc("gain"), "feature")
                .limit(FEATURES_PER_ROUND)
                .toArrow()
            )
            if not top_candidates.num_rows:
                return
            self._adopt_from(
                top_candidates.sort_by("feature").combine_chunks().to_batches()[0]
            )

    def _with_gains(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("gain").append_column(
                "gain", pa.array(self._weighed(batch)[0])
            )

    def _weighed(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's log-likelihood gain (infinite for a new high-confidence word) and strength."""
        toxic, clean, tf_weight = (
            batch[name].to_numpy() for name in ("toxic", "clean", "emphasis")
        )
        feature_indices = np.repeat(np.arange(len(toxic)), toxic)
        unexplained = self._unexplained[
            np.searchsorted(self._draws, batch["draws"].flatten().to_numpy())
        ]
        coverage = np.bincount(feature_indices, unexplained)
        clean_prob = (1 - self.leak) * unexplained
        strength = 1 / (1 + 1 / toxic + clean / np.maximum(coverage, MIN_EXPLAINED))
        gain = np.bincount(
            feature_indices,
            np.log1p(-clean_prob * (1 - strength[feature_indices]))
            - np.log1p(-clean_prob),
        )
        gain = (
            (gain + clean * np.log1p(-strength))
            * tf_weight
            * (coverage >= MIN_EXPLAINED)
        )
        is_confident = batch["is_sure"].to_numpy(False)
        is_new = ~np.isin(batch["feature"].to_numpy(), list(self.cues))
        gain = np.where(is_new, np.where(is_confident, np.inf, gain.round(6)), 0)
        return gain, np.where(is_confident, toxic / (toxic + clean + 1), strength)

    def _adopt_from(self, batch: pa.RecordBatch) -> None:
        features, (gain, strength) = batch["feature"].to_numpy(), self._weighed(batch)
        # High-confidence words change the other gains so much that all candidates are rescored before selecting more.
        gain_threshold = np.inf if np.isinf(gain).any() else min(MIN_GAIN, gain.max())
        while gain.max() >= gain_threshold:
            # Break ties in favour of the longest cue, which is the least likely to cause false positives.
            best_index = np.lexsort([features & _FEATURE_KIND_MASK, gain])[-1]
            self.cues[int(features[best_index])] = float(strength[best_index])
            self._unexplained[
                np.searchsorted(
                    self._draws, batch["draws"][best_index].values.to_numpy()
                )
            ] *= (1 - strength[best_index])
            gain, strength = self._weighed(batch)


class _EvidenceAccumulator:
    """Sums the evidence, in nats, from a text's strong (``plain``) and weak (``doubtful``) cues. Each counts once."""

    def __init__(self, cues: dict[int, float]) -> None:
        self._cues = np.array(sorted(cues), np.int64)
        strengths = np.array([cues[cue] for cue in sorted(cues)])
        self._nats = -np.log1p(-strengths) * [
            strengths >= PLAIN_STRENGTH,
            strengths < PLAIN_STRENGTH,
        ]
        # Prefilter on the top 16 hash bits, so that nearly all features skip the cue lookup.
        self._has_cue = np.zeros(1 << 16, bool)
        self._has_cue[self._cues >> 48] = True

    def summed(
        self, features: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> Sequence:
        """Return the strong evidence, weak evidence and cue count for each text."""
        possible_hits = np.flatnonzero(self._has_cue[features >> 48])
        hits = possible_hits[np.isin(features[possible_hits], self._cues)]
        hit_texts, hit_cues = np.unique(
            [text_indices[hits], np.searchsorted(self._cues, features[hits])], axis=1
        )
        return *(
            np.bincount(hit_texts, nats[hit_cues], n_texts) for nats in self._nats
        ), np.bincount(hit_texts, minlength=n_texts)

    def __call__(self, features: pa.Array) -> Sequence:
        text_indices = np.repeat(
            np.arange(len(features)), features.value_lengths().to_numpy()
        )
        return self.summed(features.flatten().to_numpy(), text_indices, len(features))


def _clean_probability(
    strong_evidence: np.ndarray,
    weak_evidence: np.ndarray,
    n_words: np.ndarray,
    leak: float,
    trusted_words: float,
) -> np.ndarray:
    """Return P(clean). Chance matches scale with length, so weak evidence is discounted beyond ``trusted_words``."""
    length_discount = np.log(np.maximum(n_words / trusted_words, 1))
    return (1 - leak) * np.exp(
        -strong_evidence - np.maximum(weak_evidence - length_discount, 0)
    )


def _fit_trusted_length(
    examples_df: DataFrame, cues: dict[int, float], leak: float
) -> float:
    """Return the maximum-likelihood length threshold, or infinity if it gains less than ``MIN_LENGTH_GAIN``."""
    output_schema = "plain double, doubtful double, n_cues long"
    evidence_df = with_computed_columns(
        examples_df,
        F.col("features"),
        output_schema,
        lambda: _EvidenceAccumulator(cues),
    ).filter("doubtful > 0")
    table = evidence_df.select("label", "plain", "doubtful", "n_words").toArrow()
    labels, *predictors = (column.to_numpy() for column in table.columns)

    def log_likelihood(length: float) -> float:
        clean_prob = _clean_probability(*predictors, leak, length)
        return math.fsum(
            np.log(
                np.where(labels == 1, 1 - clean_prob, clean_prob).clip(
                    np.finfo(float).tiny
                )
            )
        )

    best_length = max(TRUSTED_LENGTHS.tolist(), key=log_likelihood)
    return (
        best_length
        if log_likelihood(best_length) - log_likelihood(math.inf) >= MIN_LENGTH_GAIN
        else math.inf
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The character language model, each cue's probability, and the noisy-OR ``leak``: the score with no cues.

    Weak cues are discounted in texts longer than ``trusted_words`` words.
    """

    characters: CharacterModel
    cues: dict[int, float]
    leak: float
    trusted_words: float = math.inf


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all of ``docs_df``, and learn cues from up to ``max_examples`` labelled documents.

    ``labels_df`` has two columns: an id and a label (1 for toxic, 0 for clean). Without toxic examples, no cues are learnt.
    """
    char_model = fit_character_model(docs_df, text_col)
    sample_df = sample_labelled_texts(
        docs_df, labels_df, max_examples, id_col, text_col
    )
    output_schema = "features array<long>, times array<long>, n_words long"
    examples_df = with_computed_columns(
        sample_df, F.col("text"), output_schema, lambda: _FeatureExtractor(char_model)
    )
    examples_df = materialise(examples_df.drop("text"), "examples")
    toxic_hashes = (
        examples_df.filter("label = 1").select("draw").toArrow()["draw"].to_numpy()
    )
    n_clean = examples_df.count() - len(toxic_hashes)

    selector = _CueSelector(toxic_hashes, n_clean)
    selector.run(
        materialise(_candidates(examples_df, len(toxic_hashes), n_clean), "candidates")
    )
    return ToxicityModel(
        char_model,
        selector.cues,
        selector.leak,
        _fit_trusted_length(examples_df, selector.cues, selector.leak),
    )


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._features = _FeatureExtractor(model.characters)
        self._evidence = _EvidenceAccumulator(model.cues)

    def __call__(self, texts: pa.Array) -> Sequence:
        features, text_indices, n_words = self._features.found(texts)
        strong_evidence, weak_evidence, n_cues = self._evidence.summed(
            features, text_indices, len(texts)
        )
        return (
            1
            - _clean_probability(
                strong_evidence,
                weak_evidence,
                n_words,
                self._model.leak,
                self._model.trusted_words,
            ),
            n_cues,
        )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``n_cues``, overwriting existing columns with those names. Requires no shuffle.

    Each text is deobfuscated in full and then scored. A null or empty text has no cues and scores the model's leak.
    Rows are scored independently, so duplicate rows get equal scores and empty input gives empty output.
    """
    return with_computed_columns(
        docs_df,
        sanitize_utf8(text_col),
        "toxicity double, n_cues long",
        lambda: _ToxicityScorer(model),
    )
