"""Reject documents that are statistical outliers for their language and source, using only DataFrame functions.

Texts are scanned once and reduced to a few counts before any shuffle. Two fixed rules reject texts that are too
short or too repetitive to evaluate. The rest are scored by their distance from a robust estimate of their group's
distribution, so symbols that are normal in a code source are still flagged in a prose source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.columns import WORD_PATTERN, text_or_empty, split_words
from tallypress.llm.robust_scatter import chi_square_quantile, with_robust_distance
from tallypress.storage.scratch import materialise

NGRAM_SIZE = 3


def _count_characters(char_class: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _sorted_ngrams(words: Column) -> Column:
    """Return the word n-grams with their positions, sorted so that duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - (NGRAM_SIZE - 1), F.lit(0))
    shifted = (
        F.slice(words, offset + 1, n_ngrams).alias(f"word{offset}")
        for offset in range(NGRAM_SIZE)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted,
            F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams).alias("position"),
        )
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the word positions covered by duplicate n-grams. ``ngrams`` must be sorted."""

    def get_duplicate_positions(ngram: Column, index: Column) -> Column:
        next_ngram = F.get(ngrams, index + 1)
        is_duplicate = F.lit(True)
        for offset in reversed(range(NGRAM_SIZE)):
            is_duplicate &= ngram[f"word{offset}"] == next_ngram[f"word{offset}"]
        positions = (
            x["position"] + offset
            for x in (ngram, next_ngram)
            for offset in range(NGRAM_SIZE)
        )
        return F.when(is_duplicate, F.array(*positions))

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(ngrams, get_duplicate_positions)))
        )
    )


def compute_text_statistics(
    docs_df: DataFrame, passthrough_cols: Sequence[Column], text_col: str = "text"
) -> DataFrame:
    """Return ``passthrough_cols`` and exact counts over each full text. All counts are 0 for a null or empty text.

    - ``n_words``: words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters.
    - ``n_nonletters``: non-letter characters in words.
    - ``n_lines``: lines that contain a word.
    - ``n_dup_lines``: such lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by trigrams that occur more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = docs_df.select(
        F.struct(*passthrough_cols).alias("carried"),
        text_or_empty(text_col).alias("text"),
    )
    df = df.withColumn("words", split_words(text)).withColumn(
        "windows", _sorted_ngrams(words)
    )
    df = df.withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters("#*$%&|<>", text),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": _count_characters(r"\p{Lu}", text),
        "n_nonletters": F.length(
            F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D\p{M}]+", "")
        ),
    }
    return df.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _scaled_features() -> list[Column]:
    """Transform the statistics to be roughly normal, scaling each so one unit is a negligible quality difference."""

    def arcsine_transform(numerator_col: str, denominator_col: str) -> Column:
        return F.asin(
            F.sqrt(F.col(numerator_col) / F.greatest(F.col(denominator_col), F.lit(1)))
        )

    return [
        F.log1p("n_words") / 0.75,
        (F.log1p("word_chars") - F.log1p("n_words")) / 0.08,
        arcsine_transform("n_symbols", "word_chars") / 0.04,
        arcsine_transform("n_capitals", "word_chars") / 0.1,
        arcsine_transform("n_nonletters", "word_chars") / 0.1,
        arcsine_transform("n_dup_lines", "n_lines") / 0.2,
        arcsine_transform("n_repeat_words", "n_words") / 0.15,
    ]


def apply_quality_rules(
    docs_df: DataFrame,
    *,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_alarm_rate: float = 1e-4,
    support: float = 0.75,
    prior_texts: float = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag low-quality documents, returning one row per input row.

    The output has ``doc_id``, the :func:`compute_text_statistics` counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null and empty texts) or more than
    ``max_repeat_percent`` percent repeated words. They are excluded from the estimates, have a null distance and
    aren't kept. Any other text is kept unless the tail probability of its distance under a multivariate normal
    distribution is below ``false_alarm_rate``.

    Null languages and sources form their own groups. Each group's estimate is shrunk towards the corpus-wide
    estimate: halfway at ``prior_texts`` distinct texts, and less for larger groups. Duplicates count once in an
    estimate and get identical results. Other columns are ignored, and empty input yields empty output.
    """
    passthrough_cols = [
        F.col(id_col).alias("doc_id"),
        F.to_json(F.struct(F.lit(0), *group_cols)).alias("peers"),
    ]
    stats_df = materialise(
        compute_text_statistics(docs_df, passthrough_cols, text_col), "statistics"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    features = _scaled_features()
    scored_df = with_robust_distance(
        stats_df.withColumn("base_failed", base_failed),
        ["peers"],
        features,
        ~base_failed,
        support=support,
        prior_points=prior_texts,
    )
    max_distance = chi_square_quantile(1 - false_alarm_rate, len(features)) ** 0.5
    return scored_df.withColumn(
        "kept", (F.col("distance") <= max_distance).eqNullSafe(True)
    ).drop("peers")
