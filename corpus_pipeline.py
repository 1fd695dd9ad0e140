"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Every stage treats null text as empty, never truncates text, passes other columns through
regardless of name (except the three that the last stage writes), and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.llm.batches import sanitize_utf8
from tallypress.llm.bpe import encode_texts
from tallypress.llm.columns import text_or_empty, word_count
from tallypress.llm.exact_dedup import drop_exact_duplicates
from tallypress.llm.mixing import assign_cyclic_weights, plan_mix
from tallypress.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tallypress.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    read_vocabulary,
    read_training_labels,
)
from tallypress.llm.toxicity import fit_toxicity_model, score_toxicity
from tallypress.storage.scratch import materialise_step


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``data_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity_model(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("row")), model, text_col="row.text"
    )
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping a single copy of the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% similarity on five-word shingles).

    Rows with blank text or a null id are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows, for up to three epochs, so that each source's share of words matches its weight.

    A null source is treated as a source of its own.
    """
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count(text_or_empty("text")),
        max_epochs=3,
    ).take(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Existing columns with these three names are overwritten.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    lossless = (F.col("decoded") == sanitize_utf8("text").cast("binary")).alias(
        "lossless"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("text", "token_ids", "n_tokens", "lossless").columns
    ]
    return encode_texts(packed_df, read_vocabulary(), round_trip=True).select(
        *passthrough_cols, "token_ids", "n_tokens", lossless
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
