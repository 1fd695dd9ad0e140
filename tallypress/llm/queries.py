"""Queries that run each corpus operator on a full table and reduce its output to metrics and digests.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.llm.alignment import TokenizerPair, align_tokens
from tallypress.llm.bpe import Vocabulary, encode_texts
from tallypress.llm.columns import text_or_empty, word_count
from tallypress.llm.exact_dedup import find_exact_duplicates
from tallypress.llm.examples import (
    SequenceLimits,
    chunk_examples,
    documents_to_examples,
)
from tallypress.llm.hard_negatives import mine_hard_negatives
from tallypress.llm.licenses import scan_licenses
from tallypress.llm.line_dedup import drop_common_lines
from tallypress.llm.main_text import extract_main_text, fit_block_labeller
from tallypress.llm.mixing import assign_cyclic_weights, plan_mix
from tallypress.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tallypress.llm.packing import pack_chunks
from tallypress.llm.quality_classifier import fit_quality_model, score_quality
from tallypress.llm.quality_rules import apply_quality_rules
from tallypress.llm.token_links import count_links, score_links
from tallypress.llm.toxicity import fit_toxicity_model, score_toxicity
from tallypress.storage.scratch import materialise

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
PACKING_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of ids that are held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def is_anchor() -> Column:
    """Return a predicate for the anchor embeddings used in hard negative mining: every hundredth id."""
    return F.col("vec_id") % 100 == 0


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and the given label column for the training split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", label)
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Read the byte-level BPE vocabulary from the tokenizer directory."""
    return Vocabulary.read(tokenizer_file(VOCABULARY_FILE, tokenizer_dir))


def _to_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and the most restrictive category of terms among them."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("licenses").cast("long").alias("n_licenses"),
        "terms",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        "n_unmatched",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = materialise(
        docs_df.select(
            "doc_id", "source", word_count(text_or_empty("text")).alias("size")
        ),
        "word-counts",
    )
    mix_df = plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        F.col("size"),
        max_epochs=3,
    ).assign(sizes_df)
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    flagged_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, after normalising obfuscated words."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs_df, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(
        score_toxicity(docs_df, model), "toxicity", TOXICITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, marking the largest id as the one to keep."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_block_labeller(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded bytes."""
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(),
        packed=True,
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, returning line counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_chars=1
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the expected fraction of its text that is in good lines."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs_df, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs_df, model), "quality", QUALITY_THRESHOLD)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 2,048-token sequences, returning each chunk's sequence id and offset."""
    examples_df = documents_to_examples(read_table(spark, data_dir, "documents"))
    chunks_df = chunk_examples(
        examples_df, tokenizer_file(PACKING_FILE), END_OF_DOCUMENT, SEQUENCE_LIMITS
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids", "loss_mask"
    )
    return pack_chunks(checksums_df, SEQUENCE_LIMITS).selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in each document, and score the links by their corpus frequency."""
    tokenizers = TokenizerPair.read(*map(tokenizer_file, ALIGNMENT_TOKENIZER_FILES))
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned_df = (
        align_tokens(texts_df, tokenizers, spelt_out=True)
        .withColumn("groups", digest)
        .drop("text")
    )
    materialised_df = materialise(aligned_df, "alignments", bulky=True)
    scored_df = score_links(materialised_df, count_links(materialised_df))
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored_df.select(
        "doc_id", *count_cols, F.col("groups").alias("groups_sha256")
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each anchor's hard negatives: embeddings with other labels that score almost as high as its positives."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())
