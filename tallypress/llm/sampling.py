"""Bounded-size samples for model fitting. Sampling depends only on the ids, so it is deterministic across reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import sanitize_utf8
from tallypress.storage.scratch import materialise

_HASH_RANGE = 1 << 52


def sample_by_lowest_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``id`` hash, with a broadcast hint.

    ``df`` should be narrow. Rows are prefiltered by hash so that only likely candidates are sorted.
    """
    hashed_df = materialise(
        df.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE))), "draws"
    )
    fraction = min(1.0, (2 * limit + 100) / max(hashed_df.count(), 1))
    return F.broadcast(
        hashed_df.filter(F.col("draw") < int(fraction * _HASH_RANGE))
        .orderBy("draw", "id")
        .limit(limit)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, limit: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``limit`` labelled documents, deduplicated by text.

    ``labels_df`` has two columns: an id and a 0/1 label. Rows with a null in either, or with no matching
    document, are ignored. A text with conflicting labels is labelled 1.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    label = F.max((F.col("label").cast("int") > 0).cast("int")).alias("label")
    matched_df = (
        labels_df.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(label)
        .join(texts_df.select("id").distinct(), "id")
    )
    return (
        texts_df.join(sample_by_lowest_hash(matched_df, limit), "id")
        .groupBy("text")
        .agg(F.min("draw").alias("draw"), label)
    )
