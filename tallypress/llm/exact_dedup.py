"""Skew-resistant exact deduplication using salted aggregation and built-in DataFrame functions only.

Duplicates are aggregated in three stages: within each input partition, by digest and salt, and across
salts. The full content is part of the grouping key at every stage, so a hash collision never merges two
different texts. Even a text that makes up a third of the table reaches its final task as one row per salt.

An initial pass over the digests alone finds those that occur more than once. Texts with any other digest
are unique and skip the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.llm.columns import text_or_empty
from tallypress.operators.joins import join_lookup
from tallypress.operators.sieve import KeyBitmapFilter
from tallypress.storage.scratch import materialise

NUM_SALTS = 64

ColumnTransform = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(content, 256))


def unchanged(text: Column) -> Column:
    """Return the text without normalisation, so that only identical texts match."""
    return text


def _find_duplicate_digests(digests: DataFrame) -> KeyBitmapFilter:
    return KeyBitmapFilter(
        digests.groupBy("digest").count().filter("count > 1"), F.col("digest")
    )


def _aggregate_duplicates(df: DataFrame, salts: int, *agg_exprs: Column) -> DataFrame:
    """Return one row per distinct ``content``, with its ``group_size`` and the results of ``agg_exprs``.

    The salt is constant within an input partition, so the first aggregation's map-side combine is the
    partition-local stage. ``agg_exprs`` are reapplied to their own output and must preserve column names.
    """
    salted_df = df.withColumns(
        {"salt": F.spark_partition_id() % salts, "group_size": F.lit(1)}
    )
    aggregates = (F.sum("group_size").alias("group_size"), *agg_exprs)
    partial_df = salted_df.groupBy("digest", "salt", "content").agg(*aggregates)
    return (
        partial_df.repartition("digest").groupBy("digest", "content").agg(*aggregates)
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: ColumnTransform = unchanged,
    digest: ColumnTransform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Among texts that are equal after ``normalise``, the largest id is kept. Null and empty texts are equal.
    Every row counts towards ``group_size``, and repeats of the retained row are all marked as kept.
    Null ids rank lowest. Other columns are ignored, and empty input gives empty output.
    """
    df = docs.select(
        F.col(id_col).alias("doc_id"),
        normalise(text_or_empty(text_col)).alias("content"),
    )
    df = df.withColumn("digest", digest(F.col("content")))
    doc_digests = materialise(df.drop("content"), "digests")
    candidates, _ = _find_duplicate_digests(doc_digests).split(df, F.col("digest"))

    groups = _aggregate_duplicates(
        candidates.withColumnRenamed("doc_id", "keep_id"),
        salts,
        F.max("keep_id").alias("keep_id"),
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialise(
        groups.withColumn("content", F.when(has_collision, F.col("content"))), "copies"
    )

    # A digest that maps to a single text is a sufficient join key. Only hash collisions need a join on content.
    non_colliding = groups.filter("content IS NULL").drop("content")
    colliding = groups.filter("content IS NOT NULL")
    joined_df = join_lookup(doc_digests, non_colliding, ["digest"], "left")
    if not colliding.isEmpty():
        by_content = join_lookup(candidates, colliding, ["digest", "content"]).drop(
            "content"
        )
        joined_df = join_lookup(
            joined_df, colliding.select("digest"), ["digest"], "left_anti"
        ).unionByName(by_content)

    keep_id = F.coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: ColumnTransform = unchanged,
    digest: ColumnTransform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Keep exactly one full row per distinct text, matching the ``keep_id`` from :func:`find_exact_duplicates`.

    The retained row is carried through the aggregation, which avoids a join back to the input. Ties on
    the id are broken by a hash of all columns, so the result is deterministic.
    """
    content = normalise(text_or_empty(text_col))
    candidates, unique_df = _find_duplicate_digests(
        docs.select(digest(content).alias("digest"))
    ).split(docs, digest(content))
    # If normalisation leaves the text unchanged, omit it from the payload so it is only shuffled once, as the key.
    is_unchanged = F.col(text_col).eqNullSafe(content)
    payload = F.struct("*").withField(text_col, F.when(~is_unchanged, F.col(text_col)))
    keyed_df = candidates.select(
        digest(content).alias("digest"),
        content.alias("content"),
        F.struct(
            F.col(id_col).alias("id"), F.xxhash64(F.to_json(F.struct("*"))).alias("tie")
        ).alias("rank"),
        F.struct(payload.alias("row"), is_unchanged.alias("is_content")).alias(
            "winner"
        ),
    )
    deduped_df = _aggregate_duplicates(
        keyed_df,
        salts,
        F.max_by("winner", "rank").alias("winner"),
        F.max("rank").alias("rank"),
    )
    text = F.when(F.col("winner.is_content"), F.col("content")).otherwise(
        F.col("winner.row")[text_col]
    )
    return unique_df.union(
        deduped_df.select(
            F.col("winner.row").withField(text_col, text).alias("row")
        ).select("row.*")
    )
