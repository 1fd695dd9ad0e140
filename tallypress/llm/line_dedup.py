"""Remove boilerplate lines shared by many documents, such as menus and notices, using only DataFrame functions.

Lines are counted as 128-bit hashes with their positions. Each document's text is shuffled only once, to join
it with the list of positions to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.columns import WHITE_SPACE, ascii_lower, text_or_empty
from tallypress.operators.joins import join_lookup, equi_join
from tallypress.storage.scratch import materialise

# The key includes the text hash so that null or duplicate ids can't mix up line positions between documents.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    return stripped.select(
        *_DOCUMENT_KEY,
        "position",
        F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Drop common lines, returning ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lower-casing
    A to Z. If a normalised line has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents, every occurrence is removed. Other lines are kept unchanged and in order.

    A null or empty text counts as one empty line. Rows with the same id (null included) and text count as one
    document, but every input row gets an output row. Other columns are ignored. Empty input gives empty output.
    """
    keyed_docs = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    keyed_docs = keyed_docs.withColumn("text_hash", F.xxhash64("text"))
    lines = materialise(_hash_lines(keyed_docs, min_chars), "lines")

    # Both aggregations combine map-side, and the first also partitions by document, so very common lines cause no skew.
    doc_frequencies = (
        lines.select("line_hash", *_DOCUMENT_KEY)
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    common_hashes = doc_frequencies.filter(F.col("count") >= min_documents).select(
        "line_hash"
    )
    dropped_lines = join_lookup(lines, common_hashes, ["line_hash"], "left_semi")
    dropped_positions = dropped_lines.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("position").alias("lost")
    )

    joined = equi_join(
        keyed_docs, dropped_positions, _DOCUMENT_KEY, "left", nulls_match=True
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("lost", F.array().cast("array<int>")).alias("lost"),
    )
    return joined.select(
        "doc_id",
        _remove_lines(F.col("lines"), F.col("lost")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("lost").cast("long").alias("n_dropped"),
    )
