"""Pre-filter rows by key so that only possible matches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.evaluation import unique_column_name
from tallypress.storage.scratch import materialise

# Maximum bitmap size in rows of two longs (67 million bits), which caps the broadcast at about 40 MB.
BITMAP_WORDS = 1 << 20


class KeyBitmapFilter:
    """A fixed-size, single-hash Bloom filter that rules out non-matching rows without a shuffle.

    There are no false negatives, but false positives grow with the number of keys, so an exact match
    must follow. The filter only keeps definite non-matches out of that step's shuffle.
    """

    def __init__(
        self, keys_df: DataFrame, key: Column, num_words: int = BITMAP_WORDS
    ) -> None:
        self._words = num_words
        word_index, bit_mask = self._place(key)
        self._bitmap = materialise(
            keys_df.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            ),
            "sieve",
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(self._words)), bit_mask

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. ``key`` must have the same type as the filter's keys."""
        key_col, word_col, bits_col = (
            unique_column_name(df, prefix) for prefix in ("key", "word", "bits")
        )
        word_index, bit_mask = self._place(F.col(key_col))
        bitmap_df = F.broadcast(self._bitmap.toDF(word_col, bits_col))
        probed_df = df.withColumn(key_col, key).join(
            bitmap_df, word_index == F.col(word_col), "left"
        )
        might_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
        return probed_df.filter(might_match).drop(
            key_col, word_col, bits_col
        ), probed_df.filter(~might_match).drop(key_col, word_col, bits_col)
