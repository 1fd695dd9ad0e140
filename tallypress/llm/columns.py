"""Text column expressions, and helpers for safely adding columns to a DataFrame with an arbitrary schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.evaluation import unique_column_name

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by :func:`split_words`."""
    return F.size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, uppercase, uppercase.lower())
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp = unique_column_name(df, "record")
    nested_df = df.withColumn(tmp, struct_col)
    return nested_df.withColumns(
        {field: F.col(tmp)[field] for field in nested_df.schema[tmp].dataType.names}
    ).drop(tmp)
