"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import create_df

SCHEMA = "doc_id long, text string, lang string, source string"

WORDS = """
    the a of and in to is was with from river garden window morning letter market winter bridge teacher station
    yellow quiet little narrow bright carried opened followed painted visited slowly often never between under
    people village evening harbour kitchen mountain story music bread paper green wooden friendly walked found
""".split()

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    digest content salt row rank count size bucket draw id other position line lines words kept toxicity quality
    target copies weight token_ids n_tokens decoded licenses terms sentence_ids distance n_blocks
    _record _key _word _bits _plan _row _salt _bucket _ways _other_0 _sequence with.dot
""".split()


def generate_sentence(rng: random.Random, num_words: int = 10) -> str:
    return " ".join(rng.choices(WORDS, k=num_words)).capitalize() + "."


def generate_text(rng: random.Random, lines: int = 4) -> str:
    def generate_line() -> str:
        return " ".join(
            generate_sentence(rng, rng.randint(6, 14)) for _ in range(rng.randint(2, 3))
        )

    return "\n".join(generate_line() for _ in range(lines))


def documents(spark, texts: list, source: str = "web") -> DataFrame:
    """Create one document per text, with sequential ``doc_id`` values starting at 0."""
    return create_df(
        spark,
        SCHEMA,
        [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)],
    )


LONG_TEXT = generate_text(random.Random(0), lines=4000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "Twice the same row.", "en", "web"),
    (4, "Twice the same row.", "en", "web"),
    (None, "A row without an id.", None, "web"),
    (5, "İ \U0001f33f e\u0301 \x00 \u00a0\u2028 日本", "ja", "books"),
    (6, LONG_TEXT, "en", "books"),
]


def odd_documents(spark) -> DataFrame:
    """Return :data:`EDGE_CASE_ROWS` plus a column for each conflicting name, with that name as its value."""
    return create_df(spark, SCHEMA, EDGE_CASE_ROWS).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def no_documents(spark) -> DataFrame:
    return create_df(spark, SCHEMA, [])


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to the given column's value, or to a tuple of values for multiple columns."""
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in df.select("doc_id", *columns).collect()
    }
