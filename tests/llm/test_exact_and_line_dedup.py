import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallypress.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tallypress.llm.line_dedup import drop_common_lines
from tests.builders import to_multiset, create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SCHEMA,
    index_by_doc_id,
    documents,
    no_documents,
    odd_documents,
)


@pytest.mark.parametrize(
    "digest", [sha256, F.length], ids=["sound digest", "colliding digest"]
)
def test_exact_dedup_matches_python_reference(spark, configure, digest):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    texts = [
        rng.choice(["hot", str(rng.randrange(200)), "x" * rng.randrange(90)])
        for _ in range(400)
    ]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    docs_df = documents(spark, texts)
    actual = index_by_doc_id(
        find_exact_duplicates(docs_df, digest=digest, salts=3),
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == {
        doc_id: (
            max_id_by_text[text],
            group_sizes[text],
            max_id_by_text[text] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    }
    assert to_multiset(
        drop_exact_duplicates(docs_df, digest=digest, salts=3), "text", "doc_id"
    ) == to_multiset(list(max_id_by_text.items()))


def test_exact_dedup_compares_normalised_text_and_preserves_original(spark):
    assert index_by_doc_id(
        drop_exact_duplicates(
            documents(spark, ["oak", "ash", "OAK"]), normalise=F.lower
        ),
        "text",
    ) == {1: "ash", 2: "OAK"}


def test_exact_dedup_handles_edge_case_rows(spark):
    docs_df = odd_documents(spark)
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (4, 4, 2, True),
        (4, 4, 2, True),
        (None, None, 1, True),
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 6)]
    assert to_multiset(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == to_multiset(expected)
    assert to_multiset(drop_exact_duplicates(docs_df)) == to_multiset(
        [row for row in to_multiset(docs_df) if row[0] != 1]
    )
    assert (
        find_exact_duplicates(no_documents(spark)).collect()
        == drop_exact_duplicates(no_documents(spark)).collect()
        == []
    )


def test_line_dedup_drops_all_occurrences_and_preserves_line_order(spark):
    texts = [
        "z\nMenu\n\na\n menu\t",
        "MENU\r\n\nÉ\nrare\nrare\nrare",
        "menu",
        "\n\u00a0menu\né\nrare",
        "é\n",
    ]
    assert index_by_doc_id(
        drop_common_lines(documents(spark, texts), min_documents=3),
        "text",
        "n_lines",
        "n_dropped",
    ) == {
        0: ("z\n\na", 5, 2),
        1: ("\nÉ\nrare\nrare\nrare", 6, 1),
        2: ("", 1, 1),
        3: (texts[3], 4, 0),
        4: ("é\n", 2, 0),
    }


@pytest.mark.parametrize(("min_documents", "min_chars"), [(10, 1), (4, 3)])
def test_line_dedup_matches_python_reference(spark, min_documents, min_chars):
    rng = random.Random(22)
    alphabet = ["a", "A", "b", "É", "é", " ", "\t", "\r", "\u00a0", "\n", "\n", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)]

    def normalise_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_frequencies = Counter(
        key for text in texts for key in {*map(normalise_line, text.split("\n"))}
    )
    common_lines = {
        key
        for key, count in doc_frequencies.items()
        if count >= min_documents and len(key) >= min_chars
    }
    expected = {}
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        retained_lines = [
            line for line in lines if normalise_line(line) not in common_lines
        ]
        expected[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    cleaned_df = drop_common_lines(
        documents(spark, texts), min_documents=min_documents, min_chars=min_chars
    )
    assert (
        index_by_doc_id(cleaned_df, "text", "n_lines", "n_dropped") == expected
        and 0 < len(common_lines) < len(doc_frequencies) - 1
    )


def test_line_dedup_tracks_positions_per_row_for_null_and_duplicate_ids(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (None, "ad\na"),
        (None, "b\nad"),
        (7, "ad\nc"),
        (7, "d\nad"),
        (8, "ad\nkept\n" * 20_000),
    ]
    cleaned_df = drop_common_lines(
        create_df(spark, SCHEMA, [(*row, None, None) for row in rows]), min_documents=5
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(
        [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (8, "kept\n" * 20_000)]
    )


def test_line_dedup_handles_edge_case_rows(spark):
    cleaned_rows = to_multiset(drop_common_lines(odd_documents(spark), min_documents=2))
    assert cleaned_rows == to_multiset(
        [
            (doc_id, text or "", (text or "").count("\n") + 1, 0)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ]
    )
    assert (6, LONG_TEXT, 4000, 0) in cleaned_rows
    assert drop_common_lines(no_documents(spark)).collect() == []
