"""End-to-end tests for the corpus queries and pipeline on full tables."""

import hashlib
import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from tallypress.llm import plain_sql, queries
from tallypress.storage.scratch import materialise
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, no_documents, odd_documents

QUERIES = """
    near_copies quality_outliers toxicity_scores quality_scores source_mix exact_copies common_lines
    page_texts token_round_trip license_scan
""".split()


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    """Register the input tables and all job results in DuckDB. The jobs are small, so they run concurrently."""
    jobs = {"pipeline": corpus_pipeline.run} | {
        name: getattr(queries, name) for name in QUERIES
    }
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.register(name, queries.read_table(spark, medium_dir, name).toArrow())
    with ThreadPoolExecutor(4) as pool:
        for name, result in zip(
            jobs, pool.map(lambda job: job(spark, medium_dir).toArrow(), jobs.values())
        ):
            connection.register(name, result)
    return connection


def value(connection, query: str):
    return connection.sql(query).fetchall()[0][0]


@pytest.mark.parametrize("name", ["exact_copies", "common_lines", "near_copies"])
def test_query_matches_reference_sql(tables, name):
    assert_same_rows(
        tables, tables.table(name).to_arrow_table(), plain_sql.get_query_sql(name)
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"page_texts"}))
def test_query_has_one_row_per_document(tables, name):
    assert_same_rows(
        tables,
        tables.sql(f"SELECT doc_id FROM {name}").to_arrow_table(),
        "SELECT doc_id FROM documents",
    )


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [("toxicity_scores", "toxic", 0.85), ("quality_scores", "quality", 0.97)],
)
def test_balanced_accuracy_on_held_out_labels(tables, name, label, least):
    recall_sql = f"SELECT avg((predicted = {label})::INT) AS hits FROM {name} JOIN labels USING (doc_id) WHERE held_out"
    assert (
        value(tables, f"SELECT avg(hits) FROM ({recall_sql} GROUP BY {label})") >= least
    )


def test_training_labels_exclude_held_out_documents(spark, medium_dir, tables):
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, medium_dir, "toxic").collect()
    }
    held_out_ids = {
        doc_id
        for (doc_id,) in tables.sql(
            "SELECT doc_id FROM toxicity_scores WHERE held_out"
        ).fetchall()
    }
    assert training_ids and held_out_ids and not training_ids & held_out_ids


def test_quality_rules_match_labels_when_base_checks_pass(tables):
    from_clause = "quality_outliers JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert (
        value(tables, f"SELECT avg((kept = (quality = 1))::INT) FROM {from_clause}")
        > 0.99
    )


def test_license_scan_flags_exactly_the_documents_with_a_notice(tables):
    has_notice = (
        "regexp_matches(text, '(Licensed|licensed|Released) under|All rights reserved')"
    )
    assert value(
        tables,
        f"SELECT bool_and({has_notice} = (n_licenses > 0)) FROM license_scan JOIN documents USING (doc_id)",
    )


def test_each_source_is_within_half_a_document_of_target(tables):
    within_tolerance = "abs(sum(taken) - max(target)) <= max(size) / 2 + 1 AND bool_and(taken <= 3 * size)"
    assert value(
        tables,
        f"SELECT bool_and(near) FROM (SELECT {within_tolerance} AS near FROM source_mix GROUP BY source)",
    )


def test_tokens_decode_to_original_text(tables):
    for text, digest in tables.sql(
        "SELECT text, decoded_sha256 FROM token_round_trip NATURAL JOIN documents"
    ).fetchall():
        assert hashlib.sha256(text.encode()).hexdigest() == digest


def test_extracted_text_matches_article_element(tables):
    for page_html, text in tables.sql(
        "SELECT html, text FROM pages LEFT JOIN page_texts USING (page_id)"
    ).fetchall():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_pipeline_removes_duplicate_and_toxic_documents_from_mix(tables):
    output_docs = "(SELECT DISTINCT doc_id FROM pipeline) JOIN documents USING (doc_id)"
    assert value(
        tables,
        f"SELECT count(*) = count(DISTINCT text) AND count(*) > 400 FROM {output_docs}",
    )
    assert (
        value(
            tables,
            f"SELECT max(predicted) FROM {output_docs} JOIN toxicity_scores USING (doc_id)",
        )
        == 0
    )
    assert value(
        tables, "SELECT bool_and(lossless AND len(token_ids) = n_tokens) FROM pipeline"
    )
    assert value(
        tables,
        "SELECT max(copies) FROM (SELECT count(*) AS copies FROM pipeline GROUP BY doc_id)",
    ) in (2, 3)


@pytest.mark.parametrize(
    ("start", "expected"),
    [(odd_documents, {2: 3, 4: 3, None: 3, 6: 1}), (no_documents, {})],
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, tmp_path, start, expected):
    create_df(spark, "doc_id long, toxic int", [(4, 0), (1, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = start(spark)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)), "stage")
    passthrough_dtypes = [
        column
        for column in input_dtypes
        if column[0] not in ("text", "token_ids", "n_tokens")
    ]
    assert docs_df.dtypes == [
        *passthrough_dtypes,
        ("token_ids", "array<int>"),
        ("n_tokens", "bigint"),
        ("lossless", "boolean"),
    ]
    rows = docs_df.drop("token_ids", "n_tokens").collect()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name in row
    )
    assert (
        all(row.lossless for row in rows)
        and Counter(row.doc_id for row in rows if row.doc_id != 5) == expected
    )
