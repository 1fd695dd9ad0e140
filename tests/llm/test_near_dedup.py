import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallypress.llm import near_dedup
from tallypress.llm.components import connected_components
from tallypress.llm.groups import with_group_aggregates
from tallypress.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallypress.llm.shingles import Shingler
from tests.builders import to_multiset, create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    no_documents,
    odd_documents,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: list[str], width: int, threshold_pct: int
) -> dict:
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return {
        node: (len(sets[node]), root)
        for node, root in find_connected_components(range(len(texts)), edges).items()
    }


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return words


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each verification pass."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def counting_wrapper(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", counting_wrapper)
    return pair_counts


def test_dense_cluster_and_transitive_chain_match_brute_force(
    spark, configure, compared
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(2)
    base_words, chain_words = ([f"{prefix}{i}" for i in range(90)] for prefix in "ab")
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 7)))
        for _ in range(400)
    ]
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, 2)
        texts.append(" ".join(chain_words))
    texts += [texts[0].upper(), "one two", "One\ttwo", "one", "É", "é"]
    rng.shuffle(texts)

    result_df = find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    assert index_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_near_duplicates(texts, 3, 85)
    assert len(compared) > 1 and sum(compared) < 10 * len(texts)


def test_templated_pages_without_central_document_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_CELL", 4)
    rng = random.Random(20)
    texts = [
        " ".join(f"w{n}-{rng.randrange(4) * (n % 12 == 5)}" for n in range(96))
        for _ in range(200)
    ]
    actual = index_by_doc_id(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85)),
        "n_shingles",
        "component_id",
    )
    assert (
        actual == brute_force_near_duplicates(texts, 3, 85)
        and 20 < len(set(actual.values())) < 180
    )


def test_templated_pages_generate_few_candidate_pairs_per_document(spark, compared):
    choices = np.random.default_rng(21).integers(4, size=(2_000, 20))
    texts = [
        " ".join(f"w{n}-{page[n // 20] * (n % 20 == 10)}" for n in range(400))
        for page in choices
    ]
    actual = index_by_doc_id(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85)),
        "n_shingles",
        "component_id",
    )

    # Each word that differs between two pages changes three of their 398 shingles.
    changed_shingles = 3 * (choices[:, None] != choices).sum(axis=2)
    edges = np.argwhere(
        100 * (398 - changed_shingles) >= 85 * (398 + changed_shingles)
    ).tolist()
    assert actual == {
        node: (398, root)
        for node, root in find_connected_components(range(len(texts)), edges).items()
    }
    assert sum(compared) < 50 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    docs_df = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 80),
            make_text("b", 100),
            make_text("b", 79),
        ],
    )
    assert sorted(index_by_doc_id(drop_near_duplicates(docs_df), "text")) == [0, 2, 3]


def test_find_near_duplicates_handles_edge_cases_and_empty_input(spark):
    docs_df = odd_documents(spark)
    near_duplicate_df = docs_df.filter("doc_id = 6").withColumns(
        {"doc_id": F.lit(7).cast("long"), "text": F.lit(f"{LONG_TEXT} end")}
    )
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        find_near_duplicates(docs_df.union(near_duplicate_df))
    ) == to_multiset([*expected, (7, len(shingles(LONG_TEXT, 5)) + 1, 6, False)])
    assert find_near_duplicates(no_documents(spark)).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    )
    signature_a, signature_b = np.array(
        Shingler(1, 4000).signatures(texts)[2].to_pylist()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.025)


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    actual = dict(
        connected_components(
            create_df(spark, "x long, y long", [*edges, (None, 3)])
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    result_df = with_group_aggregates(
        spark.range(5, 4005).withColumn("key", F.lit(1)),
        ["key"],
        "id",
        low=(F.min, F.col("id")),
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "low").count().collect()
    )
    assert {row.low for row in partition_counts} == {5} and max(
        row["count"] for row in partition_counts
    ) < 1400
