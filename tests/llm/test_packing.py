"""Test tokenisation, chunking and packing against the tokenizer and a reference packing implementation."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tallypress.llm import queries
from tallypress.llm.conversations import chunk_conversations, split_into_sections
from tallypress.llm.examples import (
    SequenceLimits,
    chunk_examples,
    documents_to_examples,
    make_example_part,
)
from tallypress.llm.packing import assemble_sequences, pack_chunks, bin_pack
from tests.builders import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_sentence,
)

EOD_TOKEN = queries.END_OF_DOCUMENT
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.PACKING_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOD_TOKEN,
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def assert_valid_packing(rows: list, limits: SequenceLimits) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        assert (
            sum(row.length for row in chunks) <= limits.tokens
            and len(chunks) <= limits.segments
        )
        assert (
            sum(row.asDict().get("loss_tokens", 0) for row in chunks)
            <= limits.loss_tokens
        )
    return len(sequences)


def reference_pack_sequences(
    lengths: list[int], loss_counts: list[int], limits: SequenceLimits
) -> dict[int, tuple[int, int]]:
    capacity = astuple(limits)
    demands = [
        [Fraction(*pair) for pair in zip((n, 1, loss), capacity)]
        for n, loss in zip(lengths, loss_counts)
    ]
    weights = [sum(column) for column in zip(*demands)]
    pending = sorted(range(len(lengths)), key=lambda chunk: demands[chunk])
    placements = {}
    sequence_id = 0
    while pending:
        remaining = [Fraction(1)] * 3
        while candidates := [
            chunk
            for chunk in pending
            if all(d <= r for d, r in zip(demands[chunk], remaining))
        ]:
            best = max(
                candidates,
                key=lambda chunk: sum(
                    w * d * r for w, d, r in zip(weights, demands[chunk], remaining)
                ),
            )
            placements[best] = sequence_id, int((1 - remaining[0]) * limits.tokens)
            remaining = [r - d for r, d in zip(remaining, demands[best])]
            pending.remove(best)
        sequence_id += 1
    return placements


@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(97, 50, 97), SequenceLimits(97, 3, 97), SequenceLimits(101, 6, 41)],
)
def test_bin_pack_matches_reference_implementation(limits):
    rng = random.Random(limits.segments)
    lengths = [rng.randint(1, 60) for _ in range(150)]
    loss_counts = [
        rng.randint(0, min(length, limits.loss_tokens)) for length in lengths
    ]
    sequence_ids, offsets = bin_pack(np.array(lengths), np.array(loss_counts), limits)
    assert dict(
        enumerate(zip(sequence_ids.tolist(), offsets.tolist()))
    ) == reference_pack_sequences(lengths, loss_counts, limits)


def test_bin_pack_balances_loss_tokens_and_rejects_invalid_input():
    sequence_ids, _ = bin_pack(
        np.array([50] * 20), np.array([45] * 10 + [5] * 10), SequenceLimits(100, 8, 50)
    )
    assert sorted(sequence_ids[:10]) == sorted(sequence_ids[10:]) == list(range(10))
    with pytest.raises(ValueError, match="too large"):
        bin_pack(np.array([60]), np.array([51]), SequenceLimits(100, 8, 50))
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_token_ids_match_whole_text_encoding(spark, path, encode):
    # Synthetic texts built from characters that could break normalisation, splitting or separator handling.
    rng = random.Random(1)
    alphabet = [
        *"aBΣς İe\u0301'sd1.\t\n\x0b\x0c\r\x01\x1c\x85\xa0\u2028\u3000日🌿\0",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(400)]
    chunks = chunk_examples(
        documents_to_examples(documents(spark, texts)),
        path,
        EOD_TOKEN,
        SequenceLimits(),
    ).collect()
    assert {row.example_id: unpack_token_ids(row.token_ids) for row in chunks} == dict(
        enumerate(map(encode, texts))
    )


@pytest.mark.parametrize("change", ["none", "keeps case", "has an added word"])
def test_simple_word_token_ids_match_across_tokenizer_configs(
    spark, path, tmp_path, change
):
    tokenizer = Tokenizer.from_file(path)
    modified_path = str(tmp_path / "tokenizer.json")
    rng = random.Random(3)
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "has an added word":
        tokenizer.add_tokens(["ingthe"])
    tokenizer.save(modified_path)
    fragments = [
        "the",
        "The",
        "ING",
        "ing",
        "q",
        "Z",
        "é",
        "'s",
        "7",
        *".,;:!?",
        *" " * 5,
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 10)]

    examples_df = documents_to_examples(
        create_df(spark, "doc_id long, text string", list(enumerate(texts)))
    )
    actual = {
        row.example_id: unpack_token_ids(row.token_ids)
        for row in chunk_examples(
            examples_df, modified_path, EOD_TOKEN, SequenceLimits()
        ).collect()
    }
    assert actual == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, EOD_TOKEN]
        for n, text in enumerate(texts)
    }


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        chunk_examples(
            documents_to_examples(no_documents(spark)),
            queries.tokenizer_file("byte_bpe_50k.json"),
            0,
            SequenceLimits(),
        )


def test_packed_conversations_round_trip_with_loss_masks(spark, path, encode):
    # Synthetic chat turns.
    rng = random.Random(2)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=30)
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            generate_sentence(rng, rng.randint(1, 25)),
        )
        for conv_id in range(120)
        for turn in range(rng.randint(1, 6))
    ]
    turns += [(500, None, None, None), (500, 0, "assistant", "")]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [*turns, turns[0], (None, 0, "user", "Hi")]
    )
    packed_df = pack_chunks(
        chunk_conversations(turns_df, path, EOD_TOKEN, limits), limits, shard_pieces=60
    )
    assert_valid_packing(packed_df.collect(), limits)

    actual = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, limits, pad_id=7).collect():
        tokens = list(
            zip(unpack_token_ids(sequence.token_ids), sequence.loss_mask, strict=True)
        )
        assert len(tokens) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else limits.tokens
        )
        for segment in sequence.segments:
            actual[segment.example_id][segment.start], tokens = (
                tokens[: segment.length],
                tokens[segment.length :],
            )
        assert set(tokens) <= {(7, 0)}
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in encode(text)]
    assert {
        key: [t for start in sorted(chunks) for t in chunks[start]]
        for key, chunks in actual.items()
    } == expected
    for key, tokens in expected.items():
        fits_one_sequence = (
            len(tokens) <= limits.tokens
            and sum(loss for _, loss in tokens) <= limits.loss_tokens
        )
        assert fits_one_sequence == (len(actual[key]) == 1)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_splitting_into_sections_preserves_tokens_and_order(
    spark, path, configure, broadcast_bytes
):
    # Synthetic conversations: a long one, one with duplicate and null turn numbers, and a short one with large gaps.
    rng = random.Random(3)
    turn_numbers = {
        1: range(-20, 100),
        2: [None] * 30 + [5] * 40 + [6, 900],
        3: [0, 1000, 2000],
    }
    roles = ["user", "assistant"]
    turns = [
        (conv_id, turn, rng.choice(roles), generate_sentence(rng, 6))
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    conflicting_columns = dict.fromkeys(
        ["conversation", "part", "stretch", "draw", "size", "start"], F.lit("other")
    )
    turns_df = create_df(spark, TURNS_SCHEMA, turns + turns[::9]).withColumns(
        conflicting_columns
    )
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)

    def reassemble_tokens(chunks: list) -> dict:
        tokens_by_example = defaultdict(list)
        for chunk in sorted(chunks, key=lambda chunk: chunk.start):
            assert chunk.start == len(tokens_by_example[chunk.example_id])
            tokens_by_example[chunk.example_id] += zip(
                unpack_token_ids(chunk.token_ids), chunk.loss_mask, strict=True
            )
        assert all(
            chunk.example_tokens == len(tokens_by_example[chunk.example_id])
            for chunk in chunks
        )
        return tokens_by_example

    unsplit_chunks, split_chunks = (
        chunk_conversations(
            turns_df, path, EOD_TOKEN, SequenceLimits(), section_turns=size
        ).collect()
        for size in (999, 8)
    )
    assert reassemble_tokens(split_chunks) == reassemble_tokens(unsplit_chunks)
    chunk_counts = Counter(chunk.example_id for chunk in split_chunks)
    assert chunk_counts[1] >= 15 and chunk_counts[2] >= 9 and chunk_counts[3] == 1


def test_section_size_is_bounded_for_skewed_turns(spark, path):
    turn_col = F.expr("CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END").alias("turn")
    texts_df = spark.range(6000).withColumn("text", F.col("id").cast("string"))
    turns_df = texts_df.select(
        F.lit(0).alias("conversation"),
        turn_col,
        make_example_part("text", F.lit(True)).alias("part"),
    )
    max_section_size, total_turns = (
        split_into_sections(turns_df, 50)
        .agg(F.max(F.size("parts")), F.sum(F.size("parts")))
        .first()
    )
    assert max_section_size < 100 and total_turns == 6000
    assert (
        chunk_conversations(
            create_df(spark, TURNS_SCHEMA, []), path, EOD_TOKEN, SequenceLimits()
        ).collect()
        == []
    )


def test_packing_handles_edge_cases_and_empty_input(spark, path, encode):
    def pack_documents(docs_df):
        chunks_df = chunk_examples(
            documents_to_examples(docs_df), path, EOD_TOKEN, SequenceLimits()
        )
        extra_columns = {
            name: F.lit(name)
            for name in ("shard", "draw", "piece", "count", "offset", "with.dot")
        }
        return pack_chunks(
            chunks_df.withColumns(extra_columns), SequenceLimits()
        ).collect()

    rows = pack_documents(odd_documents(spark))
    expected = Counter()
    actual = Counter()
    assert_valid_packing(rows, SequenceLimits())
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected.update((doc_id, *token) for token in enumerate(encode(text)))
    for row in rows:
        actual.update(
            (row.example_id, *token)
            for token in enumerate(unpack_token_ids(row.token_ids), row.start)
        )
    assert actual == expected and {(row.shard, row["with.dot"]) for row in rows} == {
        ("shard", "with.dot")
    }
    assert pack_documents(no_documents(spark)) == []


def test_packing_is_partition_independent_and_spreads_hot_key_across_shards(spark):
    chunks_df = spark.range(600).selectExpr(
        "id AS example_id", "0 AS start", "id % 90 + 1 AS length", "0 AS loss_tokens"
    )
    limits = SequenceLimits(100, 8, 100)
    assert to_multiset(
        pack_chunks(chunks_df.repartition(7), limits, 100)
    ) == to_multiset(pack_chunks(chunks_df.coalesce(1), limits, 100))
    skewed_rows = pack_chunks(
        chunks_df.withColumn("example_id", F.lit(None).cast("long")), limits, 100
    ).collect()
    assert_valid_packing(skewed_rows, limits)
    assert (
        len(skewed_rows) == 600
        and max(Counter(row.sequence_id >> 32 for row in skewed_rows).values()) < 200
    )


def test_packs_all_documents_with_under_one_percent_padding(spark, medium_dir, encode):
    token_ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in queries.read_table(spark, medium_dir, "documents").collect()
    }
    rows = queries.packed_sequences(spark, medium_dir).collect()
    packed_token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.start):
        ids = token_ids_by_doc[row.doc_id]
        assert (row.start, row.doc_tokens) == (
            packed_token_counts[row.doc_id],
            len(ids),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
        )
        packed_token_counts[row.doc_id] += row.length
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    assert packed_token_counts.total() > 0.99 * 2048 * assert_valid_packing(
        rows, queries.SEQUENCE_LIMITS
    )
