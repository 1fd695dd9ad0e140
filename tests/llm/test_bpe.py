import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallypress.llm import bpe
from tallypress.llm.bpe import (
    Encoder,
    BpeMerger,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tallypress.llm.queries import read_vocabulary
from tests.builders import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, no_documents, odd_documents


def make_encoding_comparator(vocabulary: Vocabulary):
    encoder = Encoder(vocabulary, BpeMerger(vocabulary.ranks))
    reference_encoder = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.split_pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    def encode_and_compare(texts: list[str]) -> list[list[int]]:
        token_ids = encoder.listed(pa.array(texts))[0].to_pylist()
        assert token_ids == [reference_encoder.encode_ordinary(text) for text in texts]
        return token_ids

    return encode_and_compare


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encode_alike(vocabulary):
    return make_encoding_comparator(vocabulary)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            "aaeths'lA 09.!\n\t\r\x00\x1c\x85\u00a0\u0301éß日\u2028\U0001f33f",
            max_size=60,
        ),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken(encode_alike, texts):
    encode_alike(texts)


def test_handles_long_pre_tokens_and_cache_reset(encode_alike, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1000)
    letters = "".join(random.Random(19).choices("etaoinshr", k=60_000))
    encode_alike(
        [
            "a" * 50_001,
            "the" * 20_000,
            " " * 9_999 + "x",
            "=" * 30_000,
            letters,
            "<|endoftext|>",
        ]
    )
    encode_alike(["a a", letters])


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_when_merge_enables_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(token)
            for length in (2, 3, 4, 5)
            for token in product(b"ab", repeat=length)
        ],
        40,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    make_encoding_comparator(Vocabulary(ranks))(
        ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(300)]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_rows(spark, vocabulary, encode_alike, packed):
    def round_trip(docs_df):
        return decode_tokens(
            encode_texts(docs_df, vocabulary, packed=packed), vocabulary
        )

    rows = round_trip(odd_documents(spark)).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(EDGE_CASE_ROWS)
    for row, expected_ids in zip(rows, encode_alike([row.text or "" for row in rows])):
        assert row.token_ids == (
            struct.pack(f"<{len(expected_ids)}I", *expected_ids)
            if packed
            else expected_ids
        )
        assert (row.n_tokens, row.decoded) == (
            len(expected_ids),
            (row.text or "").encode(),
        )
    single_pass_df = encode_texts(
        odd_documents(spark), vocabulary, packed=packed, round_trip=True
    )
    assert single_pass_df.collect() == rows
    assert round_trip(no_documents(spark)).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, 65], [64, None], [-1], [50_256]]
    decoded_df = decode_tokens(
        create_df(
            spark, "n long, token_ids array<long>", list(enumerate(token_id_lists))
        ),
        vocabulary,
    )
    assert dict(decoded_df.select("n", "decoded").collect()) == dict(
        enumerate([b"", b"", b"ab", None, None, None])
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})
