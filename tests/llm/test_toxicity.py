"""Tests for deobfuscation and toxicity scoring. All texts, including the toxic ones, are synthetic."""

import math
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallypress.llm import deobfuscation, toxicity
from tallypress.llm.arrays import to_code_points
from tallypress.llm.deobfuscation import Deobfuscator, deobfuscate_texts
from tallypress.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import to_multiset, create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    no_documents,
    odd_documents,
    generate_text,
)

INSULTS = ["nitwit", "blockhead", "buffoon", "dullard", "useless"]
OBFUSCATED_INSULTS = {
    "n1tw17": "nitwit",
    "N!TW!T": "nitwit",
    "8l0ckh3@d": "blockhead",
    "b l o c k h e a d": "blockhead",
    "d      u      l      l      a      r      d": "dullard",
    "d.u.l.l.a.r.d": "dullard",
    "d - u - l - l - 4 - r - d": "dullard",
    "buuuufffooooon": "buffoon",
    "nittwit": "nitwit",
    "u$ele$$": "useless",
    "bl*ckhead": "blockhead",
    "nit\u200bwit": "nitwit",
}


def labels(spark, values):
    return create_df(spark, "doc_id long, toxic int", list(enumerate(values)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    toxic_flags = [i % 4 == 0 for i in range(400)]
    texts = [
        f"{generate_text(rng, 2)} {rng.choice(INSULTS) * is_toxic} {generate_text(rng, 1)}"
        for is_toxic in toxic_flags
    ]
    # Two labels are wrong, one is null, and one has no matching document.
    label_values = [0, 1, None, *map(int, toxic_flags[3:]), 1]
    return fit_toxicity_model(
        documents(spark, texts), labels(spark, label_values), max_examples=350
    )


def test_deobfuscation_restores_insults_and_preserves_plain_text(spark, model):
    plain_texts = [
        generate_text(random.Random(9)),
        "In 2024 the letter was $15, followed slowly!",
        "a little green\n\nwindow",
    ]
    texts = [
        f"The {obfuscated} walked." for obfuscated in OBFUSCATED_INSULTS
    ] + plain_texts
    expected = [f"the {word} walked." for word in OBFUSCATED_INSULTS.values()] + [
        text.lower() for text in plain_texts
    ]
    assert index_by_doc_id(
        deobfuscate_texts(documents(spark, texts), model.characters), "restored"
    ) == dict(enumerate(expected))


def test_decoding_finds_minimum_cost_path(model):
    rng = random.Random(10)
    deobfuscator = Deobfuscator(model.characters)
    texts = [
        "".join(rng.choices("ntil10 .*$e", k=rng.randrange(8))) for _ in range(200)
    ]
    for text, restored in zip(texts, deobfuscator(pa.array(texts))[0], strict=True):
        codes, _ = to_code_points([text])
        lattice, costs = (
            deobfuscator._lattice(
                deobfuscator._choices(codes, deobfuscator.symbols[codes])
            ),
            {},
        )
        for arcs in map(
            list,
            product(
                *(
                    range(first_arc, first_arc + num_arcs)
                    for first_arc, num_arcs in zip(lattice.first, lattice.fan)
                )
            ),
        ):
            emitted_codes = lattice.code[arcs][lattice.code[arcs] >= 0]
            symbols = deobfuscator.symbols[emitted_codes]
            ngrams = deobfuscation._encode_contexts(symbols).astype(int) * 32 + symbols
            decoded = "".join(map(chr, emitted_codes[:-1]))
            cost = lattice.cost[arcs].sum() + model.characters.costs[ngrams].sum()
            costs[decoded] = min(cost, costs.get(decoded, np.inf))
        assert costs[restored] == min(costs.values())


def test_long_span_decoding_matches_reference_viterbi(model):
    rng = random.Random(13)
    deobfuscator = Deobfuscator(model.characters)
    model_costs = model.characters.costs.tolist()
    text = " ".join(rng.choices("thewalkdrin013", k=2600))
    codes, _ = to_code_points([text])
    lattice = deobfuscator._lattice(
        deobfuscator._choices(codes, deobfuscator.symbols[codes])
    )

    def min_path_cost(target: str | None) -> int:
        """Return the minimum cost over all paths, or only those that decode to `target` if it is given."""
        states = {(0, 0): 0}
        for first_arc, num_arcs in zip(lattice.first.tolist(), lattice.fan.tolist()):
            arcs = zip(
                *(
                    values[first_arc : first_arc + num_arcs].tolist()
                    for values in (lattice.code, lattice.cost)
                )
            )
            next_states = {}
            for (code, arc_cost), ((context, length), cost) in product(
                arcs, states.items()
            ):
                if code >= 0:
                    if target and target[length : length + 1] != chr(code):
                        continue
                    ngram = context * 32 + int(deobfuscator.symbols[code])
                    cost = cost + model_costs[ngram]
                    context = ngram % 32**3 if ngram % 32 else 0
                    length += bool(target)
                next_states[context, length] = min(
                    cost + arc_cost, next_states.get((context, length), np.inf)
                )
            states = next_states
        return min(states.values())

    assert min_path_cost(deobfuscator(pa.array([text]))[0][0] + "\n") == min_path_cost(
        None
    )


def test_letter_spacing_preserves_word_boundaries_and_predictions(spark, model):
    rng = random.Random(14)
    assert Deobfuscator(model.characters)(
        pa.array([" ".join("the nitwit is a buffoon")])
    ) == [["the nitwit is a buffoon"]]
    plain_texts = [
        f"{generate_text(rng, 1)} {insult} {generate_text(rng, 1)}"
        for insult in [*INSULTS, *[""] * 5] * 10
    ]
    scores = index_by_doc_id(
        score_toxicity(
            documents(spark, [*plain_texts, *map(" ".join, plain_texts)]), model
        ),
        "toxicity",
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(200)] == (
        [True] * 5 + [False] * 5
    ) * 20


def test_fit_learns_all_cues_with_small_feature_batches(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES_PER_ROUND", 2)
    rng = random.Random(15)
    texts = [
        f"{generate_text(rng, 1)} {insult}" for insult in [*INSULTS * 3, *[""] * 200]
    ]
    model = fit_toxicity_model(
        documents(spark, texts), labels(spark, [1] * 15 + [0] * 200)
    )
    assert (
        min(
            index_by_doc_id(
                score_toxicity(documents(spark, INSULTS), model), "toxicity"
            ).values()
        )
        >= 0.7
    )


def test_scores_match_reference_noisy_or(spark, model):
    def get_feature(word: str, kind: int) -> int:
        features = (
            toxicity._FeatureExtractor(model.characters)
            .found(pa.array([word]))[0]
            .tolist()
        )
        return next(
            feature
            for feature in features
            if feature & toxicity._FEATURE_KIND_MASK == kind
        )

    cues = {
        get_feature("nitwit", toxicity._WORD): 0.99,
        get_feature("river", toxicity._WORD): 0.6,
        get_feature("blockhead", 5): 0.9,
    }
    rng = random.Random(26)
    insults = ["", "", "nitwit", "Nitwit, nitwit!", "blockhead", "dullard"]
    texts = [
        " ".join([generate_text(rng, rng.randrange(5)), *rng.sample(insults, 2)])
        for _ in range(200)
    ]

    def reference_score(text: str) -> float:
        words = re.findall("[a-z]+", text.lower())
        clean_prob = math.prod(
            [0.4] * ("river" in words)
            + [0.1] * any(re.match("block.", word) for word in words)
        )
        return 1 - 0.95 * (0.01 if "nitwit" in words else 1) * min(
            1, clean_prob * max(1, len(words) / 40)
        )

    scored_df = score_toxicity(
        documents(spark, texts), replace(model, cues=cues, leak=0.05, trusted_words=40)
    )
    assert index_by_doc_id(scored_df, "toxicity") == pytest.approx(
        dict(enumerate(map(reference_score, texts)))
    )


def test_classifies_held_out_texts_regardless_of_obfuscation_or_length(spark, model):
    rng = random.Random(11)
    toxic_texts = [
        f"{generate_text(rng)} The {word} walked."
        for word in [*INSULTS, *OBFUSCATED_INSULTS]
    ] + [f"{LONG_TEXT} nitwit"]
    clean_texts = [generate_text(rng) for _ in range(100)] + [LONG_TEXT]
    scores = index_by_doc_id(
        score_toxicity(documents(spark, toxic_texts + clean_texts), model), "toxicity"
    )
    assert sorted(doc_id for doc_id, score in scores.items() if score >= 0.7) == list(
        range(len(toxic_texts))
    )


def test_word_also_seen_in_long_clean_texts_flags_only_short_texts(spark):
    rng = random.Random(12)

    def make_texts(last_word: str, num_lines: int, count: int = 1) -> list[str]:
        return [f"{generate_text(rng, num_lines)} {last_word}" for _ in range(count)]

    toxic_texts = make_texts("nitwit", 1, 60) + make_texts("donkey", 1, 60)
    clean_texts = make_texts("", 1, 300) + make_texts("donkey", 40, 10)
    model = fit_toxicity_model(
        documents(spark, toxic_texts + clean_texts),
        labels(spark, [1] * len(toxic_texts) + [0] * len(clean_texts)),
    )

    held_out_texts = (
        make_texts("donkey", 1) + make_texts("donkey", 40) + [f"{LONG_TEXT} nitwit"]
    )
    scores = index_by_doc_id(
        score_toxicity(documents(spark, held_out_texts), model), "toxicity"
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(3)] == [True, False, True]


def test_score_toxicity_handles_edge_cases_and_empty_input(spark, model):
    scored_df = score_toxicity(odd_documents(spark), model)
    assert to_multiset(scored_df, "doc_id", "toxicity", "_record") == to_multiset(
        [(row[0], 1 - (1 - model.leak), "_record") for row in EDGE_CASE_ROWS]
    )
    assert score_toxicity(no_documents(spark), model).collect() == []


@pytest.mark.parametrize("docs", [odd_documents, no_documents])
def test_model_fitted_without_toxic_examples_flags_nothing(spark, docs):
    empty_model = fit_toxicity_model(docs(spark), labels(spark, [0, 0, None]))
    assert (
        not empty_model.cues
        and index_by_doc_id(
            score_toxicity(documents(spark, ["nitwit"]), empty_model), "toxicity"
        )[0]
        < 0.5
    )
