"""Tests for main text extraction. All pages and reader comments are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallypress.llm.html_blocks import extract_leaf_blocks
from tallypress.llm.lstm import SequenceLabeller
from tallypress.llm.main_text import extract_main_text, fit_block_labeller
from tests.builders import to_multiset, create_df
from tests.llm.corpus import LONG_TEXT, generate_text

SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, THIRD, CHAT = generate_text(random.Random(15)).split("\n")
LINKS = (
    "<ul><li><a href=/>Start</a><li><a href=/a>Weather</a><li><a href=/b>Sport</a></ul>"
)
ARTICLE_HTML = f"<h1>The old bridge</h1><p>{FIRST}<h2>Later</h2><p>{SECOND}</p><ul><li>Stone<li>Wood</ul><p>{THIRD}</p>"
ARTICLE_TEXT = f"The old bridge {FIRST} Later {SECOND} Stone Wood {THIRD}"

LAYOUTS = [
    f"""<head><title>Daily</title></head><header><h1>Daily</h1><nav>{LINKS}</nav></header>
    <div id="cookieBanner">This site stores small files on your device.</div><main><article>{ARTICLE_HTML}</article>
    <section id="comments"><h3>2 replies</h3><article><p>{CHAT}</p></article></section></main>
    <aside><p>{CHAT}</p></aside><form><label>Email</label><button>Go</button></form><footer>Daily Ltd</footer>""",
    f"""<body class="has-sidebar"><form id="all"><div class="top-menu">{LINKS}</div><div class="entry-content">{ARTICLE_HTML}
    <div class="ad-slot">Buy a yellow kitchen today.</div></div><div class="comment-list"><div><p>{CHAT}</p></div></div>
    <div class="site-footer"><p>Printed on green paper.</p></div></form>""",
    f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS}</div><div>&copy; 2020 Daily Ltd</div>",
    ARTICLE_HTML,
]

NAV = f"<nav>{LINKS}</nav>"
FOOT = "<footer>Daily Ltd</footer>"
P1, P2, P3 = (f"<p>{text}</p>" for text in (FIRST, SECOND, THIRD))
# Each layout contains the three paragraphs in order; "#" is a placeholder for the headline.
TRICKY_LAYOUTS = {
    "discussion section": f'{NAV}<article>#{P1}<section id="discussion">{P2}{P3}</section></article>{FOOT}',
    "related work": f'{NAV}<article>#{P1}<section id="related-work">{P2}</section>{P3}</article>{FOOT}',
    "topics as ids": f'<article>#<section id="ad-hoc-rules">{P1}</section><section id="social-cost">{P2}{P3}</article>',
    "themed box": f'{NAV}<div class="layout sidebar-right"><article>#{P1}{P2}{P3}</article></div>{FOOT}',
    "form around all": f'<a href="/top">Skip to content</a><form>{NAV}<article>#{P1}{P2}{P3}</article>{FOOT}</form>',
    "titled comments": f"{NAV}<article>#{P1}{P2}{P3}</article><section><h3>Comments</h3><p>{CHAT}</p></section>{FOOT}",
    "foreign comments": f'{NAV}<main><article>#{P1}{P2}{P3}</article><div class="kommentare"><p>{CHAT}</div></main>',
    "comments within": f'<article>#{P1}{P2}{P3}<section id="comments"><p>{CHAT}</p></section></article>{FOOT}',
    "counted comments": f"<article>#{P1}{P2}{P3}<div><h2>12 Kommentare</h2><div><p>{CHAT}</div></div></article>",
    "long thread": f"{NAV}<article>#{P1}{P2}{P3}</article><ul>{f'<li><b>Kim</b><blockquote>{CHAT}</li>' * 30}</ul>",
    "teasers first": f"<aside>{f'<article><h3>Also</h3><p>{CHAT}</article>' * 3}</aside><main>#{P1}{P2}{P3}</main>",
    "foreign furniture": f"""<div class="kopf">{LINKS}</div><div class="hinweis">Wir speichern kleine Dateien.</div>
        <div class="spalte"><article>#{P1}{P2}{P3}</article></div><div class="leiste"><h4>Autor</h4><p>{CHAT}</div>""",
    "page builder": f"""{NAV}<div class="widget-wrap"><div class="widget"><div class="post-body">#{P1}{P2}{P3}</div>
        </div></div><div class="widget">{LINKS}</div>{FOOT}""",
    "furniture within": f"""<article>#{P1}<aside><p>{CHAT}</aside>{P2}<div class="related-posts"><h3>More</h3>{LINKS}
        </div>{P3}<div class="share">Tell a friend</div><form><p>Write to us.</p></form></article>""",
}


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b> \n c<br>d<P>e</p>f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#x41;&eacute;&nbsp;x 1 < 2</p>",
            ["<b> &amp; Aé x 1 < 2"],
        ),
        ("<script>a='</p><p>'</script><style>b</STYLE ><!-- <p>c -->d<svg/>e", ["de"]),
        (
            '<div title="a > b" hidden>x</div></div></li>y<script>never closed',
            ["x", "y"],
        ),
        ("<div>" * 20_000 + "deep" + "</li>" * 20_000, ["deep"]),
        ("<title>" * 20_000 + "&#" + "9" * 5000 + ";<p class='", ["\ufffd"]),
        (
            "<p>a<span class=ad>b<span>c</span>d</span>e<span>f</span><video>g</video>",
            ["a", "b", "c", "d", "ef"],
        ),
    ],
    ids=["inline", "references", "unshown", "broken", "deep", "hostile", "intrusions"],
)
def test_splits_html_into_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    lengths = np.array([2, 0, 4, 1])
    features = rng.normal(size=(7, 3))
    labels = rng.integers(2, size=7)
    initial_params = SequenceLabeller.untrained(
        3, rng, embedding=4, hidden=2
    ).parameters
    model = SequenceLabeller(
        {name: values.astype(float) for name, values in initial_params.items()}
    )

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - model.probabilities(features, lengths))
        ).mean()

    baseline_loss = compute_loss()
    for name, gradient in model.gradients(features, labels, lengths).items():
        for index in np.ndindex(gradient.shape):
            model.parameters[name][index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            model.parameters[name][index] -= 1e-6


def test_probabilities_match_reference_lstm():
    rng = np.random.default_rng(19)
    lengths = np.array([3, 0, 7, 1, 7])
    features = rng.normal(size=(18, 5))
    model = SequenceLabeller.untrained(5, rng, embedding=6, hidden=3)
    weights = model.parameters

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def iter_hidden_states(inputs, direction):
        hidden = cell = np.zeros(3)
        for x in inputs:
            preactivation = (
                x @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_recurrent"]
            )
            forget_gate, input_gate, output_gate, candidate = np.split(
                preactivation + weights[f"{direction}_bias"], 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            yield hidden

    expected = []
    for sequence in np.split(features, np.cumsum(lengths)[:-1]):
        embeddings = np.maximum(sequence @ weights["embed"] + weights["embed_bias"], 0)
        for activations in zip(
            embeddings,
            iter_hidden_states(embeddings, "forward"),
            list(iter_hidden_states(embeddings[::-1], "backward"))[::-1],
        ):
            expected.append(
                sigmoid(
                    np.concatenate(activations) @ weights["output"]
                    + weights["output_bias"][0]
                )
            )
    assert model.probabilities(features, lengths) == pytest.approx(expected, abs=1e-6)


def test_learns_labels_that_depend_on_both_ends_of_sequence():
    rng = np.random.default_rng(17)
    lengths = np.full(32, 8)

    def generate_batch():
        features = np.zeros((32, 8, 2), np.float32)
        features[:, 0, 0], features[:, -1, 1] = rng.integers(2, size=(2, 32))
        return (
            features.reshape(-1, 2),
            np.repeat(features[:, 0, 0] * features[:, -1, 1], 8),
            lengths,
        )

    model = SequenceLabeller.untrained(2, rng)
    model.train(generate_batch, 150)
    features, labels, _ = generate_batch()
    assert (model.probabilities(features, lengths).round() == labels).all()


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(18)
    pages = [
        f"<nav>{LINKS}</nav><article><p>{generate_text(rng).replace(chr(10), '<p>')}</article>"
        for _ in range(30)
    ]
    return fit_block_labeller(
        create_df(spark, SCHEMA, [(None, None, html) for html in [*pages, None, ""]])
    )


def test_generalises_to_unseen_layouts(spark, labeller):
    pages_df = create_df(
        spark, SCHEMA, [(page_id, None, html) for page_id, html in enumerate(LAYOUTS)]
    )
    actual = dict(
        extract_main_text(pages_df, labeller).select("page_id", "text").collect()
    )
    assert actual == dict.fromkeys(range(len(LAYOUTS)), ARTICLE_TEXT)


@pytest.mark.parametrize("headline", ["", "The old bridge"])
def test_handles_misleading_and_unknown_class_names_and_ids(spark, labeller, headline):
    headline_html = f"<h1>{headline}</h1>" if headline else ""
    rows = [
        (None, name, html.replace("#", headline_html))
        for name, html in TRICKY_LAYOUTS.items()
    ]
    extracted_rows = extract_main_text(
        create_df(spark, SCHEMA, rows), labeller
    ).collect()
    assert [
        page.url
        for page in extracted_rows
        if page.text != f"{headline} {FIRST} {SECOND} {THIRD}".strip()
    ] == []


def test_removes_inline_ads_and_hidden_text(spark, labeller):
    html = f"""<nav>{LINKS}</nav><article class="overflow-hidden"><h1>The old bridge</h1>
    <p>{FIRST} <ins class="adsbygoogle">Buy a yellow kitchen today.</ins> {SECOND}
    <span style="display: none">Never closed, never seen.<p>{THIRD}</article><footer>Daily Ltd</footer>"""
    (extracted_row,) = extract_main_text(
        create_df(spark, SCHEMA, [(1, None, html)]), labeller
    ).collect()
    assert extracted_row.text == f"The old bridge {FIRST} {SECOND} {THIRD}"


def test_handles_edge_case_pages_and_conflicting_column_names(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article><p>{LONG_TEXT.replace(chr(10), '<p>')}</article><footer>End</footer>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (long_page, LONG_TEXT.replace("\n", " ")),
    ]
    cases += [(ARTICLE_HTML, ARTICLE_TEXT)] * 2
    pages_df = create_df(spark, SCHEMA, [(None, None, html) for html, _ in cases])
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(
            ["TEXT", "n_blocks", "n_main_blocks", "record", "id"], F.lit("mine")
        )
    )
    result_df = extract_main_text(conflicting_df, labeller)
    assert to_multiset(result_df, "html", "text", "record", "id") == to_multiset(
        [(*case, "mine", "mine") for case in cases]
    )
    assert dict(result_df.dtypes)["n_blocks"] == "bigint" and len(
        result_df.columns
    ) == len(conflicting_df.columns)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, SCHEMA, [])
    assert (
        extract_main_text(
            pages_df, fit_block_labeller(pages_df, composed_pages=1)
        ).collect()
        == []
    )
