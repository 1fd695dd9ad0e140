"""Extract the main text of web pages with a recurrent block labeller.

A page is represented as a sequence of leaf blocks. Each block is encoded by its tag path, hashed words and
position, and a bidirectional LSTM labels it using the whole page as context. The method is that of Leonhardt,
Anand and Khosla, "Boilerplate removal using a neural sequence labeling model" (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.arrays import RollingHash, to_code_points, find_runs, splitmix64
from tallypress.llm.batches import sanitize_utf8, with_computed_columns
from tallypress.llm.html_blocks import (
    BOILERPLATE_MASK,
    FLAGS,
    Block,
    extract_leaf_blocks,
)
from tallypress.llm.lstm import Batch, SequenceLabeller
from tallypress.llm.page_layouts import (
    LabelledPage,
    SyntheticPageGenerator,
    self_labelled,
)
from tallypress.llm.sampling import sample_by_lowest_hash

WORD_BUCKETS = 64
PAGES_PER_BATCH = 24
LEARNING_RATE = 0.01
# Fraction of training blocks whose word features are zeroed, so the model can't rely on any single word.
WORD_DROPOUT = 0.5


def _hash_word_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's smoothed word frequencies per hash bucket, and its word count."""
    code_points, text_ends = to_code_points([text.lower() for text in texts])
    word_starts, word_ends = find_runs(code_points > ord(" "))
    buckets = (
        splitmix64(RollingHash(code_points).of(word_starts, word_ends))
        % np.uint64(WORD_BUCKETS)
    ).astype(int)
    n_words = np.diff(np.searchsorted(word_starts, text_ends), prepend=0)
    flat_indices = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, n_words) + buckets
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / (n_words[:, None] + 2), n_words


def build_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block (hashed word features last), and the block count per page."""
    lengths = np.array([len(blocks) for blocks in pages], int)
    blocks = [block for page_blocks in pages for block in page_blocks]
    texts = [block.text for block in blocks]
    dom_fields = np.array([block[2:] for block in blocks], np.int64).reshape(
        -1, len(Block._fields) - 2
    )
    trunk_flags, branch_flags, own_flags, lead_flags, side, climb, depth, container = (
        dom_fields.T
    )
    word_features, n_words = _hash_word_features(texts)

    page_ids = np.repeat(np.arange(len(pages)), lengths)
    same_page_as_prev = np.diff(page_ids, prepend=-1) == 0
    sibling_group_ids = np.unique(page_ids << 32 | container, return_inverse=True)[1]
    columns = [
        *(
            (flags[:, None] & np.array(list(FLAGS.values()))) > 0
            for flags in (trunk_flags, branch_flags, own_flags)
        ),
        (branch_flags & BOILERPLATE_MASK) > 0,
        *((lead_flags & FLAGS[name]) > 0 for name in ("article", "main", "content")),
        *(side == value for value in (-1, 0, 1)),
        (side != 0) & ((lead_flags & FLAGS["article"]) > 0),
        np.tanh(climb / 2),
        np.log1p(n_words) / 2 - 1,
        [block.link_share for block in blocks],
        [text.endswith((".", "!", "?", "。")) for text in texts],
        ["©" in text for text in texts],
        np.bincount(sibling_group_ids, n_words)[sibling_group_ids]
        / (np.bincount(page_ids, n_words)[page_ids] + 1),
        same_page_as_prev & (np.diff(container, prepend=0) == 0),
        same_page_as_prev * np.tanh(np.diff(depth, prepend=0)),
        word_features,
    ]
    return (
        np.column_stack([np.asarray(column, np.float32) for column in columns]),
        lengths,
    )


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies a page's blocks as main content or boilerplate."""

    network: SequenceLabeller

    @classmethod
    def from_examples(
        cls, examples: Sequence[LabelledPage], steps: int = 1_200, seed: int = 0
    ) -> Self:
        """Train a labeller on pages with labelled blocks."""
        rng, batches = np.random.default_rng(seed), []
        sorted_examples = sorted(
            (example for example in examples if example[0]),
            key=lambda example: len(example[0]),
        )
        for batch in batched(sorted_examples, PAGES_PER_BATCH):
            features, lengths = build_block_features([blocks for blocks, _ in batch])
            labels = np.concatenate([labels for _, labels in batch], dtype=np.float32)
            batches.append((features.astype(np.float16), labels, lengths))

        def next_batch() -> Batch:
            features, labels, lengths = batches[rng.integers(len(batches))]
            masked_features = features.astype(np.float32)
            masked_features[
                rng.random(len(features)) < WORD_DROPOUT, -WORD_BUCKETS:
            ] = 0
            return masked_features, labels, lengths

        network = SequenceLabeller.untrained(batches[0][0].shape[1], rng)
        network.train(next_batch, steps, LEARNING_RATE)
        return cls(network)

    def main_blocks(self, pages: Sequence[Sequence[Block]]) -> list[list[str]]:
        """Return the texts of each page's main content blocks."""
        features, lengths = build_block_features(pages)
        predictions = np.split(
            self.network.probabilities(features, lengths) >= 0.5,
            np.cumsum(lengths)[:-1],
        )
        return [
            [block.text for block in compress(blocks, is_main)]
            for blocks, is_main in zip(pages, predictions)
        ]


def fit_block_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    composed_pages: int = 4_000,
    html_col: str = "html",
    seed: int = 0,
) -> BlockLabeller:
    """Train on up to ``max_pages`` distinct pages of at most ``max_page_bytes``, plus synthetic pages built from their text.

    These limits apply to training only. If no pages are sampled, the synthetic pages use stock phrases.
    """
    html_df = pages.select(sanitize_utf8(html_col).alias("html")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    html_df = html_df.withColumn("id", F.xxhash64("html"))
    sample_df = (
        html_df.join(
            sample_by_lowest_hash(html_df.select("id").distinct(), max_pages), "id"
        )
        .select("html")
        .distinct()
    )
    sampled_pages = [
        extract_leaf_blocks(page)
        for page in sorted(sample_df.toArrow()["html"].to_pylist())
    ]

    generator = SyntheticPageGenerator(
        [
            block.text
            for blocks in sampled_pages
            for block in blocks
            if block.link_share < 0.5
        ],
        seed,
    )
    examples = [
        *filter(None, map(self_labelled, sampled_pages)),
        *(generator.example() for _ in range(composed_pages)),
    ]
    return BlockLabeller.from_examples(examples, seed=seed)


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    *,
    html_col: str = "html",
    separator: str = " ",
) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_main_blocks`` without a shuffle, replacing any columns with those names.

    ``text`` is the main content blocks, including the headline, joined by ``separator`` in page order. The whole
    page is parsed, however long or malformed. A null or empty page, or one with no main content, gives an empty
    string. Pages are processed independently, so duplicate rows get identical text and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> Sequence:
        page_blocks = [extract_leaf_blocks(html) for html in html_batch.to_pylist()]
        main_texts = labeller.main_blocks(page_blocks)
        return (
            [separator.join(texts) for texts in main_texts],
            list(map(len, page_blocks)),
            list(map(len, main_texts)),
        )

    return with_computed_columns(
        pages,
        sanitize_utf8(html_col),
        "text string, n_blocks long, n_main_blocks long",
        lambda: extract_batch,
    )
