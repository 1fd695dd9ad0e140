"""Tokenise and chunk conversations for instruction tuning, with a loss mask that covers only the responses.

Conversation ids can be heavily skewed, for example by a placeholder id. Long conversations are therefore grouped
and chunked in sections of bounded size, and only per-section token counts are combined to compute start offsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.llm.examples import SequenceLimits, chunk_examples, make_example_part
from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import materialise

SECTION_TURNS = 1024

_HASH_RANGE = 1 << 31


def split_into_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Group rows of ``conversation``, ``turn`` and ``part`` into examples whose ids sort in turn order.

    A conversation with at most ``section_turns`` rows becomes one example. A longer one is split into ranges of
    ``section_turns`` turn numbers. A range that still exceeds that many rows is split by turn and hash bucket.
    """
    range_keys = ["conversation", "stretch"]
    part_hash = F.pmod(F.xxhash64("part"), F.lit(_HASH_RANGE))
    keyed_df = turns.withColumns(
        {"stretch": F.floor(F.col("turn") / section_turns), "draw": part_hash}
    )
    sizes = keyed_df.groupBy(range_keys).agg(F.count("*").alias("size"))
    oversized = (
        sizes.groupBy("conversation")
        .agg(F.sum("size").alias("rows"))
        .filter(F.col("rows") > section_turns)
    )
    sized_df = join_lookup(
        keyed_df,
        sizes.join(oversized, "conversation", "left_semi"),
        range_keys,
        "left",
        nulls_match=True,
    )

    num_buckets = F.ceil(F.col("size") / section_turns)
    section_id = F.struct(
        "conversation",
        F.when(num_buckets > 0, F.col("stretch")).alias("stretch"),
        F.when(num_buckets > 1, F.col("turn")).alias("turn"),
        F.floor(F.col("draw") / _HASH_RANGE * num_buckets).alias("share"),
    )
    sorted_parts = F.sort_array(F.collect_set(F.struct("turn", "draw", "part")))["part"]
    return sized_df.groupBy(section_id.alias("example_id")).agg(
        sorted_parts.alias("parts")
    )


def _merge_sections(chunks: DataFrame) -> DataFrame:
    """Convert chunk ids, offsets and token totals from section level to conversation level.

    ``share`` is non-null only for conversations that were split into sections.
    """
    first_chunks = chunks.filter(
        F.col("example_id.share").isNotNull() & (F.col("start") == 0)
    )
    window = Window.partitionBy("example_id.conversation")
    token_count = F.col("example_tokens")
    offsets = first_chunks.select(
        "example_id",
        (F.sum(token_count).over(window.orderBy("example_id")) - token_count).alias(
            "before"
        ),
        F.sum(token_count).over(window).alias("total"),
    )
    return join_lookup(chunks, offsets, ["example_id"], "left").select(
        F.col("example_id.conversation").alias("example_id"),
        (F.col("start") + F.coalesce("before", F.lit(0))).alias("start"),
        "length",
        "loss_tokens",
        F.coalesce("total", token_count).alias("example_tokens"),
        "token_ids",
        "loss_mask",
    )


def chunk_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    *,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply :func:`~tallypress.llm.examples.chunk_examples` to each conversation.

    Only ``trained_role`` turns count towards the loss. Turns are ordered by integer turn number, nulls first,
    with ties broken by a content hash. Conversations with more than ``section_turns`` rows are also split at
    section boundaries, which does not change their tokens or token order.

    Duplicate rows and turns with a null conversation id are dropped. Null text is treated as empty, and turns
    with a null role are masked from the loss. Other columns are ignored, and empty input gives empty output.
    """
    parts_df = turns.select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        make_example_part(text_col, F.col(role_col).eqNullSafe(trained_role)).alias(
            "part"
        ),
    )
    sections = split_into_sections(
        parts_df.filter(F.col("conversation").isNotNull()), section_turns
    )
    return _merge_sections(
        materialise(
            chunk_examples(sections, tokenizer_path, end_id, limits), "sections"
        )
    )
