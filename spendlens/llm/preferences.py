"""Format chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    split_ranges_by_size,
    flatten_binary,
    lengths_to_offsets,
)
from spendlens.llm.corpus import let, stored
from spendlens.llm.tokens import BroadcastTokenizer
from spendlens.operators.frames import shared
from spendlens.operators.joins import (
    join_matching_nulls,
    compute_salt_counts,
    with_group_aggregates,
)

SIDES = ("chosen", "rejected")

_MAX_BATCH_BYTES = 2 << 20
_CONVERSATION_KEYS = ["pair_id", "side"]
_SORT_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text and ``closing``.

    Loss is computed only on the text and closing of ``trained_role`` turns. Matches of ``reserved`` in a
    role or text are replaced with ``defused``, so content cannot inject extra turns via special tokens.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    reserved: str = r"<\|(\w+)\|>"
    defused: str = "<¦$1¦>"


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_row: int = 4096,
) -> DataFrame:
    """Render each pair's common prefix of turns as the prompt and the remaining turns as two completions.

    ``turns_df`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``; other rows are ignored), ``turn``,
    ``role`` and ``text``. Each output row has ``prompt_turns``, ``prompt`` and ``prompt_ids``, plus each
    side's text, token ids (``_ids``) and loss mask (``_mask``, true for trainable tokens). Headers and
    texts are tokenized separately, so no token crosses a mask boundary or the end of the prompt.
    ``usable`` is true if both completions have trainable content, so it is false for identical sides.

    A conversation need not fit in one task: one with more than ``turns_per_row`` turns is compared block
    by block and overflows into rows with a higher ``part``, which the caller should concatenate. Turn numbers
    only order the turns within a side, so the sides may be numbered differently. Texts are never truncated.

    Duplicate rows are dropped. Ties on turn number are broken by role and text prefix, and null turn
    numbers sort first. A null text is treated as empty, a null role as ``template.missing_role`` and a
    missing side as an empty conversation. All rows with a null ``pair_id`` form a single pair.
    """
    tokenizer = BroadcastTokenizer(turns_df.sparkSession, tokenizer_path)
    messages_df = _build_messages(turns_df, template)
    overflow_df = stored(
        _assign_overflow_parts(messages_df.drop("message").distinct(), turns_per_row)
    )
    blocks_df = _with_prompt_turns(
        _group_message_blocks(messages_df, overflow_df),
        salts=compute_salt_counts(overflow_df, ["pair_id"]),
    )
    prompt_turns = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in SIDES
    }
    rendered_df = blocks_df.select(
        "pair_id",
        "part",
        "prompt_turns",
        _render_segments(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *(
            _render_segments(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        "usable",
    )

    @F.arrow_udf("ids array<int>, mask array<boolean>")
    def tokenize_udf(segments: pa.Array) -> pa.Array:
        return _tokenize_segments(tokenizer, segments)

    output_columns = []
    for name in ("prompt", *SIDES):
        rendered_df = rendered_df.withColumn(f"{name}_tokens", tokenize_udf(name))
        fields = ("ids", "mask") if name in SIDES else ("ids",)
        output_columns.append(F.array_join(f"{name}.text", "").alias(name))
        output_columns += [
            F.col(f"{name}_tokens.{field}").alias(f"{name}_{field}") for field in fields
        ]
    return rendered_df.select(
        "pair_id", "part", "usable", "prompt_turns", *output_columns
    )


def _build_messages(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    message = F.struct(
        role.alias("role"),
        text.alias("text"),
        (role == template.trained_role).alias("trained"),
    )
    # A compact sort key also identifies each turn within a side, so turns can be counted without their full text.
    prefixes = (F.left(value, F.lit(_SORT_PREFIX_LENGTH)) for value in (role, text))
    sort_key = F.struct("turn", *prefixes, F.xxhash64(role, text), F.hash(role, text))
    valid_df = turns_df.filter(F.col("side").isin(*SIDES))
    return valid_df.select(
        *_CONVERSATION_KEYS, sort_key.alias("order"), message.alias("message")
    )


def _group_message_blocks(messages_df: DataFrame, overflow_df: DataFrame) -> DataFrame:
    """Group messages into one row per pair and ``part``, with a sorted message array for each side."""
    joined_df = join_matching_nulls(
        messages_df, overflow_df, [*_CONVERSATION_KEYS, "order"], "left"
    )
    keyed_message = F.struct("order", "message")
    side_aggs = [
        F.sort_array(
            F.collect_set(F.when(F.col("side") == side, keyed_message))
        ).message.alias(side)
        for side in SIDES
    ]
    return joined_df.groupBy("pair_id", F.coalesce("part", F.lit(0)).alias("part")).agg(
        *side_aggs
    )


def _assign_overflow_parts(keys_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign a ``part`` to each turn beyond the first ``turns_per_row`` of its conversation.

    Turns are range-partitioned and sorted, so a conversation may span partitions. A turn's position is
    its index among the conversation's turns in that partition plus their count in earlier partitions.
    """
    sorted_df = keys_df.repartitionByRange(*keys_df.columns).sortWithinPartitions(
        *keys_df.columns
    )
    indexed_df = stored(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy(*_CONVERSATION_KEYS, "range").agg(
        F.count("*").alias("turns"), F.max("place").alias("last")
    )
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy(*_CONVERSATION_KEYS).orderBy("range")
    )
    overflow_stats_df = partition_stats_df.withColumn(
        "through_range", cumulative_turns
    ).filter(F.col("through_range") > turns_per_row)
    part = F.expr(f"(through_range - 1 - (last - place)) DIV {turns_per_row}")
    joined_df = join_matching_nulls(
        indexed_df, overflow_stats_df, [*_CONVERSATION_KEYS, "range"], "inner"
    )
    return joined_df.select(*keys_df.columns, part.alias("part")).filter("part > 0")


def _with_prompt_turns(blocks_df: DataFrame, salts: DataFrame) -> DataFrame:
    """Add ``prompt_turns``, the number of each block's turns before the pair diverges, and the ``usable`` flag."""

    def to_position(index: Column) -> Column:
        return F.when(index >= 0, F.struct("part", index.cast("int").alias("index")))

    def get_last_trained_index(side: str) -> Column:
        return F.array_max(
            F.transform(side, lambda message, index: F.when(message.trained, index))
        )

    first_mismatch = (
        F.array_position(
            F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)),
            False,
        )
        - 1
    )
    annotated_df = with_group_aggregates(
        shared(blocks_df),
        ["pair_id"],
        ["part"],
        salts,
        parting=F.min(let(first_mismatch, to_position)),
        **{
            f"last_{side}": F.max(let(get_last_trained_index(side), to_position))
            for side in SIDES
        },
    )
    prompt_turns = (
        F.when(F.col("part") > F.col("parting.part"), 0)
        .when(F.col("part") == F.col("parting.part"), F.col("parting.index"))
        .otherwise(F.size("chosen"))
    )
    is_usable = F.expr(
        "coalesce(last_chosen >= parting AND last_rejected >= parting, false)"
    )
    return annotated_df.withColumns({"prompt_turns": prompt_turns, "usable": is_usable})


def _render_segments(messages: Column, template: ChatTemplate) -> Column:
    def escape_special_tokens(text: Column) -> Column:
        return F.regexp_replace(text, template.reserved, template.defused)

    def render_message(message: Column) -> Column:
        role = escape_special_tokens(
            F.replace(message.role, F.lit(template.after_role), F.lit(" "))
        )
        header = F.concat(F.lit(template.opening), role, F.lit(template.after_role))
        body = F.concat(escape_special_tokens(message.text), F.lit(template.closing))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("trained")),
            F.struct(body.alias("text"), message.trained.alias("trained")),
        )

    return F.flatten(F.transform(messages, render_message))


def _tokenize_segments(
    tokenizer: BroadcastTokenizer, segment_lists: pa.ListArray
) -> pa.StructArray:
    texts, is_trained = segment_lists.flatten().flatten()
    token_ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for start, stop in split_ranges_by_size(flatten_binary(texts)[1], _MAX_BATCH_BYTES):
        batch_ids, offsets = tokenizer.encode(texts[start:stop])
        token_ids.append(batch_ids)
        lengths.append(np.diff(offsets))
    token_ids, lengths = np.concatenate(token_ids).view(np.int32), np.concatenate(
        lengths
    )
    loss_mask = np.repeat(is_trained.to_numpy(zero_copy_only=False), lengths)
    row_offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(segment_lists.value_lengths().to_numpy())
    ].astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (token_ids, loss_mask)
        ],
        ["ids", "mask"],
    )
