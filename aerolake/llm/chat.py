"""Chat formatting with speaker perspective rotation, using only built-in DataFrame functions.

A multi-speaker conversation yields one training example per speaker. In each example, that speaker is the
assistant, the others are named users, and the loss mask covers the assistant's messages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aerolake.llm.frames import broadcast_if_small
from aerolake.llm.text import null_to_empty
from aerolake.operators.frames import join_aggregates
from aerolake.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, ChatML by default. ``{name}`` is a placeholder for the user's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_roles: Sequence[str] = ("system",),
    unknown_speaker: str = "unknown",
    turns_per_part: int = 512,
    bytes_per_part: int = 4 << 20,
) -> DataFrame:
    """Render each conversation once per speaker, from ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.

    Returns ``conv_id``, the ``speaker`` acting as assistant, ``part``, ``n_turns``, ``text``, ``loss_spans``
    and ``n_loss_chars``. Each span holds the ``turn`` and zero-based ``start`` and ``end`` code point offsets,
    and covers the message and its end marker. Offsets are computed from lengths rather than by searching,
    so markers inside a message do not affect them.

    To bound task memory, conversations are split into parts every ``turns_per_part`` turn numbers. A part is
    split further if it exceeds ``bytes_per_part`` bytes or ``2 * turns_per_part`` rows. Parts are numbered
    from 0, and their texts concatenate to the full conversation. A typical conversation has a single part.

    Speakers in ``system_roles`` never act as assistant, so a conversation with only those produces no rows.
    Null roles become ``unknown_speaker``, null texts become empty, and null ids form one conversation. A null
    turn sorts just before turn 0. Rows that share a turn number are all kept in a deterministic order, but
    identical rows are deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        floor(coalesce("turn", lit(0)) / turns_per_part).alias("block"),
        "turn",
        coalesce("role", lit(unknown_speaker)).alias("role"),
        null_to_empty("text").alias("text"),
    )
    turns = _assign_slots(turns, 2 * turns_per_part, bytes_per_part)
    slot_roles = materialize(turns.select("conversation", "slot", "role").distinct())
    speakers = slot_roles.filter(~col("role").isin(*system_roles)).selectExpr(
        "conversation", "role AS speaker"
    )
    part_index = (
        row_number().over(Window.partitionBy("conversation").orderBy("slot")) - 1
    )
    parts = (
        slot_roles.select("conversation", "slot")
        .distinct()
        .withColumn("part", part_index)
    )
    speaker_parts = join_aggregates(parts, speakers.distinct(), "conversation")

    # The join reuses the aggregation's partitioning, so texts are shuffled once, before the per-speaker fan-out.
    messages = sort_array(collect_set(struct("turn", "role", "text"))).alias("messages")
    examples = (
        turns.groupBy("conversation", "slot")
        .agg(messages)
        .join(speaker_parts, ["conversation", "slot"])
    )
    formatted = transform(
        "messages", lambda message: _format_message(message, template, system_roles)
    )
    examples = examples.withColumn("messages", formatted).withColumn(
        "loss_spans", _loss_spans(template)
    )
    rendered = transform(
        "messages",
        lambda message: concat(message.head, message.body, lit(template.separator)),
    )
    return examples.select(
        "conversation.conv_id",
        "speaker",
        "part",
        size("messages").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        "loss_spans",
        expr(
            "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start) AS n_loss_chars"
        ),
    )


def _assign_slots(turns: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Add ``slot``, the key that groups turns into parts: the block, plus turn and hash bucket if it is oversized."""
    num_buckets = ceil(
        greatest(count("*") / max_rows, F.sum(octet_length("text")) / max_bytes)
    )
    oversized = materialize(
        turns.groupBy("conversation", "block")
        .agg(num_buckets.alias("lanes"))
        .filter("lanes > 1")
    )
    slot = struct(
        "block",
        when(isnotnull("lanes"), col("turn")).alias("turn"),
        when(isnotnull("lanes"), pmod(xxhash64("role", "text"), "lanes")).alias("lane"),
    )
    return turns.join(
        broadcast_if_small(oversized), ["conversation", "block"], "left"
    ).withColumn("slot", slot)


def _format_message(
    message: Column, template: ChatTemplate, system_roles: Sequence[str]
) -> Column:
    is_assistant = message.role == col("speaker")
    name = regexp_replace(message.role, r"\s+", "_")
    header = (
        when(is_assistant, template.assistant)
        .when(message.role.isin(*system_roles), template.system)
        .otherwise(replace(lit(template.user), lit("{name}"), name))
    )
    body = concat(message.text, lit(template.end))
    return struct(
        message.turn.cast("long").alias("turn"),
        is_assistant.alias("own"),
        header.alias("head"),
        body.alias("body"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + length(message.head)
        end = start + length(message.body)
        span = struct(
            message.turn.alias("turn"), start.alias("start"), end.alias("end")
        )
        spans = when(message.own, concat(acc.spans, array(span))).otherwise(acc.spans)
        return struct((end + len(template.separator)).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<turn: long, start: long, end: long>>")
    initial_state = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    return aggregate("messages", initial_state, accumulate_spans, lambda acc: acc.spans)
