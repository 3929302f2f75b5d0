"""Perspective rotation: convert a multi-party conversation into one training example per participant.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tickweave.functions.numbers import integer_divide
from tickweave.llm.documents import text_key, sanitize_text
from tickweave.llm.prefix_sums import with_prefix_sums
from tickweave.llm.spans import prefix_scan
from tickweave.workspace import materialize

MESSAGES_PER_PART = 512
CONTEXT_MESSAGES = 8

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class SpeakerConfig:
    """The speaker column, the speaker name that marks system messages, and the default for missing speakers."""

    column: str = "role"
    system: str = "system"
    unknown: str = "unknown"


def rotate_perspectives(
    conversations: DataFrame,
    speakers: SpeakerConfig = SpeakerConfig(),
    messages_per_part: int = MESSAGES_PER_PART,
    context_messages: int = CONTEXT_MESSAGES,
) -> DataFrame:
    """Convert messages (``conv_id``, ``turn``, ``text``) to one row per ``conv_id``, ``part`` and ``perspective``.

    In ``messages``, the perspective's own messages have the ``assistant`` role, other speakers' messages have ``user``
    with their ``name``, and system messages have ``system``. ``text`` is the ChatML rendering. ``loss_spans`` holds the
    training targets: the code point range, end exclusive, of each assistant message including its end token.
    ``loss_mask`` is the per-message equivalent. Special tokens in a message are escaped with a space to prevent turn
    injection.

    Conversations longer than ``messages_per_part`` are numbered in parallel and split into parts, each rendered once
    per speaker in that part. This bounds row size for skewed conversations, and every message contributes to the loss
    exactly once. Each later part starts with all leading system messages and the last ``context_messages`` of the
    previous part, masked out of the loss.

    Messages are ordered by turn (nulls last), speaker and text hash. Duplicate rows are removed. Null text is treated
    as empty, and long text is not truncated. A null or blank speaker becomes ``unknown``, and null IDs form a single
    conversation. A part with only system messages produces one row with a null perspective and no training targets.
    """
    speaker = coalesce(
        nullif(trim(col(speakers.column).cast("string")), lit("")),
        lit(speakers.unknown),
    )
    sort_key = struct(
        isnull("turn").alias("last"),
        "turn",
        speaker.alias("speaker"),
        text_key().alias("tie"),
    )
    messages = conversations.select(
        struct("conv_id").alias("of"),
        sort_key.alias("place"),
        sanitize_text().alias("text"),
    )
    sorted_messages = sort_array(collect_set(struct("place", "text", "own"))).alias(
        "said"
    )
    parts = _split_conversations(
        messages, messages_per_part, context_messages, speakers.system
    )
    parts = parts.groupBy("of", "part").agg(sorted_messages)

    non_overlap_messages = F.filter("said", lambda message: message["own"])
    participants = array_remove(
        array_distinct(non_overlap_messages["place"]["speaker"]), speakers.system
    )
    rotated = parts.select(
        "of.conv_id", "part", "said", explode_outer(participants).alias("perspective")
    )
    with_roles = transform(
        "said",
        lambda message: _apply_perspective(
            col("perspective"), message, speakers.system
        ),
    )
    return _apply_chat_template(
        rotated.select(
            "conv_id", "part", "perspective", with_roles.alias("messages"), "said.own"
        )
    )


def _split_conversations(
    messages: DataFrame, part_size: int, overlap_size: int, system_speaker: str
) -> DataFrame:
    """Assign each message to a ``part`` and add overlap messages from earlier parts, with ``own`` set to false."""
    # Materialize so that Spark has size statistics and broadcasts the ID list only when it is small.
    oversized_ids = materialize(
        messages.groupBy("of").count().filter(col("count") > part_size).select("of"),
        "long-conversations",
    )
    unsplit = messages.join(oversized_ids, "of", "anti").withColumns(
        {"part": lit(0).cast("long"), "own": lit(True)}
    )
    if oversized_ids.isEmpty():
        return unsplit
    increments = {
        "number": lit(1),
        "spoken_before": (col("place.speaker") != system_speaker).cast("long"),
    }
    numbered = with_prefix_sums(
        messages.join(oversized_ids, "of", "semi").distinct(),
        ["of"],
        ["place"],
        increments,
    )
    numbered = materialize(
        numbered.withColumn("part", integer_divide(col("number"), part_size)),
        "numbered-messages",
    )
    overlap = _build_overlap_messages(
        numbered, part_size, overlap_size, system_speaker
    ).withColumn("own", lit(False))
    return unsplit.union(
        numbered.withColumn("own", lit(True)).select(*unsplit.columns)
    ).unionByName(overlap)


def _build_overlap_messages(
    numbered: DataFrame, part_size: int, overlap_size: int, system_speaker: str
) -> DataFrame:
    """Copy the leading system messages to every later part, and each part's last messages to the next part."""
    is_system_prompt = (col("place.speaker") == system_speaker) & (
        col("spoken_before") == 0
    )
    last_parts = numbered.groupBy("of").agg(F.max("part").alias("last_part"))
    overlap = numbered.filter(
        is_system_prompt | (col("number") % part_size >= part_size - overlap_size)
    ).join(last_parts, "of")
    next_part = col("part") + 1
    target_parts = sequence(
        next_part, when(is_system_prompt, col("last_part")).otherwise(next_part)
    )
    return overlap.filter(next_part <= col("last_part")).select(
        "of", "place", "text", explode(target_parts).alias("part")
    )


def _apply_perspective(
    perspective: Column, message: Column, system_speaker: str
) -> Column:
    speaker = message["place"]["speaker"]
    role = (
        when(speaker == system_speaker, "system")
        .when(speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = when(
        role == "user", regexp_replace(_strip_special_tokens(speaker), r"\s", "_")
    )
    return struct(
        role.alias("role"),
        name.alias("name"),
        _strip_special_tokens(message["text"]).alias("content"),
    )


def _strip_special_tokens(text: Column) -> Column:
    for token in (_OPEN, _CLOSE):
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text


def _apply_chat_template(conversations: DataFrame) -> DataFrame:
    def render_message(message: Column) -> Column:
        header = concat_ws(" name=", message["role"], message["name"])
        return concat(
            lit(_OPEN), header, lit("\n"), message["content"], lit(_CLOSE + "\n")
        )

    def compute_loss_span(message: Column, block_end: Column) -> Column:
        end = block_end - len("\n")
        start = end - len(_CLOSE) - length(message["content"])
        return struct(start.alias("start"), end.alias("end"))

    block_ends = prefix_scan(
        transform("blocks", lambda text: length(text)), operator.add
    )
    loss_mask = zip_with(
        "messages",
        "own",
        lambda message, is_original: is_original & (message["role"] == "assistant"),
    )
    output_columns = {
        "text": array_join("blocks", ""),
        "loss_spans": array_compact(
            zip_with(
                loss_mask, zip_with("messages", block_ends, compute_loss_span), when
            )
        ),
        "loss_mask": loss_mask,
    }
    return (
        conversations.withColumn("blocks", transform("messages", render_message))
        .withColumns(output_columns)
        .drop("blocks", "own")
    )
