"""Convert multi-party chats into training examples, one from each participant's perspective.

The participant's own turns get the assistant role and are the only ones included in the loss.
Other participants appear as named users. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagloom.operators.joins import null_safe_join
from tagloom.operators.running import running_sum, with_chunked_running_aggregates
from tagloom.storage.scratch import materialize

UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_KEYS = ("unnumbered", "turn", "speaker", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    system: str = "system"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so that the text cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def _split_conversations(
    turns: DataFrame, max_chars: int, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return turns with the ``part`` each starts in, and the speakers of split conversations, if any."""
    weight = greatest(length("text"), lit(-(-max_chars // max_turns)))
    weighted = turns.withColumn("weight", least(weight, lit(max_chars)))
    totals = weighted.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    oversized_ids = materialize(
        totals.filter(col("weight") > max_chars).select("conv_id")
    )
    first_part = lit(0).cast("long")
    if oversized_ids.isEmpty():
        return turns.withColumn("part", first_part), None
    unsplit_turns = null_safe_join(
        turns, oversized_ids, ["conv_id"], "left_anti"
    ).withColumn("part", first_part)
    # The row ID breaks ties, so even identical turns can be distributed across tasks.
    oversized_turns = null_safe_join(
        weighted, oversized_ids, ["conv_id"], "left_semi"
    ).withColumn("row", monotonically_increasing_id())
    totals = {"through": running_sum("weight")}
    oversized_turns = materialize(oversized_turns)
    with_totals = with_chunked_running_aggregates(
        oversized_turns, ["conv_id"], [*_TURN_SORT_KEYS, "row"], totals
    )
    split_turns = with_totals.withColumn(
        "part", expr(f"(through - weight) div {max_chars}")
    )
    speakers = materialize(oversized_turns.select("conv_id", "speaker").distinct())
    return (
        unsplit_turns.unionByName(split_turns.select(unsplit_turns.columns)),
        speakers,
    )


def _compute_loss_spans(messages: Column) -> Column:
    """Return the character span of each assistant turn, from its text through its closing marker."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(message["head"])
        end = start + length(message["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["own"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans_sql = "CAST(array() AS array<struct<start long, end long>>)"
    initial_value = expr(f"struct(0L AS offset, {empty_spans_sql} AS spans)")
    return aggregate(
        messages, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )


def render_speaker_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "speaker",
    text_column: str = "text",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    max_chars: int = 1 << 20,
    max_turns: int = 1024,
) -> DataFrame:
    """Render one row per conversation and participant from an input with one row per turn.

    The output columns are ``conv_id``, ``part``, ``perspective``, ``n_turns``, the rendered
    ``text``, ``turn_mask`` (which turns are trained on), ``loss_spans`` (their end-exclusive
    character ranges) and ``loss_chars``. Turns by ``system_speakers`` get the system role in every
    perspective.

    Turns are never dropped or truncated. A conversation that exceeds roughly ``max_chars``
    characters or ``max_turns`` turns is split into parts to bound the row size. Every participant
    gets every part, and concatenating the texts and masks in order reproduces the full
    conversation. Span offsets are relative to the start of their part.

    Null text is treated as empty. A null speaker is rendered as a user named "unknown" and gets no
    perspective; if no speaker gets one, each part has a null perspective. Null is a valid
    conversation ID. Null turn numbers sort last, and ties are broken by speaker and the text's MD5.
    Duplicate rows are kept as repeated turns, other columns are ignored, and empty input produces
    empty output.
    """
    text = coalesce(col(text_column), lit(""))
    normalized = turns.select(
        col(conversation_column).alias("conv_id"),
        col(turn_column).isNull().alias("unnumbered"),
        col(turn_column).alias("turn"),
        col(speaker_column).cast("string").alias("speaker"),
        md5(text).alias("digest"),
        template.defused(text).alias("text"),
    )
    turns_with_part, split_speakers = _split_conversations(
        normalized, max_chars, max_turns
    )
    conversations = turns_with_part.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct(*_TURN_SORT_KEYS, "text"))).alias("turns")
    )

    def is_participant(speaker: Column) -> Column:
        return speaker.isNotNull() & ~speaker.isin(list(system_speakers))

    participants = F.filter(array_distinct("turns.speaker"), is_participant)
    if split_speakers is not None:
        split_participants = split_speakers.filter(is_participant(col("speaker")))
        conversations = null_safe_join(
            conversations, split_participants, ["conv_id"], "left"
        )
        participants = when(isnull("speaker"), participants).otherwise(array("speaker"))

    def build_message(turn: Column) -> Column:
        is_assistant = coalesce(turn["speaker"] == col("perspective"), lit(False))
        name = regexp_replace(
            coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)), r"\s", "_"
        )
        role = (
            when(is_assistant, template.assistant)
            .when(turn["speaker"].isin(list(system_speakers)), template.system)
            .otherwise(concat(lit(template.named_user), template.defused(name)))
        )
        return struct(
            is_assistant.alias("own"),
            concat(lit(template.opening), role, lit("\n")).alias("head"),
            concat(turn["text"], lit(template.closing)).alias("body"),
        )

    perspectives = conversations.withColumn("perspective", explode_outer(participants))
    lines = transform(
        "messages", lambda message: concat(message["head"], message["body"], lit("\n"))
    )
    rendered = perspectives.withColumn(
        "messages", transform("turns", build_message)
    ).select(
        "conv_id",
        "part",
        "perspective",
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        col("messages.own").alias("turn_mask"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )
    loss_chars_sql = (
        "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return rendered.withColumn("loss_chars", expr(loss_chars_sql))
