"""Chat formatting by perspective rotation, implemented with DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.text import let, coalesce_empty
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.timeline import Timeline

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a message. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def disarm(self, text: Column) -> Column:
        """Replace template markers with U+FFFD to prevent message injection."""
        markers = "|".join(map(re.escape, (self.opening, self.closing)))
        return F.regexp_replace(text, markers, "�")


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Render each conversation of `conv_id, turn, text` rows once per participant.

    That participant gets the assistant role and the others become named users. The `system` speaker
    keeps its role and is not a participant. Returns `conv_id, part, participant`, the `messages`,
    their rendered `text`, and the loss mask as `loss_spans`: the code point ranges of the
    participant's own content and closing markers. Conversations longer than `max_turns` are split
    into parts to limit row size. Each part is rendered for every participant in the conversation
    and starts with the system prompt, i.e. the system turns before the first non-system turn.

    Null text is treated as empty, a null or empty speaker becomes `unknown`, null turns sort first,
    and a null `conv_id` is treated as a regular conversation. Ties are broken by speaker and text,
    and rows are deduplicated. Other columns are dropped. Texts may have any length, and empty input
    returns no rows.
    """
    speaker_name = F.coalesce(
        F.nullif(F.col(speaker).cast("string"), F.lit("")), F.lit(UNKNOWN_SPEAKER)
    )
    normalized = turns.select(
        "conv_id",
        "turn",
        speaker_name.alias("speaker"),
        coalesce_empty("text").alias("text"),
    )
    timeline = Timeline.of(normalized, ["conv_id"], ["turn", "speaker", "text"])
    content = template.disarm(F.col("text")).alias("content")
    parts = (
        timeline.position(normalized.distinct(), "position")
        .groupBy("conv_id", F.expr(f"(position - 1) DIV {max_turns} AS part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "speaker", content))
            ).alias("turns")
        )
    )
    perspectives = skew_safe_join(
        _prepend_system_prompt(parts, normalized, template),
        _participants(normalized),
        ["conv_id"],
    )
    messages = F.transform("turns", lambda turn: _build_message(turn, template))
    perspectives = perspectives.withColumn("messages", messages)
    rendered = F.transform(
        "messages", lambda message: _render_message(message, template)
    )
    return perspectives.withColumn("rendered", rendered).select(
        "conv_id",
        "part",
        "participant",
        "messages",
        F.array_join("rendered", "").alias("text"),
        _loss_spans(F.col("messages"), F.col("rendered"), template).alias("loss_spans"),
    )


def _participants(turns: DataFrame) -> DataFrame:
    non_system_turns = turns.filter(F.col("speaker") != SYSTEM)
    return non_system_turns.select(
        "conv_id", F.col("speaker").alias("participant")
    ).distinct()


def _prepend_system_prompt(
    parts: DataFrame, turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Prepend any system prompt turns from earlier parts to each part's `turns`."""
    turn_structs = turns.select(
        "conv_id", F.struct("turn", "speaker", "text").alias("said")
    )
    is_system = F.col("said.speaker") == SYSTEM
    first_turns = (
        turn_structs.filter(~is_system)
        .groupBy("conv_id")
        .agg(F.min("said").alias("first"))
    )
    prompt_turns = skew_safe_join(
        turn_structs.filter(is_system),
        first_turns,
        ["conv_id"],
        "left_semi",
        "said < first",
    )
    prompts = prompt_turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_set("said")).alias("prompt")
    )

    def build_turn(turn: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("long").alias("position"),
            turn["speaker"].alias("speaker"),
            template.disarm(turn["text"]).alias("content"),
        )

    part_start = F.col("turns")[0]["position"]
    earlier_turns = F.filter(
        F.transform("prompt", build_turn), lambda turn: turn["position"] < part_start
    )
    with_prompts = skew_safe_join(parts, prompts, ["conv_id"], "left")
    return with_prompts.withColumn(
        "turns", F.coalesce(F.concat(earlier_turns, "turns"), "turns")
    )


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    role = F.when(speaker == SYSTEM, SYSTEM).when(
        speaker == F.col("participant"), "assistant"
    )
    name = F.when(
        role.isNull(), template.disarm(F.regexp_replace(speaker, r"\s+", "_"))
    )
    return F.struct(
        role.otherwise("user").alias("role"),
        name.alias("name"),
        turn["content"].alias("content"),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    suffix = F.lit(template.closing + "\n")
    return F.concat(
        F.lit(template.opening), header, F.lit("\n"), message["content"], suffix
    )


def _loss_spans(messages: Column, rendered: Column, template: ChatTemplate) -> Column:
    offsets = F.aggregate(
        rendered,
        F.array(F.lit(0)),
        lambda acc, text: F.array_append(acc, F.element_at(acc, -1) + F.length(text)),
    )

    def build_spans(bounds: Column) -> Column:
        def build_span(message: Column, index: Column) -> Column:
            end = F.get(bounds, index + 1) - 1
            start = end - len(template.closing) - F.length(message["content"])
            is_assistant = message["role"] == "assistant"
            return F.when(
                is_assistant, F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform(messages, build_span))

    return let(offsets, build_spans)
