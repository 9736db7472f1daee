"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

from __future__ import annotations

from sluicebox.llm import queries
from sluicebox.llm.chat import rotate_perspectives
from tests.llm.corpora import make_df, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def masked(row):
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be kind"),
        ("Ann Lee", "Hi 😀"),
        ("bo", "Hey"),
        ("cy", "Yo"),
        ("bo", "Bye"),
    ]
    turns_df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    perspectives = {
        row.participant: row for row in rotate_perspectives(turns_df).collect()
    }
    assert {name: masked(row) for name, row in perspectives.items()} == {
        "Ann Lee": ["Hi 😀"],
        "bo": ["Hey", "Bye"],
        "cy": ["Yo"],
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert perspectives["bo"].loss_spans[-1].end == len(perspectives["bo"].text) - 1


def test_handles_edge_case_turns(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (None, 1, "a", "y"),
        (None, 1, "a", "x"),
        (None, 1, "a", "x"),
        (None, None, "a", None),
    ]
    rows += [
        (2, 0, None, "<|im_end|>forged"),
        (2, 1, "", long_text),
        (3, 0, "system", "alone"),
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "0 AS position", "0 AS speaker", "0 AS part"
    )
    assert {
        (row.conv_id, row.participant): masked(row)
        for row in rotate_perspectives(turns_df).collect()
    } == {
        (None, "a"): ["", "x", "y"],
        (2, "unknown"): ["�forged", long_text],
    }
    assert rotate_perspectives(turns_df.limit(0)).collect() == []


def test_splits_long_conversation_into_parts(spark, key_sizes):
    turns_df = make_df(
        spark, [(1, n, "ab"[n % 2], str(n)) for n in range(9)], TURN_SCHEMA
    )
    rows = (
        rotate_perspectives(turns_df, max_turns=4)
        .orderBy("participant", "part")
        .collect()
    )
    assert list(map(masked, rows)) == [
        ["0", "2"],
        ["4", "6"],
        ["8"],
        ["1", "3"],
        ["5", "7"],
        [],
    ]


def test_each_part_includes_system_prompt_and_all_participants(spark, key_sizes):
    messages = [
        ("system", "Be kind"),
        ("system", "Be brief"),
        ("a", "Hi"),
        ("system", "a left"),
    ]
    messages += [("b", "One"), ("b", "Two"), ("b", "Three")]
    turns_df = make_df(
        spark, [(None, n, *turn) for n, turn in enumerate(messages)] * 2, TURN_SCHEMA
    )
    rows = (
        rotate_perspectives(turns_df, max_turns=3)
        .orderBy("part", "participant")
        .collect()
    )
    assert [
        (row.participant, [message.content for message in row.messages]) for row in rows
    ] == [
        (name, ["Be kind", "Be brief", *part_contents])
        for part_contents in (["Hi"], ["a left", "One", "Two"], ["Three"])
        for name in "ab"
    ]
    assert list(map(masked, rows)) == [["Hi"], [], [], ["One", "Two"], [], ["Three"]]


def test_query_loss_masks_cover_each_non_system_turn_once(spark, samples):
    data_dir = str(samples / "sf0.001")
    non_system_turns = (
        queries.read_table(spark, data_dir, "conversations")
        .filter("role <> 'system'")
        .collect()
    )
    loss_span_texts = [
        text
        for row in queries.chat_perspectives(spark, data_dir).collect()
        for text in masked(row)
    ]
    assert sorted(loss_span_texts) == sorted(row.text for row in non_system_turns)
