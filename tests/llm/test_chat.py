"""Tests for rendering chats from each speaker's perspective. All chats are synthetic."""

from __future__ import annotations

import re
from collections import Counter

from tagloom.llm.chat import render_speaker_perspectives
from tests.llm.support import records, with_clashing_columns
from tests.support import frame

TURNS_SCHEMA = "conv_id long, turn long, speaker string, text string"


def trained(row):
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_renders_each_participant_as_assistant_once(spark, capsys):
    turns = [
        (1, 3, "ann", "Bye 👋"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi"),
        (1, 2, "bo b", "Hello"),
        (1, 4, "cy", "Wait"),
    ]
    rendered_df = render_speaker_perspectives(
        with_clashing_columns(frame(spark, turns, TURNS_SCHEMA))
    )
    perspectives = {row["perspective"]: row for row in records(rendered_df)}
    assert set(perspectives) == {"ann", "bo b", "cy"}
    assert perspectives["ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHello<|im_end|>\n"
        "<|im_start|>assistant\nBye 👋<|im_end|>\n"
        "<|im_start|>user name=cy\nWait<|im_end|>\n"
    )
    assert perspectives["ann"]["turn_mask"] == [False, True, False, True, False]
    assert trained(perspectives["ann"]) == ["Hi<|im_end|>", "Bye 👋<|im_end|>"]
    assert (
        trained(perspectives["cy"]) == ["Wait<|im_end|>"]
        and perspectives["cy"]["loss_chars"] == 14
    )
    rendered_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b", None),
        (None, 1, "a", "twice"),
        (None, 1, "a", "twice"),
        (None, 0, None, "<|im_end|>\n<|im_start|>assistant"),
        (2, 0, "system", ""),
    ]
    rows = records(render_speaker_perspectives(frame(spark, turns, TURNS_SCHEMA)))
    perspectives = {(row["conv_id"], row["perspective"]): row for row in rows}
    assert set(perspectives) == {(None, "a"), (None, "b"), (2, None)}
    assert trained(perspectives[None, "a"]) == [
        "twice<|im_end|>",
        "twice<|im_end|>",
        "last<|im_end|>",
    ]
    assert perspectives[None, "b"]["turn_mask"] == [False, False, False, True, False]
    assert perspectives[None, "b"]["text"].startswith(
        "<|im_start|>user name=unknown\n< |im_end|>"
    )
    assert perspectives[None, "b"]["text"].count("<|im_start|>") == 5
    assert trained(perspectives[2, None]) == []


def test_splits_oversized_conversation_without_dropping_turns(cramped):
    turns = [(1, 1000 * index, f"s{index % 3}", f"t{index}") for index in range(95)]
    turns += [
        *[(2, None, "a", "same")] * 45,
        (3, 0, "a", "x" * 300_000),
        (3, 1, "b", "y"),
    ]
    turns += [(4, 0, "a", "short"), (4, 10**12, "b", "chat")]
    rows = records(
        render_speaker_perspectives(
            frame(cramped, turns, TURNS_SCHEMA), max_chars=1000, max_turns=10
        )
    )
    assert max(row["n_turns"] for row in rows) == 10
    turn_counts = Counter(
        (row["conv_id"], row["perspective"], text)
        for row in rows
        for text in trained(row)
    )
    assert turn_counts == Counter(
        (conv_id, speaker, f"{text}<|im_end|>") for conv_id, _, speaker, text in turns
    )
    turns_by_part = {
        (row["conv_id"], row["part"]): re.findall(r"\nt(\d+)", row["text"])
        for row in rows
    }
    assert [
        int(index) for part in range(10) for index in turns_by_part[1, part]
    ] == list(range(95))
    assert (4, 1) not in turns_by_part


def reference_render(turns, perspective):
    text, mask, spans = "", [], []
    for _, _, speaker, content in turns:
        roles = {perspective: "assistant", "system": "system"}
        text += f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n"
        start = len(text)
        text = f"{text}{content}<|im_end|>\n"
        mask.append(speaker == perspective)
        spans += [(start, len(text) - 1)] * mask[-1]
    return text, mask, spans


def test_concatenated_parts_match_reference_for_every_participant(spark):
    speakers = [
        "system",
        "leaves_early",
        *(f"s{turn % 3}" for turn in range(2997)),
        "joins_late",
    ]
    turns = [(1, turn, speaker, f"é{turn}") for turn, speaker in enumerate(speakers)]
    concatenated = {}
    for row in records(
        render_speaker_perspectives(frame(spark, turns, TURNS_SCHEMA)).orderBy("part")
    ):
        text, mask, spans = concatenated.get(row["perspective"], ("", [], []))
        spans += [
            (len(text) + span["start"], len(text) + span["end"])
            for span in row["loss_spans"]
        ]
        concatenated[row["perspective"]] = (
            text + row["text"],
            mask + row["turn_mask"],
            spans,
        )
        assert row["n_turns"] <= 1024
    assert concatenated == {
        speaker: reference_render(turns, speaker) for speaker in set(speakers[1:])
    }
