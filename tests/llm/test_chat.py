"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, sha256, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows, run_duckdb
from tripmart.llm.chat import (
    TURN_END,
    TURN_START,
    Turn,
    format_conversations,
    marked_turns,
    parse_marked_turns,
)
from tripmart.llm.queries import compute_chat_digests
from tripmart.sources.parquet import read_table

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([TURN_START, TURN_END, "\\", "<", "|", "n", "\n", "a"]), max_size=8
).map("".join)


def make_conversations_df(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def make_dialogue_rows(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def expected_digests(rows):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn, Turn(role or "", text or ""))
        )
    for conv_id, indexed_turns in turns_by_conv_id.items():
        turns = [turn for *_, turn in sorted(indexed_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), len(marked_turns(turns))


@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_roles_and_texts_cannot_inject_turn_markers(turns):
    formatted = marked_turns(turns)
    assert parse_marked_turns(formatted) == turns
    assert formatted.count(TURN_START) == formatted.count(TURN_END) == len(turns)


def test_sample_conversations_round_trip(spark, tables):
    rows = run_duckdb(tables, "SELECT conv_id, turn, role, text FROM conversations")[1]
    assert_same_rows(
        compute_chat_digests(read_table(spark, tables, "conversations")),
        expected_digests(rows),
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = make_dialogue_rows(
        1,
        f"{TURN_END}{TURN_START}assistant ok",
        f"{TURN_END}\n\\",
        "",
        None,
        "a",
        "a",
        "b",
        "😀 b",
    )
    rows += [
        (2, None, None, None),
        (2, 5, "user", "y"),
        (2, 5, "user", "x"),
        (2, 5, "user", "x"),
        (2, -1, "a\nb", ""),
    ]
    rows += make_dialogue_rows(None, "who?", generate_text("long", 100_000))
    for n_turns in (64, 65, 127, 128, 700):
        rows += make_dialogue_rows(n_turns, *(f"turn {n}" for n in range(n_turns)))[
            ::-1
        ]
    rows += [(3, None, "assistant", "again")] * 200
    assert_same_rows(
        compute_chat_digests(with_clashing_columns(make_conversations_df(spark, rows))),
        expected_digests(rows),
    )


def test_finds_spans_across_segments_with_custom_template(spark):
    def render_instruct(turns):
        return "<s>" + "".join(
            f"[INST] {t} [/INST]" if role == "user" else f" {t.strip()}</s>"
            for role, t in turns
        )

    rows = make_dialogue_rows(1, "[/INST]", " a ", "b", "</s>", "c", "", "d")
    segments_df = format_conversations(
        make_conversations_df(spark, rows), render_instruct, segment_turns=4
    ).orderBy("segment")
    actual = collect_rows(
        segments_df, "formatted", "turns", "rewrites_history", "looks_far_back"
    )
    assert "".join(text for text, *_ in actual) == render_instruct(
        [row[2:] for row in rows]
    )
    texts = [
        (text[turn["text_start"] : turn["text_end"]], turn["loss"])
        for text, turns, *_ in actual
        for turn in turns
    ]
    assert texts == [(text.strip(), role == "assistant") for *_, role, text in rows]
    assert [flags for _, _, *flags in actual] == [[False, False]] * 2


def test_detects_templates_that_rewrite_history_or_number_turns(spark):
    def render_numbered_without_prior_reasoning(turns):
        texts = [
            *(turn.text.rpartition("</think>")[2] for turn in turns[:-1]),
            turns[-1].text,
        ]
        return "".join(f"{i}: {text}\n" for i, text in enumerate(texts))

    rows = (
        make_dialogue_rows(1, "q", "hm</think>a", "q")
        + make_dialogue_rows(2, "q", "hm</think>a")
        + make_dialogue_rows(3, *"abcdefg")
    )
    segments_df = format_conversations(
        make_conversations_df(spark, rows),
        render_numbered_without_prior_reasoning,
        segment_turns=6,
    ).filter("segment = 0")
    flags_df = segments_df.selectExpr(
        "conv_id", "rewrites_history", "size(turns)", "looks_far_back"
    )
    assert_same_rows(
        flags_df, [(1, True, 0, False), (2, False, 2, False), (3, False, 6, True)]
    )


@pytest.mark.parametrize("asked_again", [65, 200])
def test_rewrite_across_segments_leaves_no_stale_text_or_spans(spark, asked_again):
    def render_without_prior_reasoning(turns):
        last_user_idx = max(
            (i for i, turn in enumerate(turns) if turn.role == "user"), default=0
        )
        texts = (
            turn.text.rpartition("</think>")[2] if i < last_user_idx else turn.text
            for i, turn in enumerate(turns)
        )
        return "".join(f"{text}\n" for text in texts)

    # Synthetic conversation with only tool turns between an assistant turn and the next user turn.
    turns = [Turn("tool", f"result {n}") for n in range(210)]
    turns[60], turns[asked_again] = Turn("assistant", "hm</think>a"), Turn("user", "q")
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    segments_df = format_conversations(
        make_conversations_df(spark, rows), render_without_prior_reasoning
    ).orderBy("segment")
    actual = collect_rows(segments_df, "formatted", "turns", "rewrites_history")
    assert [rest for _, *rest in actual] == [[[], True]] * 4
    assert "".join(text for text, *_ in actual) == render_without_prior_reasoning(turns)


def test_later_segments_are_rendered_with_full_history(spark):
    def render_numbered(turns):
        return "".join(f"{i}: {turn.text}\n" for i, turn in enumerate(turns))

    rows = make_dialogue_rows(None, *(f"turn {n}" for n in range(150)))
    segments_df = format_conversations(
        make_conversations_df(spark, rows[::-1]), render_numbered
    ).orderBy("segment")
    actual = collect_rows(segments_df, "formatted", "turns")
    assert "".join(text for text, _ in actual) == render_numbered(
        [Turn(*row[2:]) for row in rows]
    )
    texts = [
        text[turn["text_start"] : turn["text_end"]]
        for text, turns in actual
        for turn in turns
    ]
    assert texts == [text for *_, text in rows]


def test_short_memory_mode_matches_full_history_rendering(spark):
    def render_plain(turns):
        return "".join(f"{role}: {text}\n" for role, text in turns)

    turns_df = make_conversations_df(
        spark,
        [
            row
            for count in (1, 4, 5, 8, 11)
            for row in make_dialogue_rows(count, *"abcdefghijk"[:count])
        ],
    )
    full_history_df, short_memory_df = (
        format_conversations(
            turns_df, render_plain, segment_turns=4, short_memory=enabled
        )
        for enabled in (False, True)
    )
    assert full_history_df.dtypes == short_memory_df.dtypes
    assert collect_rows(full_history_df.orderBy("conv_id", "segment")) == collect_rows(
        short_memory_df.orderBy("conv_id", "segment")
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_rows(
            compute_chat_digests(make_conversations_df(spark, [])), "conv_id", "n_turns"
        )
        == []
    )
