"""All chat turns in this module are synthetic test data."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.chat import format_conversations, locate_turns
from haulbook.llm.chat_audit import audit_round_trip
from haulbook.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    bracket_template,
    escape,
    parse_turns,
    unescape,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, table, with_conflicting_columns

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/sab\n🚚", "INST]"]), max_size=8
).map("".join)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
        ADVERSARIAL_TEXTS,
    )
)
SAMPLE_CONVERSATION = [
    Turn("user", " user "),
    Turn("assistant", "hm|assistant"),
    Turn("user", ""),
    Turn("assistant", "so|a"),
]


def conversations(spark, rows):
    return with_conflicting_columns(table(spark, SCHEMAS["conversations"], rows))


def build_expected_audit_row(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_hash,
        len(assistant_text),
        loss_hash,
        len(bracket_template([Turn(*turn) for turn in turns])),
        False,
    )


@settings(deadline=None, database=None)
@given(TURNS)
def test_adversarial_text_cannot_inject_control_strings_or_shift_spans(turns):
    text, spans, rewrites_history = locate_turns(bracket_template, turns)
    assert list(parse_turns(text)) == turns and not rewrites_history
    assert [text[slice(*span)] for span, _ in spans] == [
        bracket_template([turn]) for turn in turns
    ]
    assert [unescape(text[slice(*span)]) for _, span in spans] == [
        turn.text for turn in turns
    ]
    assert not any(
        control in escape(turn.text) for turn in turns for control in CONTROL_STRINGS
    )


def test_locates_spans_in_custom_template():
    def numbered_template(turns):
        return "Start\n" + "".join(
            f"{n}. {turn.role}: {turn.text.strip()}!" for n, turn in enumerate(turns)
        )

    text, spans, rewrites_history = locate_turns(numbered_template, SAMPLE_CONVERSATION)
    assert [text[slice(*span)] for _, span in spans] == [
        "user",
        "hm|assistant",
        "",
        "so|a",
    ] and not rewrites_history


def test_history_rewriting_template_is_detected_and_still_masked(spark):
    def strip_reasoning_template(turns):
        return "".join(
            f"<{turn.text if turn is turns[-1] else turn.text.rpartition('|')[2]}>"
            for turn in turns
        )

    turns_df = conversations(
        spark,
        [(1, n, *turn) for n, turn in enumerate(SAMPLE_CONVERSATION)]
        + [(2, 0, *SAMPLE_CONVERSATION[1])],
    )
    multi_turn, single_turn = (
        format_conversations(turns_df, strip_reasoning_template)
        .orderBy("conv_id")
        .collect()
    )
    assert multi_turn.rewrites_history and not single_turn.rewrites_history
    assert [multi_turn.text[start:end] for start, end in multi_turn.loss_spans] == [
        "assistant",
        "so|a",
    ]


def test_edge_case_rows_round_trip(spark):
    edge_case_turns = [
        ("assistant", text or "")
        for text in [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "long " * 300_000]
    ]
    rows = [
        (1, n, role, text or None) for n, (role, text) in enumerate(edge_case_turns)
    ] + [(None, 0, "tool", "lost")]
    rows += [
        (2, None, "user", "last"),
        *[(2, 5, "user", "b")] * 2,
        (2, 5, "user", "a"),
        (2, -9, None, "c"),
    ]
    tied_turns = [
        ("", "c"),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        build_expected_audit_row(1, edge_case_turns),
        build_expected_audit_row(2, tied_turns),
        build_expected_audit_row(None, [("tool", "lost")]),
    ]
    assert_same_rows(
        audit_round_trip(format_conversations(conversations(spark, rows))), expected
    )


def test_long_conversation_is_split_into_parts(spark, without_broadcasts):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(103)]
    rows = [(1, n * n, *turn) for n, turn in enumerate(turns)] + [
        (2, n * 10**9, *turns[n]) for n in range(20)
    ]
    random.Random(1).shuffle(rows)
    formatted_df = format_conversations(conversations(spark, rows), turns_per_part=20)
    part_sizes = collect_sorted_rows(
        formatted_df.selectExpr("conv_id", "part", "size(turns)")
    )
    assert part_sizes == [*((1, part, 20) for part in range(5)), (1, 5, 3), (2, 0, 20)]
    assert_same_rows(
        audit_round_trip(formatted_df),
        [build_expected_audit_row(1, turns), build_expected_audit_row(2, turns[:20])],
    )


@pytest.mark.parametrize("turns_per_part", [1, 6, 100])
def test_concatenated_parts_match_full_rendering(spark, turns_per_part):
    def preamble_template(turns):
        if turns[0].role == "assistant":
            raise ValueError("a conversation opens with a prompt")
        return "<begin>" + "<next>".join(f"{turn.role}: {turn.text}" for turn in turns)

    turns = [
        Turn("system", "be brief"),
        *(Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(22)),
    ]
    turns_df = conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    parts = (
        format_conversations(turns_df, preamble_template, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    )
    assert "".join(part.text for part in parts) == preamble_template(turns)
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_history_rewritten_across_parts_is_detected(spark):
    def strip_reasoning_template(turns):
        return "".join(
            f"<{turn.text if turn is turns[-1] else turn.text.rpartition('|')[2]}>"
            for turn in turns
        )

    turns_df = conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(SAMPLE_CONVERSATION)]
    )
    first, second = (
        format_conversations(turns_df, strip_reasoning_template, turns_per_part=2)
        .orderBy("part")
        .collect()
    )
    assert second.rewrites_history and not first.rewrites_history
    assert [second.text[start:end] for start, end in second.loss_spans] == ["so|a"]


def test_turn_numbering_continues_across_parts(spark):
    def numbered_template(turns):
        return "".join(
            f"{n}. {turn.role}: {turn.text}\n" for n, turn in enumerate(turns)
        )

    # Synthetic conversation that starts with an assistant turn.
    turns = [Turn(("assistant", "user")[n % 2], f"turn {n}") for n in range(600)]
    turns_df = conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    parts = format_conversations(turns_df, numbered_template).orderBy("part").collect()
    assert (
        len(parts) == 3
        and "".join(part.text for part in parts).splitlines()
        == numbered_template(turns).splitlines()
    )
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [turn.text for turn in turns[::2]]


def test_relocated_system_prompt_is_rendered_in_later_parts(spark):
    def relocate_system_prompt_template(turns):
        system_prompt = "".join(turn.text for turn in turns if turn.role == "system")
        last_user_index = max(
            (n for n, turn in enumerate(turns) if turn.role == "user"), default=None
        )
        return "".join(
            f"<{system_prompt * (n == last_user_index)}{turn.text}>"
            for n, turn in enumerate(turns)
            if turn.role != "system"
        )

    # The conversation is synthetic test data.
    turns = [
        Turn("system", "be brief: "),
        *(Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(29)),
    ]
    turns_df = conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    parts = (
        format_conversations(
            turns_df, relocate_system_prompt_template, turns_per_part=10
        )
        .orderBy("part")
        .collect()
    )
    assert [part.text for part in parts] == [
        relocate_system_prompt_template(turns[:end]) for end in (10, 20, 30)
    ]
    assert all(part.rewrites_history for part in parts)
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_lead_in_turns_limits_context_passed_to_template(spark):
    def limited_context_template(turns):
        if len(turns) > 9 or turns[0].role == "assistant":
            raise ValueError("too many turns, or no opening prompt")
        return "<begin>" + "<next>".join(turn.text for turn in turns)

    turns_df = conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(SAMPLE_CONVERSATION * 6)]
    )
    parts = (
        format_conversations(
            turns_df, limited_context_template, turns_per_part=6, lead_in_turns=3
        )
        .orderBy("part")
        .collect()
    )
    assert "".join(part.text for part in parts) == "<begin>" + "<next>".join(
        turn.text for turn in SAMPLE_CONVERSATION * 6
    )


def test_empty_input(spark):
    assert audit_round_trip(format_conversations(conversations(spark, []))).count() == 0
