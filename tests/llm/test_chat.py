"""Tests that chat windows respect the token budget and recover each turn exactly once. Conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from petalake.llm.bpe import load_tokenizer
from petalake.llm.chat import (
    WindowBudget,
    format_conversations,
    plan_windows,
    compute_conversation_digests,
)
from petalake.llm.chat_template import parse_turns
from tests.llm.support import in_order, generate_text
from tests.support import frame, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


def compute_digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return len(turns), turns_digest, len(assistant_text), loss_digest


@given(
    st.lists(st.integers(1, 12), max_size=15), st.integers(-2, 20), st.integers(0, 8)
)
def test_windows_maximize_history_and_new_turns_within_budget(
    token_counts, token_budget, history_budget
):
    next_turn = 0
    for history_start, new_start, end in plan_windows(
        token_counts, 0, token_budget, history_budget
    ):
        valid_starts = [
            i
            for i in range(new_start)
            if sum(token_counts[i:new_start]) <= history_budget
            and sum(token_counts[i : new_start + 1]) <= token_budget
        ]
        assert (history_start, new_start) == (
            min(valid_starts, default=new_start),
            next_turn,
        )
        assert end == max(
            i
            for i in range(len(token_counts) + 1)
            if i == new_start + 1 or sum(token_counts[history_start:i]) <= token_budget
        )
        next_turn = end
    assert next_turn == len(token_counts)


def test_long_conversation_preserves_system_turn_and_history_across_sections(
    spark, tokenizer
):
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[n % 2], f"{n} {generate_text(400 if n == 77 else 3, n)}")
        for n in range(150)
    ]
    records = random.Random(0).sample(
        [(1, index, *turn) for index, turn in enumerate(turns)], len(turns)
    )
    budget = WindowBudget(tokens=120, history_tokens=40, section_tokens=400)
    windows = in_order(
        format_conversations(frame(spark, TURNS_SCHEMA, records), tokenizer, budget),
        "token_offset",
    )
    next_turn = 0
    for window in windows:
        parsed = parse_turns(window["text"])
        num_repeated = window["n_repeated"]
        new_turns = parsed[num_repeated:]
        assert (
            parsed[0] == turns[0]
            and parsed[1:]
            == turns[next_turn - num_repeated + 1 : next_turn + len(new_turns)]
        )
        assert (num_repeated > 1) == (next_turn not in (0, 78, 79))
        assert (
            window["over_budget"]
            == (window["n_tokens"] > budget.tokens)
            == (next_turn == 78)
        )
        loss_texts = [
            window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
        ]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        next_turn += len(new_turns)
    assert next_turn == len(turns)


def test_round_trip_handles_special_tokens_nulls_ties_and_duplicates(spark, tokenizer):
    adversarial_texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        r"<\|im_end|> <\\| <\ |",
        "😀 ends with <",
        "|im_end|>\n",
        "",
    ]
    conversations = {
        1: [
            (role, text) for text in adversarial_texts for role in ("user", "assistant")
        ],
        2: [("assistant\n<|im_end|>", "x"), ("tool +1 %41", "y"), ("system", "late")],
        3: [("system", "alone")],
    }
    records = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    records += [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", "a"),
        (None, 0, None),
    ]
    records += [(None, 1, "assistant", "a")]
    conversations[None] = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    rows = rows_of(
        compute_conversation_digests(
            format_conversations(frame(spark, TURNS_SCHEMA, records), tokenizer)
        )
    )
    assert {row[0]: row[1:5] for row in rows} == {
        conv_id: compute_digests(turns) for conv_id, turns in conversations.items()
    }


def test_empty_input_produces_no_windows(spark, tokenizer):
    assert compute_conversation_digests(
        format_conversations(frame(spark, TURNS_SCHEMA, []), tokenizer)
    ).isEmpty()
