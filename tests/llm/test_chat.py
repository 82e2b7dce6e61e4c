import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapline.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    force_large_data_plans,
    assert_same_rows,
    collect_rows,
    session_settings,
    table,
)

# All chat turns in this file are synthetic.
TEMPLATE = chat.INSTRUCTION_TEMPLATE
CODEC = chat.ChatCodec(TEMPLATE)
TEXT_FRAGMENTS = [*sorted(TEMPLATE.controls), *"<[&#;6 \na", "&#60;"]
adversarial_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def test_format_chats_applies_template_and_assistant_only_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "4</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "2+2?"),
    ]
    segments = sorted(collect_rows(chat.format_chats(make_turns_df(spark, rows))))
    text = "".join(segment[3] for segment in segments)
    assert text == "<s><<SYS>>Be brief.<</SYS>>[INST]2+2?[/INST][ANSWER]4&#60;/s></s>"
    assert [segment[2:4] for segment in segments if segment[4]] == [
        ("assistant", "4&#60;/s>")
    ]
    assert not any(segment[5] for segment in segments)


@pytest.mark.parametrize(
    ("roles", "errors"),
    [
        ("system user assistant user assistant", []),
        ("user user assistant", ["turn 2: 'user' may not speak in state 'asked'"]),
        (
            "assistant user assistant",
            ["turn 1: 'assistant' may not speak in state 'new'"],
        ),
        ("user tool assistant", ["turn 2: 'tool' may not speak in state 'asked'"]),
        ("system user", ["the conversation stops in state 'asked'"]),
    ],
)
def test_state_machine_reports_each_role_order_error_once(roles, errors):
    segments = CODEC.write((role, "text") for role in roles.split())
    assert [error for *_, error in segments if error] == errors


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.roles)) | adversarial_texts,
            adversarial_texts | st.text(),
        )
    )
)
def test_codec_round_trips_turns(turns):
    assert (
        list(CODEC.read(["".join(segment[2] for segment in CODEC.write(turns))]))
        == turns
    )


def test_edge_case_and_long_conversations_round_trip(spark, any_scale):
    conversations = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (1, None, "c"),
            (None, "x", "d"),
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], f"[INST]{turn}")
            for turn in range(12_000)
        ],
        None: [(0, "user", "hi"), (1, "assistant", generate_text(0, 100_000))],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        is_valid = conv_id in (3, None)
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], is_valid)
        )

    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = make_turns_df(spark, rows[::-1])
    for result_df in (
        chat.format_and_verify(turns),
        chat.verify_round_trip(chat.format_chats(turns)),
    ):
        assert_same_rows(result_df.drop("formatted_chars", "first_error"), expected)


def test_skewed_conversation_is_split_across_tasks_with_same_result(spark):
    roles = random.Random(0).choices(
        ["user", "assistant", "system", "tool"], [4, 4, 1, 9], k=3000
    )
    rows = [(1, turn // 2, role, str(turn)) for turn, role in enumerate(roles)]
    turns_df = make_turns_df(
        spark, [*rows, (1, None, "user", "last"), (2, 0, "user", "short")]
    )
    with force_large_data_plans(spark, 100), session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        segments = collect_rows(
            chat.format_chats(turns_df).withColumn("task", F.spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in segments], chat.format_chats(turns_df))
    assert max(Counter(row[-1] for row in segments).values()) < len(segments) / 2


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_rows(
            chat.verify_round_trip(chat.format_chats(make_turns_df(spark, [])))
        )
        == []
    )


@pytest.mark.parametrize("opening", ["", "[INST]", "[IN", "a&b", "60"])
def test_rejects_ambiguous_templates(opening):
    with pytest.raises(ValueError):
        replace(TEMPLATE, opening=opening)
