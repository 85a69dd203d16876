"""Tests for chat formatting with black-box template rendering. All turns are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from docshred.llm.chat import format_conversations, render_with_spans
from docshred.llm.chat_audit import audit_conversations
from docshred.llm.chat_templates import CHATML, INSTRUCTION, Turn
from docshred.llm.tables import read_conversations
from docshred.workspace import create_small_dataframe
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
FRAGMENTS = "</s> <s> [INST] [/INST] [/ROLE] [/TURN] <|im_end|> &#60; & # ; < [ / s > {text} PROBE0END é 𠮷".split()
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*FRAGMENTS, " ", "\n", "user"])).map(
    "".join
)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    ),
    min_size=1,
)


def expected_digests(turns: list[tuple]) -> list[tuple]:
    sorted_turns = sorted(
        turns,
        key=lambda row: (row[1] is not None, row[1] or 0, row[2] or "", row[3] or ""),
    )
    digests = []
    for conv_id, messages in group_by_key(
        (conv_id, (role or "", text or "")) for conv_id, _, role, text in sorted_turns
    ).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append(
            (conv_id, len(messages), turns_digest, len(loss_text), loss_digest)
        )
    return digests


@pytest.mark.parametrize(
    "template", [INSTRUCTION, CHATML], ids=["instruction", "chatml"]
)
@settings(database=None, deadline=None, derandomize=True)
@given(turns=TURNS)
def test_turns_round_trip_and_spans_cover_text_contiguously(template, turns):
    text, spans, rewritten_at = render_with_spans(
        template.render, [Turn(*map(template.escape, turn)) for turn in turns]
    )
    assert rewritten_at is None
    assert template.parse(text) == turns
    assert [
        template.unescape(text[span.text_start : span.text_end]) for span in spans
    ] == [t.text for t in turns]
    assert [0, *(span.end for span in spans)] == [
        *(span.start for span in spans),
        len(text),
    ]


def forgetful(turns) -> str:
    """Render a conversation, dropping system turns and stripping reasoning from all but the last turn."""
    history = [
        Turn(role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
    ]
    return "".join(
        f"{role}: {text}\n" for role, text in [*history, turns[-1]] if role != "system"
    )


def test_detects_history_rewrite_and_aligns_spans_with_final_text(spark):
    messages = [
        ("system", "s"),
        ("user", "a"),
        ("assistant", "<think>x</think>b"),
        ("user", "b"),
        ("assistant", "user"),
    ]
    turns = [(1, i, *turn) for i, turn in enumerate(messages)] + [
        (2, i, *turn) for i, turn in enumerate(messages[:3])
    ]
    rewritten, unchanged = sorted(
        format_conversations(
            create_small_dataframe(spark, turns, SCHEMA), forgetful, str
        ).collect()
    )
    assert (rewritten.rewritten_at, unchanged.rewritten_at) == (3, None)
    assert rewritten.text == "user: a\nassistant: b\nuser: b\nassistant: user\n"
    spans = [(turn.text_start, turn.text_end, turn.loss) for turn in rewritten.turns]
    assert spans == [
        (None, None, False),
        (6, 7, False),
        (19, 20, True),
        (27, 28, False),
        (40, 44, True),
    ]


def test_span_starts_after_role_marker_when_text_equals_role():
    text, spans, _ = render_with_spans(CHATML.render, [Turn("assistant", "assistant")])
    assert text[: spans[0].text_start] == "<|im_start|>assistant\n"


def test_locates_text_containing_probe_strings():
    content = "".join(f"PROBE{i}END" for i in range(200_000))
    text, [span], _ = render_with_spans(CHATML.render, [Turn("user", content)])
    assert text[span.text_start : span.text_end] == content


EDGE_CASE_TURNS = [
    *((1, i, ["user", "assistant"][i % 2], f"turn {i} </s>") for i in range(-3, 40)),
    *((2, 1000 * i, "assistant", "far apart") for i in range(3)),
    *((3, 0, "assistant", f"tie {i % 5}") for i in range(11)),
    (4, None, None, None),
    (4, 0, "tool", ""),
    (4, 1, "assistant", "long 𠮷 " * 100_000),
    (None, 0, "user", "no id"),
    (None, 1, "assistant", None),
]


@pytest.mark.parametrize("part_turns", [1, 4, 256])
def test_edge_case_turns_round_trip_for_any_part_size(spark, part_turns):
    turns_df = create_small_dataframe(spark, EDGE_CASE_TURNS[::-1], SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS own", "3 AS turns"
    )
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    assert formatted_df.agg(F.max(size("turns"))).first()[0] <= part_turns
    assert_same_rows(
        audit_conversations(formatted_df).select(DIGEST_COLUMNS),
        expected_digests(EDGE_CASE_TURNS),
    )


def test_parts_of_long_conversation_concatenate_to_full_text(spark):
    turns = [row for row in EDGE_CASE_TURNS if row[0] == 1]
    parts = (
        format_conversations(create_small_dataframe(spark, turns, SCHEMA), part_turns=4)
        .orderBy("part", "piece")
        .collect()
    )
    full_text = INSTRUCTION.render(
        [Turn(role, INSTRUCTION.escape(text)) for _, _, role, text in turns]
    )
    assert "".join(part.text for part in parts) == full_text


def numbered(turns) -> str:
    return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns))


def user_first(turns) -> str:
    if turns[0].role == "assistant":
        raise ValueError("the assistant may not begin")
    return CHATML.render(turns)


@pytest.mark.parametrize(
    ("render", "cut"), [(forgetful, {2}), (numbered, set()), (user_first, set())]
)
def test_splits_long_conversation_only_if_text_is_preserved(spark, render, cut):
    base_turns = [Turn(["user", "assistant"][i % 2], f"turn {i}") for i in range(14)]
    conversations = {
        1: [*base_turns[:7], Turn("assistant", "<think>x</think>y"), *base_turns[8:]],
        2: base_turns,
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    parts = sorted(
        format_conversations(
            create_small_dataframe(spark, turns, SCHEMA), render, str, part_turns=4
        ).collect()
    )
    for conv_id, texts in group_by_key(
        (part.conv_id, part.text) for part in parts
    ).items():
        assert "".join(texts) == render(conversations[conv_id])
    assert {part.conv_id for part in parts if not part.whole} == cut


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    formatted_df = format_conversations(
        create_small_dataframe(spark, EDGE_CASE_TURNS, SCHEMA), part_turns=4
    ).filter("conv_id = 2")
    assert collect_rows(formatted_df.select("whole", size("turns"))) == [(True, 3)]


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(create_small_dataframe(spark, [], SCHEMA))
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_conversations(spark, sample_dir)
    formatted_df = format_conversations(turns_df, CHATML.render, CHATML.escape)
    assert_same_rows(
        audit_conversations(formatted_df, CHATML).select(DIGEST_COLUMNS),
        expected_digests(collect_rows(turns_df)),
    )
