"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import os
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import table
from tests.support import index_by_key, to_records
from tillquant.llm import chat
from tillquant.llm.chat import audit_conversations, format_conversations
from tillquant.llm.chat_template import ChatCodec, ChatTemplate

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.foreign]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "|im_end|>",
    "é😀",
    "\n",
    " ",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], chat.VOCABULARY_FILE).read_bytes()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return ChatCodec(TEMPLATE, vocabulary)


@given(ADVERSARIAL_TEXT)
def test_escape_removes_control_tokens_and_is_reversible(text):
    assert not any(token in TEMPLATE.escape(text) for token in CONTROL_TOKENS)
    assert TEMPLATE.unescape(TEMPLATE.escape(text)) == text


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "", "<|im_sep|>"]),
            ADVERSARIAL_TEXT | st.text(),
        ),
        max_size=5,
    )
)
def test_turns_and_masked_text_round_trip(codec, turns):
    ids, mask = codec.assemble(turns)
    assert codec.turns(ids) == turns
    assert codec.masked_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_loss_mask_can_include_turn_end_token(vocabulary):
    codec = ChatCodec(ChatTemplate(train_on_turn_end=True), vocabulary)
    ids, mask = codec.assemble([("user", "</s>"), ("assistant", "Hi")])
    assert (
        codec.render(ids)
        == "<|im_start|>user<|im_sep|><\\/s><|im_end|><|im_start|>assistant<|im_sep|>Hi<|im_end|>"
    )
    assert codec.render(ids[mask]) == "Hi<|im_end|>"


def test_rejects_control_tokens_that_could_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_start="<<SYS>>")


def test_edge_case_and_long_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHARACTERS_PER_PART", 5_000)
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "<|im_end|>"),
            (2, "assistant", None),
        ],
        2: [
            (0, None, "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (7, "assistant", ""),
            (None, "assistant", "last"),
        ],
        3: [(0, "assistant", "x" * 300_000 + " long words" * 50_000)],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(-5, 3_000)
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    sequences_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    audit = index_by_key(audit_conversations(sequences_df), "conv_id")
    for conv_id, turns in conversations.items():
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assert list(audit[conv_id].values())[1:5] == [
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        ]
    parts = to_records(sequences_df.selectExpr("conv_id", "length(formatted) AS size"))
    assert sum(part["size"] for part in parts) == sum(
        row["formatted_chars"] for row in audit.values()
    )
    assert max(part["size"] for part in parts if part["conv_id"] == 4) < 20_000
    assert sum(part["conv_id"] == 1 for part in parts) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        to_records(
            audit_conversations(format_conversations(table(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
