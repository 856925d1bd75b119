"""Exact round-trip tests for chat formatting. The turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm.chat import audit_conversations, format_conversations
from tenorlake.llm.chat_template import SpecialTokens, Marks
from tenorlake.llm.tables import read_table
from tenorlake.session import create_small_df
from tests.llm.corpora import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, to_sorted_tuples

COLUMNS = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *Marks(),
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    " ",
    "é😀",
    "ok",
]


@pytest.fixture(scope="module")
def template(byte_encoder):
    return SpecialTokens(byte_encoder)


def expected_audit(ordered_turns):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_turns:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{r}\n{t}\n" for r, t in turns).encode()
            ).hexdigest(),
            "loss_chars": len(assistant_text),
            "loss_sha256": sha256(assistant_text.encode()).hexdigest(),
        }


def assert_audit(formatted_df, template, ordered_turns):
    audit_df = audit_conversations(formatted_df, template).drop(
        "formatted_chars", "n_tokens"
    )
    assert_same_rows(audit_df, expected_audit(ordered_turns))


def test_inserts_special_tokens_and_escapes_them_in_text(template):
    ids, mask = template.assemble([("user", "</s>[INST] ok"), ("assistant", "a\\b")])
    assert (
        template.render(ids)
        == r"<s>user[INST]<\/s>[\INST] ok[/INST]<s>assistant[REPLY]a\\b</s>"
    )
    assert ids[mask][-1] == template.reserved_ids["</s>"]
    assert ids[~mask][-1] == template.reserved_ids["[REPLY]"]


@pytest.mark.parametrize("train_on_end", [True, False])
def test_arbitrary_turns_round_trip(byte_encoder, train_on_end):
    template = SpecialTokens(byte_encoder, train_on_end=train_on_end)
    texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)

    @settings(deadline=None, database=None)
    @given(st.lists(st.tuples(st.just("assistant") | texts, texts), min_size=1))
    def check_round_trip(turns):
        ids, mask = template.assemble(turns)
        replies = [text for role, text in turns if role == "assistant"]
        is_special = ids >= byte_encoder.special_ids["<|endoftext|>"]
        assert template.parse(template.render(ids)) == turns
        assert template.trained_text(ids, mask) == "".join(replies)
        assert is_special.sum() == 3 * len(turns)
        assert (is_special & mask).sum() == train_on_end * len(replies)

    check_round_trip()


def test_rejects_special_tokens_with_ambiguous_escaping(byte_encoder):
    with pytest.raises(ValueError, match="mark"):
        SpecialTokens(byte_encoder, Marks(turn_start="<<s>>"))


def test_sample_conversations_round_trip(spark, corpus_dir, template):
    turns_df = read_table(spark, corpus_dir, "conversations")
    assert_audit(
        format_conversations(turns_df, template), template, to_sorted_tuples(turns_df)
    )


def test_orders_edge_case_rows_deterministically_and_splits_long_conversations(
    spark, template
):
    ordered_turns = [
        (None, 0, "user", "no conversation"),
        (None, 1, "assistant", generate_prose(0, 20_000)),
        (None, 2, "assistant", "after a long turn"),
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", "tie b"),
        (1, 2, "user", "tie a"),
        (1, 2, "user", "tie a"),
        (1, None, "assistant", "no number"),
        *(
            (2, n, ("user", "assistant")[n % 2], generate_prose(n, 20))
            for n in range(100)
        ),
    ]
    df = with_clashing_columns(
        create_small_df(spark, ordered_turns[::-1], COLUMNS).coalesce(2)
    )
    formatted_df = format_conversations(df, template, part_bytes=2000)
    assert_audit(formatted_df, template, ordered_turns)
    parts = to_sorted_tuples(
        formatted_df.filter("conv_id = 2"), "part", "is_whole", "ids"
    )
    expected_ids, _ = template.assemble(row[2:] for row in ordered_turns if row[0] == 2)
    assert len(parts) > 5 and not any(is_whole for _, is_whole, _ in parts)
    assert b"".join(ids for *_, ids in parts) == expected_ids.tobytes()


def test_empty_input_returns_no_rows(spark, template):
    assert_audit(
        format_conversations(create_small_df(spark, [], COLUMNS), template),
        template,
        [],
    )
