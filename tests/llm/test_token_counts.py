"""Tests for token counts against full-text encoding with each tokenizer's reference library."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenorlake.llm import jobs
from tenorlake.llm.encoders import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_BPE_FILE,
    ByteLevelBpeEncoder,
    load_encoder,
)
from tenorlake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples

TEXT_FRAGMENTS = [
    *"ab é1.'s\n\t\r▁\xa0\u2028\x1c😀𐀀中",
    "  ",
    " the",
    "<|endoftext|>",
    "</s>",
]


def load_reference_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_job_matches_reference_encoder(spark, corpus_dir, corpus_sql):
    encode = load_reference_encoder(SENTENCEPIECE_BPE_FILE)
    expected = corpus_sql("SELECT doc_id, strlen(text) AS n_bytes, text FROM documents")
    for row in expected:
        row["n_tokens"] = len(encode(row.pop("text")))
        row["over_limit"] = row["n_tokens"] > 4096
    assert_same_rows(jobs.token_lengths(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_BPE_FILE, BYTE_BPE_FILE, "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(0)
    encode = load_reference_encoder(name)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(1, 150)]
    # Runs with no safe split point force the chunk overlap to grow.
    texts += [
        generate_prose(1),
        "a" * 300,
        " " * 200 + "x",
        f"start {'er' * 150} end {'=' * 99}",
    ]
    counts = count_tokens(
        create_documents(spark, texts), load_encoder(name), (), 16, overlap_chars=3
    )
    assert to_sorted_tuples(counts, "doc_id", "n_tokens") == list(
        enumerate(map(len, map(encode, texts)))
    )


def test_counts_tokens_for_all_edge_case_rows(spark):
    docs = with_clashing_columns(create_documents(spark, edge_case_rows()))
    encode = load_reference_encoder(SENTENCEPIECE_BPE_FILE)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(encode(text)),
            "lang": lang,
        }
        for doc_id, text, lang in to_sorted_tuples(
            docs.fillna({"text": ""}), "doc_id", "text", "lang"
        )
    ]
    assert_same_rows(
        count_tokens(docs, load_encoder(SENTENCEPIECE_BPE_FILE), ("lang",)), expected
    )


def test_empty_input_returns_no_rows(spark, byte_encoder):
    assert count_tokens(create_documents(spark, []), byte_encoder).count() == 0


def test_fast_byte_encoder_matches_reference_token_ids(byte_encoder):
    encode = load_reference_encoder(BYTE_BPE_FILE)

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5)).map("".join))
    def assert_matches_reference(text):
        ids = byte_encoder.encode(text)
        assert ids.tolist() == encode(text) and byte_encoder.decode(ids) == text

    assert isinstance(byte_encoder, ByteLevelBpeEncoder)
    assert_matches_reference()
    long_whitespace_text = "\n" * 1_200_000 + "x"
    assert byte_encoder.encode(long_whitespace_text).tolist() == encode(
        long_whitespace_text
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, byte_encoder):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'6F6BFF' AS STRING) AS text")
    expected = len(byte_encoder.encode("ok\ufffd"))
    assert to_sorted_tuples(
        count_tokens(docs, byte_encoder), "n_bytes", "n_tokens"
    ) == [(3, expected)]
