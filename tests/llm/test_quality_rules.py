"""Tests for quality rules: text counts and filtering of injected low-quality documents."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenorlake.llm import jobs
from tenorlake.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
)
from tenorlake.llm.text_measures import (
    CHARACTER_CLASSES,
    CharacterClassCounter,
    WordCounts,
    word_counts,
)
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import to_records, to_sorted_tuples


def reference_counts(text):
    words, lines = split_words(text), text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*"é😀#|\n\r\x0b\x1c\xa0 ", "a ", "a b ", "a\n"])).map(
        "".join
    )
)
def test_word_counts_match_reference(text):
    assert word_counts(text) == reference_counts(text)


def test_classifies_characters_across_unicode_scripts():
    histogram = CharacterClassCounter().histogram("éЖ中٣\xa0\n«!😀")
    assert histogram.tolist() == [1] * len(CHARACTER_CLASSES)


def test_jensen_shannon_distance_of_known_distributions(spark):
    distributions = ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5])
    distances = [
        jensen_shannon_distance(F.lit([1.0, 0.0]), F.lit(other))
        for other in distributions
    ]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [0, 1, 0.557923]
    )


def test_job_matches_reference_counts_and_agrees_with_labels(
    spark, corpus_dir, corpus_sql
):
    results = {
        row["doc_id"]: row
        for row in to_records(jobs.quality_verdicts(spark, corpus_dir))
    }
    confusion_matrix = Counter()
    for row in corpus_sql("FROM documents LEFT JOIN labels USING (doc_id)"):
        result, counts = results.pop(row["doc_id"]), reference_counts(row["text"])
        assert tuple(result[name] for name in WordCounts._fields) == counts
        assert result["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (result["base_failed"] and result["kept"])
        confusion_matrix[row["quality"], result["kept"]] += not result["base_failed"]
    assert not results
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_rejects_low_quality_text_even_when_its_duplicates_outnumber_prose(spark):
    rows = [
        (n, generate_prose(n, 60 + 5 * n, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 40)
    ]
    words = generate_prose(99, 400).split()
    bad_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(map(str, range(400))),
    ]
    bad_texts += [
        " ".join(word for word in words if len(word) > 4),
        generate_prose(98, 400, "fr"),
    ]
    rows += [
        (100 + n, text, "en") for n, text in enumerate(bad_texts + bad_texts[:1] * 200)
    ]
    filtered_df = assess_quality(create_documents(spark, rows)).filter("kept")
    assert to_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(80)]


def test_rules_apply_to_edge_case_rows(spark):
    rows = edge_case_rows() + [(100 + n, generate_prose(100 + n)) for n in range(30)]
    docs = with_clashing_columns(
        create_documents(spark, [*rows, (10, generate_prose(10).upper(), None)])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = (None, None, -8, 4, 5, 5, 6, 6, *range(100, 130))
    assert to_sorted_tuples(filtered_df, "doc_id") == [(doc_id,) for doc_id in expected]


def test_small_corpus_has_no_reference_distribution_and_empty_input_returns_no_rows(
    spark,
):
    assert to_sorted_tuples(
        assess_quality(create_documents(spark, [generate_prose(1)])),
        "kept",
        "class_distance",
    ) == [(True, None)]
    assert assess_quality(create_documents(spark, [])).count() == 0
