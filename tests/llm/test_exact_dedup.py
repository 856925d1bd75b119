"""Tests for exact deduplication."""

from pyspark.sql import functions as F

from tenorlake.llm import jobs
from tenorlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    remove_whitespace,
)
from tests.llm.corpora import create_documents, edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_equivalent_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(jobs.equivalent_sql("exact_duplicate_groups"))
    assert_same_rows(jobs.exact_duplicate_groups(spark, corpus_dir), expected)


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs_df = create_documents(spark, ["ab", "cd", "ab", "cd", "ef", "alone"])
    assert to_sorted_tuples(
        find_exact_duplicates(docs_df, content_hash=F.length), *RESULT_COLUMNS
    ) == [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 1, 2, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_rank_takes_precedence_over_doc_id(spark):
    docs_df = create_documents(spark, ["ab", "a\tb\r", "a\x0bb\n", "a\xa0b"])
    groups_df = find_exact_duplicates(
        docs_df, remove_whitespace(F.col("text")), -F.length("text")
    )
    assert to_sorted_tuples(groups_df, "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_deduplicates_edge_case_rows_by_text(spark):
    docs_df = with_clashing_columns(create_documents(spark, edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "hash") == [
        (i, "mine") for i in (None, -8, 1, 3, 4, 5, 6, 6, 9)
    ]
    duplicates_df = find_exact_duplicates(docs_df).filter("keep_id IN (4, 5)")
    assert to_sorted_tuples(duplicates_df, *RESULT_COLUMNS) == [
        (None, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents(spark, [])).count() == 0
