"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from os.path import commonprefix

import pytest

from tenorlake.llm import jobs
from tenorlake.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import to_records, to_sorted_tuples


def within_edit_distance(max_edits, left, right):
    """Return whether two lines are at most ``max_edits`` (0 or 1) edits apart.

    Lines are within one edit if removing their common prefix and suffix leaves at most one
    character of each.
    """
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return max(len(left), len(right)) - prefix_len - suffix_len <= max_edits


def brute_force(texts, max_edits, min_chars, min_edit_chars):
    def is_duplicate(line, other):
        return within_edit_distance(
            max_edits if min(len(line), len(other)) >= min_edit_chars else 0,
            line,
            other,
        )

    seen_lines = set()
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            is_eligible = len(line) >= min_chars
            if is_eligible and any(is_duplicate(line, other) for other in seen_lines):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_lines |= {line} if is_eligible else set()
        yield doc_id, "\n".join(retained_lines), removed_indices


def apply_random_edits(line, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "min_edit_chars"),
    [(1, 1, 1), (1, 12, 1), (0, 5, 1), (1, 1, 24)],
)
def test_near_duplicate_removal_matches_brute_force(
    spark, max_edits, min_chars, min_edit_chars
):
    rng = random.Random(min_chars)
    originals = ["".join(rng.choices("aaab😀", k=size)) for size in range(70)]
    lines = [
        apply_random_edits(original, rng) for original in rng.choices(originals, k=720)
    ]
    texts = ["\n".join(lines[start : start + 12]) for start in range(0, len(lines), 12)]
    result_df = drop_repeated_lines(
        create_documents(spark, texts), max_edits, min_chars, min_edit_chars
    )
    expected = list(brute_force(texts, max_edits, min_chars, min_edit_chars))
    assert to_sorted_tuples(result_df, "doc_id", "text", "removed_lines") == expected


def test_removes_short_boilerplate_but_keeps_blank_and_numbered_lines(spark):
    texts = [
        "Step 1\n\n \r\nAll rights reserved.",
        "Step 2\n\n \r\nAll rights reserved.\nStep 1",
    ]
    result_df = drop_repeated_lines(create_documents(spark, texts))
    assert to_sorted_tuples(result_df, "text", "removed_lines") == [
        (texts[0], []),
        ("Step 2\n\n \r", [3, 4]),
    ]


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = generate_prose(8, 40_000)
    rows = [
        *edge_case_rows(),
        (10, f"{long_line[:150_000]}é{long_line[150_000:]}\nend"),
        (11, f"é{long_line}é"),
    ]
    docs_df = with_clashing_columns(create_documents(spark, rows))
    result_df = drop_repeated_lines(docs_df)
    assert result_df.dtypes == [*docs_df.dtypes, ("removed_lines", "array<int>")]
    changed_texts = {(None, generate_prose(4)): "", rows[-2]: "end"}
    expected = [(row[0], changed_texts.get(row, row[1])) for row in rows]
    assert to_sorted_tuples(result_df, "doc_id", "text") == to_sorted_tuples(
        create_documents(spark, expected), "doc_id", "text"
    )


def test_job_deduplicates_lines_without_python_udfs(spark, corpus_dir, corpus_sql):
    result_df = jobs.deduplicated_lines(spark, corpus_dir)
    assert "Arrow" not in result_df._jdf.queryExecution().toString()
    rows = to_records(result_df)
    lines = [
        line for row in rows for line in row["text"].split("\n") if split_words(line)
    ]
    assert len(lines) == len(set(lines))
    originals = {row["doc_id"]: row["text"] for row in corpus_sql("FROM documents")}
    assert all(
        (row["text"] == originals[row["doc_id"]]) != bool(row["removed_lines"])
        for row in rows
    )
    assert len(rows) == len(originals)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents(spark, [])).count() == 0
