"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re

import pytest

from tenorlake.llm import jobs
from tenorlake.llm.components import connected_components
from tenorlake.llm.near_dedup import (
    drop_near_duplicates,
    min_similarity_estimate,
    near_duplicates,
)
from tenorlake.llm.shingles import Similarity
from tenorlake.session import create_small_df
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    replace_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingle_set(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force(texts, width):
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (a, b)
        for a, first in enumerate(shingle_sets)
        for b, second in enumerate(shingle_sets[:a])
        if first and 100 * len(first & second) >= 80 * len(first | second)
    ]
    labels = connected_component_labels(range(len(shingle_sets)), edges)
    return [(i, len(shingle_sets[i]), label, i == label) for i, label in labels.items()]


def make_near_duplicate_texts():
    """Generate variants around the similarity threshold, a long chain, templates and short texts."""
    rng = random.Random(0)
    texts = [
        replace_words(generate_prose(1, 150), seed, rng.randint(1, 7))
        for seed in range(200)
    ]
    texts.append(generate_prose(2, 150))
    for seed in range(80):
        texts.append(replace_words(texts[-1], seed, 2))
    texts += [
        f"{generate_prose(3, 80)} {generate_prose(100 + n, rng.randint(1, 40))}"
        for n in range(100)
    ]
    texts += [
        replace_words(generate_prose(300 + n // 3, 60), n, n % 3) for n in range(60)
    ]
    texts += ["One two", "one  TWO", "one two three", "Éa", "éa"]
    rng.shuffle(texts)
    return texts


def test_job_matches_equivalent_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(jobs.equivalent_sql("near_duplicate_groups"))
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("limits", [{}, {"short_list": 1, "shingles_per_block": 2000}])
def test_groups_match_brute_force_regardless_of_limits(spark, limits):
    texts = make_near_duplicate_texts()
    # Threshold boundary: a Jaccard similarity of 40/50 is exactly 80%, and 40/51 is just below.
    texts += [
        generate_prose(4, 44),
        generate_prose(4, 54),
        generate_prose(5, 44),
        generate_prose(5, 55),
    ]
    expected = brute_force(texts, width=5)
    assert [row[3] for row in expected[-4:]] == [True, False, True, True]
    assert (
        to_sorted_tuples(
            near_duplicates(create_documents(spark, texts), **limits).drop("row_key")
        )
        == expected
    )


def test_edge_case_dedup_keeps_one_row_per_group_and_all_blanks(spark):
    docs = with_clashing_columns(create_documents(spark, edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (i,) for i in (None, -8, 1, 2, 3, 4, 5, 6, 6, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "text", ["", " ", "a", "A b\x0bc", "a " * 6, "a\xa0b a b a b", generate_prose(1)]
)
def test_each_shingle_has_one_hash(text):
    similarity = Similarity(width=4)
    size = len(shingle_set(text, 4))
    assert (
        len(similarity.hashes(text.encode()))
        == len(similarity.shingles(text.encode()))
        == size
    )


def test_cutoff_increases_with_sketch_size_and_undersized_sketch_raises():
    assert (
        0.4
        < min_similarity_estimate(0.8, 64, 1e-8)
        < min_similarity_estimate(0.8, 256, 1e-8)
        < 0.8
    )
    with pytest.raises(ValueError, match="too small"):
        min_similarity_estimate(0.8, 4, 1e-8)


def test_connected_components_of_chain_and_star_exceeding_task_limit(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 700)),
        (400, 401),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=120
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(to_sorted_tuples(components_df)) == connected_component_labels(
        nodes, edges
    )
