"""Tests for data mixing, checked against hand-computed budgets and a sort-based prefix scan."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenorlake.llm import jobs
from tenorlake.llm.mixing import Level, Mixture, apply_mixture, plan_mixture
from tenorlake.llm.recipe import DOMAIN_WEIGHTS
from tenorlake.session import create_small_df
from tests.llm.corpora import create_documents, edge_case_rows, with_clashing_columns
from tests.support import to_records, to_sorted_tuples

COLUMNS = "doc_id long, n_tokens long, lang string, source string"
LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source")]
SUPPLY = {"en a": 100, "en b": 1000, "en c": 1000, "fr a": 5000, "xx a": 500}


def sizes(spark):
    """Create a DataFrame of documents whose token counts cycle through 1, 3, 6 and 0."""
    rows = [
        (n, *leaf.split())
        for leaf in SUPPLY
        for n in [1, 3, 6, 0] * (SUPPLY[leaf] // 10)
    ]
    return create_small_df(
        spark, [(i, *row) for i, row in enumerate(rows)], COLUMNS
    ).coalesce(2)


@pytest.mark.parametrize(
    ("settings", "budgets"),
    [
        # The en/a shortfall is redistributed to its siblings, and French keeps its 25% share.
        ({"total_tokens": 2000}, [100, 700, 700, 500]),
        # The French share grows only once all English sources are exhausted.
        ({"total_tokens": 4000}, [100, 1000, 1000, 1900]),
        (
            {"total_tokens": 4000, "max_epochs": 2, "overrides": {("en", "b"): 1.5}},
            [200, 1680, 1120, 1000],
        ),
        ({"share": 9.0, "max_epochs": 2}, [200, 2000, 2000, 10000]),
    ],
)
def test_selects_shortest_prefix_that_meets_each_leaf_budget(spark, settings, budgets):
    mixture = Mixture(LEVELS, seed=5, **settings)
    docs_df = sizes(spark)
    plan_df = plan_mixture(docs_df, mixture)
    assert [
        budget for _, budget in to_sorted_tuples(plan_df, "path", "budget")
    ] == budgets

    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1])))
    sort_columns = [
        "epoch",
        mixture.order(F.col("epoch")),
        "doc_id",
        "n_tokens",
        "lang",
        "source",
    ]
    remaining_budget = Counter(dict(zip(SUPPLY, budgets, strict=False)))
    expected = []
    for epoch, _, doc_id, n_tokens, *leaf in to_sorted_tuples(epochs_df, *sort_columns):
        if n_tokens and remaining_budget[" ".join(leaf)] > 0:
            remaining_budget[" ".join(leaf)] -= n_tokens
            expected.append((doc_id, epoch))
    mixed_df = apply_mixture(docs_df, plan_df, mixture).filter("n_tokens > 0")
    assert to_sorted_tuples(mixed_df, "doc_id", "epoch") == sorted(expected)


def test_job_token_shares_approximate_domain_weights(spark, corpus_dir):
    token_counts = Counter()
    for row in to_records(jobs.mixed_documents(spark, corpus_dir)):
        token_counts[row["leaf"].split("/")[0]] += row["n_tokens"]
    shares = {
        domain: 100 * count / token_counts.total()
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=3)


def test_includes_each_edge_case_row_once_per_epoch(spark):
    docs_df = with_clashing_columns(
        create_documents(spark, edge_case_rows())
    ).withColumn("epoch", F.lit("mine"))
    mixture = Mixture(LEVELS, share=2.0, max_epochs=2)
    plan_df = plan_mixture(docs_df.withColumn("n_tokens", F.length("text")), mixture)
    expected = [
        (*row, n)
        for row in to_sorted_tuples(docs_df, "doc_id", "text", "path")
        for n in (0, 1)
    ]
    actual = to_sorted_tuples(
        apply_mixture(docs_df, plan_df, mixture), "doc_id", "text", "path", "epoch"
    )
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    empty_df = create_small_df(spark, [], COLUMNS)
    mixture = Mixture(LEVELS)
    assert (
        apply_mixture(empty_df, plan_mixture(empty_df, mixture), mixture).count() == 0
    )
    with pytest.raises(ValueError, match="from 0"):
        Mixture([Level("lang", {"en": -1})])
