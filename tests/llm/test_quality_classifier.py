"""Tests for the quality classifier: held-out accuracy and shrinkage of site rates."""

import pytest
from pyspark.sql import functions as F

from tenorlake.llm import jobs
from tenorlake.llm.quality_classifier import classify_quality
from tenorlake.llm.tables import read_table
from tenorlake.session import create_small_df
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_records, to_sorted_tuples


def classify(spark, docs, labels=(), urls=()):
    return classify_quality(
        docs,
        create_small_df(spark, labels, "doc_id long, quality int"),
        create_small_df(spark, urls, "doc_id long, url string"),
    )


def test_predicts_held_out_labels(spark, corpus_dir):
    docs = read_table(spark, corpus_dir)
    labels = read_table(spark, corpus_dir, "labels")
    urls = docs.select("doc_id", F.concat(F.lit("//"), "source").alias("url"))
    scores = classify_quality(
        docs, labels.filter("doc_id % 3 > 0"), urls, max_training_rows=200
    )
    held_out = to_records(scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"))
    for quality in (0, 1):
        correct = [
            row["kept"] == quality for row in held_out if row["quality"] == quality
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_job_scores_every_document_once(spark, corpus_dir):
    scores = to_records(jobs.quality_scores(spark, corpus_dir))
    expected_ids = to_sorted_tuples(read_table(spark, corpus_dir), "doc_id")
    assert sorted((row["doc_id"],) for row in scores) == expected_ids
    assert all(
        0 <= row["quality_score"] <= 1 and row["host"] and row["path"] for row in scores
    )


def test_uninformative_text_uses_site_rates_with_shrinkage_for_sparse_sites(spark):
    # Synthetic sites with (good, bad) label counts. Each also gets one unlabelled document.
    sites = {
        "https://www.Good.test:80/news/": (58, 2),
        "https://good.test/blog/": (57, 3),
        "https://good.test/spam/": (2, 38),
        "https://good.test/new/": (0, 0),
        "https://bad.test/a/": (3, 57),
        "https://bad.test/new/": (0, 0),
        "https://fine.test/a/": (55, 5),
        "https://rare.test/a/": (0, 1),
        "https://unseen.test/a/": (0, 0),
    }
    labels_by_url = {
        url: [None] + [1] * good + [0] * bad for url, (good, bad) in sites.items()
    }
    pages = [(url, quality) for url in sites for quality in labels_by_url[url]]
    scores = classify(
        spark,
        create_documents(spark, [generate_prose(1)] * len(pages)),
        [(i, quality) for i, (_, quality) in enumerate(pages)],
        [(i, f"{url}{i}?q=/x/") for i, (url, _) in enumerate(pages)],
    )
    rows = to_records(scores)
    site_scores = {
        (r["host"], r["path"]): r["quality_score"] for r in rows if r["label"] is None
    }
    global_rate = site_scores["unseen.test", "a"]
    assert global_rate == pytest.approx(176 / 283, abs=0.01)
    assert (
        site_scores["good.test", "news"] > 0.9
        and site_scores["good.test", "spam"] < 0.15
    )
    assert (
        site_scores["bad.test", "new"]
        < 0.15
        < global_rate
        < site_scores["good.test", "new"]
    )
    assert site_scores["bad.test", "a"] < site_scores["rare.test", "a"] < global_rate
    (only_labelled_row,) = (
        r for r in rows if r["host"] == "rare.test" and r["label"] == 0
    )
    assert only_labelled_row["quality_score"] == pytest.approx(global_rate)


def test_unlabelled_site_rates_are_inferred_from_text(spark):
    # Synthetic hosts with (prose, spam) page counts. Only the first has labels.
    hosts = {"labelled": (60, 60), "clean": (57, 3), "spam": (3, 57), "tiny": (0, 2)}
    pages = [
        (host, i < good)
        for host, (good, bad) in hosts.items()
        for i in range(good + bad)
    ]
    texts = [
        generate_prose(i) if good else f"$$ BUY {i} | " * 30
        for i, (_, good) in enumerate(pages)
    ]
    scores = classify(
        spark,
        create_documents(spark, texts),
        [(i, int(good)) for i, (host, good) in enumerate(pages) if host == "labelled"],
        [(i, f"//{host}/a/") for i, (host, _) in enumerate(pages)],
    )
    host_rates = dict(
        to_sorted_tuples(
            scores.groupBy("host").agg(F.avg("path_rate").alias("r")), "host", "r"
        )
    )
    assert (host_rates["spam"], host_rates["clean"]) == pytest.approx(
        (0.05, 0.95), abs=0.02
    )
    assert host_rates["spam"] + 0.1 < host_rates["tiny"] < host_rates["labelled"]
    assert to_sorted_tuples(scores, "doc_id", "kept") == [
        (i, good) for i, (_, good) in enumerate(pages)
    ]


def test_uninformative_text_does_not_dilute_site_labels(spark):
    urls = [(i, "//good.test/" if i % 2 else "//bad.test/") for i in range(1000)]
    labels = [(i, i % 2) for i in range(40)]
    scores = classify(
        spark, create_documents(spark, [generate_prose(1)] * 1000), labels, urls
    )
    assert all(
        abs(r["quality_score"] - r["doc_id"] % 2) < 0.1 for r in to_records(scores)
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = with_clashing_columns(create_documents(spark, edge_case_rows()))
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 1),
        (5, 0),
        (6, None),
        (None, 1),
        (9, 7),
        (77, 1),
    ]
    urls = [
        (4, "http://b.test/x/1"),
        (4, "http://a.test/1"),
        (5, None),
        (None, "http://c.test/"),
    ]
    rows = to_sorted_tuples(
        classify(spark, docs, labels, urls), "doc_id", "host", "label", "quality_score"
    )
    assert len(rows) == len(edge_case_rows()) and all(0 < row[3] < 1 for row in rows)
    assert [row[:3] for row in rows if row[0] in (None, 4, 5, 9)] == [
        *[(None, "", None)] * 2,
        (4, "a.test", 1.0),
        *[(5, "", 0.5)] * 2,
        (9, "", None),
    ]


def test_no_labels_give_neutral_score_and_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(
        classify(spark, create_documents(spark, ["a"])), "quality_score"
    ) == [(0.5,)]
    assert classify(spark, create_documents(spark, []), [(1, 1)]).count() == 0
