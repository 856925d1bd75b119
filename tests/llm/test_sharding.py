"""Tests for sharding: balanced sizes, contiguous slots and a single shuffle."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tenorlake.llm import jobs
from tenorlake.llm.sharding import ROW_OVERHEAD, row_size, shard_documents, write_shards
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_records, to_sorted_tuples


def assert_balanced(rows, n_shards, tolerance):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean = sizes.total() / n_shards
    max_deviation = max(tolerance * mean, *(row["size"] for row in rows))
    assert sizes.keys() <= set(range(n_shards))
    assert all(abs(sizes[shard] - mean) <= max_deviation for shard in range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_job_shards_all_documents_evenly_in_one_shuffle(spark, corpus_dir, corpus_sql):
    manifest = jobs.shard_manifest(spark, corpus_dir)
    assert (
        manifest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_balanced(to_records(manifest), 40, 0.001)
    texts = [
        (row["doc_id"], row["text"].encode()) for row in corpus_sql("FROM documents")
    ]
    expected = sorted(
        (doc_id, len(text) + ROW_OVERHEAD, zlib.crc32(text)) for doc_id, text in texts
    )
    assert to_sorted_tuples(manifest, "doc_id", "size", "text_crc32") == expected


def test_skewed_duplicates_are_split_independently_of_task_size(spark):
    docs = create_documents(
        spark,
        ["copy"] * 2000 + [generate_prose(seed, seed % 7) for seed in range(2000)],
    )
    single_range_df, multi_range_df = (
        shard_documents(docs, 7, 0.0, task_bytes=size) for size in (10**9, 5000)
    )
    assert_balanced(to_records(multi_range_df.withColumn("size", row_size())), 7, 0.0)
    assert to_sorted_tuples(
        single_range_df, "doc_id", "shard", "slot"
    ) == to_sorted_tuples(multi_range_df, "doc_id", "shard", "slot")


@pytest.mark.parametrize("n_shards", [1, 9])
def test_identical_rows_do_not_skew_shards_or_tasks(spark, n_shards):
    rows = (
        [(None, None)] * 1500
        + [(7, "copy")] * 1500
        + [f"text {n}" for n in range(1500)]
    )
    docs = with_clashing_columns(create_documents(spark, rows))
    sharded_df = shard_documents(docs, n_shards, task_bytes=4000)
    assignments = to_records(
        sharded_df.withColumns({"size": row_size(), "task": F.spark_partition_id()})
    )
    assert_balanced(assignments, n_shards, 0.001)
    assert to_sorted_tuples(sharded_df, "doc_id", "text", "key") == to_sorted_tuples(
        docs, "doc_id", "text", "key"
    )
    task_sizes = Counter()
    for row in assignments:
        task_sizes[row["task"]] += row["size"]
    assert max(task_sizes.values()) <= 2 * 4000


def test_small_duplicate_groups_stay_in_one_shard(spark):
    docs = create_documents(spark, [f"text {n // 3}" for n in range(900)] + ["x" * 100])
    assignments = to_sorted_tuples(shard_documents(docs, 20), "text", "shard")
    assert len(set(assignments)) == 301


@pytest.mark.parametrize("n_shards", [1, 40])
def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path, n_shards):
    docs = with_clashing_columns(create_documents(spark, edge_case_rows()))
    sharded_df = shard_documents(docs.withColumn("shard", docs["lang"]), n_shards)
    assert sharded_df.dtypes == [*docs.dtypes, ("shard", "int"), ("slot", "bigint")]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df, "doc_id", "text", "key") == to_sorted_tuples(
        docs, "doc_id", "text", "key"
    )
    assert_balanced(
        to_records(written_df.withColumn("size", row_size())), n_shards, 0.001
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(create_documents(spark, []), 4).collect() == []
