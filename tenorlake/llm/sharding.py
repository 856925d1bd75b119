"""Shuffle a corpus into shards of equal byte size using histogram sort (Kalé and Krishnan 1993).

Rows are ordered by a seeded hash. Exact cumulative byte counts at candidate keys are aggregated
across partitions, and the candidates are refined until each boundary is within tolerance. The
search uses only keys and sizes; the texts are shuffled once, directly to their target partition.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.llm.frames import document_id, store, text_or_empty

ROW_OVERHEAD = 16
# A sort key is the text hash followed by the id hash, each with this many hex digits.
HASH_HEX_DIGITS = 16
# Sorts after every hex digit.
KEY_UPPER_BOUND = "g"
PROBES_PER_PASS = 16_384
# Ranges within a shard only limit task size, so they may deviate by 100% of their target size.
RANGE_TOLERANCE = 1.0


class Bucket(NamedTuple):
    """A histogram bucket: its key range, row count and byte size, and the totals preceding it."""

    first_key: str
    last_key: str
    rows: int
    size: int
    rows_below: int = 0
    size_below: int = 0


class Splitter(NamedTuple):
    """A range's start key. ``obstacle`` is any duplicate key that prevents an accurate split."""

    key: str
    rows_below: int
    obstacle: str = ""


def row_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus ``ROW_OVERHEAD``."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    A shard's size differs from the mean by at most the fraction ``tolerance`` or the largest row,
    whichever is greater. Identical texts are adjacent, and are split only if that bound requires it.
    Shards larger than ``task_bytes`` are sorted as several ranges, so task size stays bounded.

    Null text is sized as empty, long texts are never split, and null ids get no special handling.
    Duplicate rows are preserved; if a boundary must fall between them, they are first materialized
    with salted keys. Small inputs may leave shards empty, and empty input returns no rows. Existing
    ``shard`` or ``slot`` columns are overwritten, and all others are preserved.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.concat(_hex_hash(text_or_empty(), seed), _hex_hash(document_id(), seed))
    keyed = docs.select(
        key.alias("key"), row_size().alias("size"), F.struct("*").alias("row")
    )
    shard_starts, range_starts = _compute_boundaries(
        keyed, n_shards, tolerance, task_bytes
    )
    if skewed_keys := {
        splitter.obstacle for splitter in range_starts if splitter.obstacle
    }:
        keyed = _disambiguate_keys(keyed, skewed_keys, seed)
        shard_starts, range_starts = _compute_boundaries(
            keyed, n_shards, tolerance, task_bytes
        )

    shard_ids = [
        bisect_right(shard_starts, start.key, key=lambda s: s.key) - 1
        for start in range_starts
    ]
    slot_offsets = [
        start.rows_below - shard_starts[shard_id].rows_below
        for start, shard_id in zip(range_starts, shard_ids, strict=True)
    ]
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded_row = (
        F.col("row")
        .withField("shard", _array_literal(shard_ids, "int")[F.col("range")])
        .withField(
            "slot",
            _array_literal(slot_offsets, "long")[F.col("range")] + F.col("in_range"),
        )
    )
    return (
        keyed.withColumn("range", _find_range_index(F.col("key"), range_starts))
        .repartitionById(len(range_starts), "range")
        .withColumn("in_range", index_in_range)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`shard_documents` to a new directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _hex_hash(value: Column, seed: int) -> Column:
    return F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), HASH_HEX_DIGITS, "0")


def _disambiguate_keys(keyed: DataFrame, skewed_keys: set[str], seed: int) -> DataFrame:
    """Salt the given keys with a hashed row id, materialized so that retries see the same keys."""
    is_skewed = F.col("key").isin(*skewed_keys)
    salted_key = F.concat("key", _hex_hash(F.monotonically_increasing_id(), seed))
    salted = store(
        keyed.filter(is_skewed).withColumn("key", salted_key), "repeated-rows"
    )
    return keyed.filter(~is_skewed).union(salted)


def _compute_boundaries(
    keyed: DataFrame, n_shards: int, tolerance: float, task_bytes: int
) -> tuple[list[Splitter], list[Splitter]]:
    """Return the start boundaries of the shards and of the range partitions used to sort them."""
    sizes = store(keyed.drop("row"), "sizes")
    *totals, max_row_size = sizes.agg(*_bucket_aggregates(), F.max("size")).first()
    corpus = Bucket(*totals)
    shard_starts = [Splitter("", 0)]
    task_starts = []
    if corpus.rows:
        shard_starts += _find_splitters(
            sizes, corpus, n_shards, tolerance, max_row_size
        )
        if (n_tasks := math.ceil(corpus.size / task_bytes)) > n_shards:
            task_starts = _find_splitters(
                sizes, corpus, n_tasks, RANGE_TOLERANCE, max_row_size
            )
    return shard_starts, sorted({*shard_starts, *task_starts})


def _find_splitters(
    sizes: DataFrame, corpus: Bucket, n_ranges: int, tolerance: float, max_row_size: int
) -> list[Splitter]:
    """Refine the bucket around each target boundary until one of its edges is within tolerance."""
    tolerance_bytes = tolerance * corpus.size / n_ranges / 2
    pending = {corpus.size * i / n_ranges: corpus for i in range(1, n_ranges)}
    splitters = []
    while pending:
        buckets = _refine_buckets(sizes, set(pending.values()))
        targets, pending = list(pending), {}
        for target in targets:
            bucket = buckets[
                bisect_right(buckets, target, key=lambda b: b.size_below) - 1
            ]
            error, splitter = _nearer_edge(bucket, target)
            is_single_text = (
                bucket.first_key[:HASH_HEX_DIGITS] == bucket.last_key[:HASH_HEX_DIGITS]
            )
            max_error = (
                max(tolerance_bytes, max_row_size / 2)
                if is_single_text
                else tolerance_bytes
            )
            if error <= max_error:
                splitters.append(splitter)
            elif bucket.first_key == bucket.last_key:
                splitters.append(splitter._replace(obstacle=bucket.first_key))
            else:
                pending[target] = bucket
    return sorted(splitters)


def _refine_buckets(sizes: DataFrame, parents: set[Bucket]) -> list[Bucket]:
    """Split buckets on a longer key prefix, in one pass with a bounded result size."""
    prefix_len = min(
        len(commonprefix([parent.first_key, parent.last_key])) for parent in parents
    )
    extra_digits = max(1, int(math.log(PROBES_PER_PASS / len(parents), 16)))
    by_prefix = {parent.first_key[:prefix_len]: parent for parent in parents}
    histogram = (
        sizes.filter(F.substring("key", 1, prefix_len).isin(*by_prefix))
        .groupBy(F.substring("key", 1, prefix_len + extra_digits))
        .agg(*_bucket_aggregates())
        .collect()
    )
    buckets = []
    for prefix, children in groupby(sorted(histogram), lambda row: row[0][:prefix_len]):
        rows_below = by_prefix[prefix].rows_below
        size_below = by_prefix[prefix].size_below
        for _, first_key, last_key, n_rows, size in children:
            buckets.append(
                Bucket(first_key, last_key, n_rows, size, rows_below, size_below)
            )
            rows_below = rows_below + n_rows
            size_below = size_below + size
    return buckets


def _bucket_aggregates() -> tuple[Column, ...]:
    return F.min("key"), F.max("key"), F.count("*"), F.sum("size")


def _nearer_edge(bucket: Bucket, target: float) -> tuple[float, Splitter]:
    lower_edge = Splitter(bucket.first_key, bucket.rows_below)
    upper_edge = Splitter(
        bucket.last_key + KEY_UPPER_BOUND, bucket.rows_below + bucket.rows
    )
    offset = target - bucket.size_below
    return min((offset, lower_edge), (bucket.size - offset, upper_edge))


def _find_range_index(key: Column, splitters: list[Splitter]) -> Column:
    """Return the index of the last splitter at or below the key, using binary search."""
    starts = _array_literal([splitter.key for splitter in splitters], "string")
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(starts, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array as a single expression, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
