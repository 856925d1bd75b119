"""Near-duplicate detection with bottom-k MinHash sketches.

One hash function orders all shingles, and a text's sketch is its k smallest hashes (Broder 1997).

1. Collapse texts with identical shingle sets into one node, so duplicates do not multiply the work.
2. Build an inverted index of sketch values to find which sketches overlap, and by how much.
3. Filter candidate pairs by similarity, estimated from the bottom k of the union of their sketches.
4. Verify each pair with the exact Jaccard similarity of the full shingle sets.
5. Group documents by the connected components of the verified pairs.

Long posting lists are never expanded into pairs. Nodes that could match through such lists alone
are flagged as ``crowded``, and :mod:`tenorlake.llm.crowds` finds their matches exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.components import connected_components
from tenorlake.llm.crowds import SHINGLES_PER_BLOCK, ShingleIndex
from tenorlake.llm.frames import (
    document_id,
    filter_kept_rows,
    map_rows,
    row_key,
    store,
    materialize_join_keys,
    text_or_empty,
)
from tenorlake.llm.shingles import Similarity


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    sketch_size: int = 64,
    miss_rate: float = 1e-8,
    short_list: int = 16,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group documents that match directly or transitively, and mark one per group as kept.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id), ``kept`` and ``row_key``. Identical shingle sets are detected by hash, and all
    other matches are verified on the actual shingles. The estimate misses a pair exactly at the
    threshold with probability ``miss_rate``, and more similar pairs far less often.
    ``short_list`` and ``shingles_per_block`` limit the work per posting list and per task, and do
    not affect the result.

    Null, empty and blank texts have no shingles and are always kept. Long texts are not truncated.
    Null ids sort last, and each group has exactly one kept row, even if the input has duplicate rows.
    Empty input returns no rows, and other columns are ignored.
    """
    similarity = similarity or Similarity()
    min_estimate = min_similarity_estimate(
        similarity.percent / 100, sketch_size, miss_rate
    )
    texts = docs.select(
        document_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    sketches = store(_compute_sketches(texts, similarity, sketch_size), "sketches")
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", "serial"
    )
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("leader"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.col("leader.serial")),
        "distinct-sets",
    )

    postings = _build_inverted_index(nodes)
    profiles = _build_node_profiles(nodes, postings, short_list, min_estimate)
    overlaps = _count_overlaps(postings.filter(F.col("listed") <= short_list))
    candidates = store(
        _find_candidate_pairs(overlaps, profiles, sketch_size, min_estimate),
        "candidates",
    )

    candidate_nodes = candidates.select(
        F.explode(F.array("a", "b")).alias("node")
    ).union(profiles.filter("crowded").select("node"))
    keys = profiles.join(candidate_nodes, "node", "semi").select(
        "row_key", "node", "crowded"
    )
    joined = texts.join(
        materialize_join_keys(keys, "suspect-keys"), "row_key"
    ).dropDuplicates(["row_key"])
    candidate_texts = store(joined, "suspect-texts")
    node_texts = candidate_texts.select("node", "text")

    index = ShingleIndex(
        candidate_texts.filter("crowded").select("node", "text"),
        similarity,
        shingles_per_block,
    )
    edges = _verify_pairs(
        candidates.union(index.likely_links()), node_texts, similarity
    )
    return _assign_components(
        sketches, nodes, index.complete(connected_components(edges))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicates`, with all columns unchanged."""
    return filter_kept_rows(docs, near_duplicates(docs, similarity))


def min_similarity_estimate(
    threshold: float, sketch_size: int, miss_rate: float
) -> float:
    """Return the highest estimate cutoff whose miss rate at ``threshold`` is at most ``miss_rate``.

    Shared values in the union's sketch are sampled without replacement, so their count has lower
    variance than the binomial distribution used here.
    """
    cdf = accumulate(
        math.comb(sketch_size, n) * threshold**n * (1 - threshold) ** (sketch_size - n)
        for n in range(sketch_size + 1)
    )
    min_shared = next(
        n_shared for n_shared, probability in enumerate(cdf) if probability > miss_rate
    )
    if min_shared == 0:
        raise ValueError("The sketches are too small for this threshold and miss rate.")
    return min(min_shared / sketch_size, threshold)


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, sketch_size: int
) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in rows:
            hashes = similarity.hashes(text)
            fingerprint = xxhash.xxh3_128_digest(hashes.tobytes())
            yield doc_id, key, len(hashes), fingerprint, hashes[:sketch_size].copy()

    ddl = "doc_id long, row_key string, n_shingles long, fingerprint binary, sketch array<long>"
    return map_rows(texts, sketch_partition, ddl).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _build_inverted_index(nodes: DataFrame) -> DataFrame:
    """Build posting lists of two or more nodes, as ``value``, ``node`` and list length ``listed``."""
    postings = nodes.select(F.explode("sketch").alias("value"), "node")
    lengths = (
        postings.groupBy("value").agg(F.count("*").alias("listed")).filter("listed > 1")
    )
    return store(postings.join(store(lengths, "list-lengths"), "value"), "postings")


def _build_node_profiles(
    nodes: DataFrame, postings: DataFrame, short_list: int, min_estimate: float
) -> DataFrame:
    """Return the nodes that share enough sketch values to have a match, with a ``crowded`` flag."""
    shared_counts = postings.groupBy("node").agg(
        F.count("*").alias("shared"),
        F.count_if(F.col("listed") > short_list).alias("common"),
    )
    min_shared = min_estimate * F.size("sketch")
    profiles = (
        nodes.join(shared_counts, "node")
        .filter(F.col("shared") >= min_shared)
        .withColumn("crowded", F.col("common") >= min_shared)
    )
    return store(
        profiles.select("node", "leader.row_key", "sketch", "common", "crowded"),
        "nodes",
    )


def _count_overlaps(postings: DataFrame) -> DataFrame:
    """Count how many of the given short posting lists each pair of nodes shares."""
    return (
        postings.groupBy("value")
        .agg(F.sort_array(F.collect_list("node")).alias("members"))
        # Near-duplicates produce many identical posting lists, so expand each distinct list once.
        .groupBy("members")
        .agg(F.count("*").alias("lists"))
        .select("members", "lists", F.posexplode("members").alias("place", "a"))
        .withColumn(
            "b", F.explode(F.slice("members", F.col("place") + 2, F.size("members")))
        )
        .groupBy("a", "b")
        .agg(F.sum("lists").alias("overlap"))
    )


def _find_candidate_pairs(
    overlaps: DataFrame, profiles: DataFrame, sketch_size: int, min_estimate: float
) -> DataFrame:
    """Return pairs whose Jaccard estimate reaches ``min_estimate``, unless both are ``crowded``."""
    profile = F.struct("sketch", "common", "crowded")
    left = profiles.select(F.col("node").alias("a"), profile.alias("x"))
    right = profiles.select(F.col("node").alias("b"), profile.alias("y"))
    max_shared = F.col("overlap") + F.least("x.common", "y.common")
    return (
        overlaps.join(left, "a")
        .filter(
            F.col("overlap") + F.col("x.common") >= min_estimate * F.size("x.sketch")
        )
        .join(right, "b")
        .filter(~(F.col("x.crowded") & F.col("y.crowded")))
        .filter(max_shared >= min_estimate * F.size("y.sketch"))
        .filter(
            _estimate_jaccard(F.col("x.sketch"), F.col("y.sketch"), sketch_size)
            >= min_estimate
        )
        .select("a", "b")
    )


def _estimate_jaccard(left: Column, right: Column, sketch_size: int) -> Column:
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, sketch_size)
    return F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(
        union
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity over full shingle sets meets the threshold."""

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached_node, b_shingles = None, set()
        for a, b, a_text, b_text in rows:
            if b != cached_node:
                cached_node = b
                b_shingles = similarity.shingles(b_text)
            a_shingles = similarity.shingles(a_text)
            if similarity.links(
                len(a_shingles & b_shingles), len(a_shingles), len(b_shingles)
            ):
                yield a, b

    pair_texts = pairs.join(node_texts.toDF("a", "a_text"), "a").join(
        node_texts.toDF("b", "b_text"), "b"
    )
    return map_rows(
        pair_texts.select("a", "b", "a_text", "b_text"),
        verify_partition,
        "a long, b long",
    )


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each component's representative row to its nodes, and then to every input row."""
    members = store(nodes.drop("sketch").join(components, "node"), "linked")
    representatives = store(
        members.groupBy("component").agg(F.min("leader").alias("head")), "heads"
    )
    connected = members.join(representatives, "component").select("fingerprint", "head")
    isolated = nodes.join(components, "node", "anti").select("fingerprint", "leader")
    is_blank = F.col("n_shingles") == 0
    rows = sketches.filter(~is_blank).join(
        store(connected.union(isolated), "leaders"), "fingerprint"
    )
    return rows.unionByName(sketches.filter(is_blank), allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        F.when(is_blank, F.col("doc_id"))
        .otherwise(F.col("head.doc_id"))
        .alias("component_id"),
        (is_blank | (F.col("serial") == F.col("head.serial"))).alias("kept"),
        "row_key",
    )
