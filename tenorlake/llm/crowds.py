"""Exact similarity join for documents that share most of their shingles with many others.

Templates and large near-duplicate clusters produce posting lists too long for all-pairs
comparison. These documents are indexed by their *rarest* shingles instead, following the prefix
and positional filters of Xiao et al. (2008). Neither filter introduces false negatives.

Each document is first compared with one cluster centre, which resolves most of a near-duplicate
cluster in linear time. A document still outside the main component of one of its posting lists
probes one block of that component and, if that also fails, every block containing a candidate
match. Block size is bounded, and tasks emit only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.components import DisjointSets, connected_components
from tenorlake.llm.frames import map_rows, store
from tenorlake.llm.shingles import Similarity

SHINGLES_PER_BLOCK = 250_000
# Each document counts as at least this many shingles, which also bounds the documents per block.
MIN_BLOCK_CAPACITY = 250


class ShingleIndex:
    """Inverted shingle index over a materialized DataFrame of ``node`` and UTF-8 ``text``."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, shingles_per_block: int
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._shingles_per_block = shingles_per_block
        self._postings = store(self._rarest_shingles(), "rare-shingles")
        self._families = store(self._nearest_centres(), "families")

    def likely_links(self) -> DataFrame:
        """Return at most one unverified pair ``(a, b)`` per document: itself and its centre."""
        return (
            self._families.filter("node != centre")
            .select("node", "centre")
            .toDF("a", "b")
        )

    def complete(self, components_df: DataFrame) -> DataFrame:
        """Merge all given components that are connected by a match between indexed documents."""
        blocks_df = self._blocks()
        component_id = F.coalesce("component", "node")
        for exhaustive in (False, True):
            labelled_df = blocks_df.join(components_df, "node", "left")
            assignments_df = store(
                labelled_df.withColumn("component", component_id), "homes"
            )
            postings_df = store(self._postings.join(assignments_df, "node"), "members")
            candidates_df = store(
                _find_candidate_blocks(postings_df, exhaustive), "visits"
            )
            if candidates_df.isEmpty():
                break
            edges_df = components_df.toDF("a", "b").union(
                self._links(candidates_df, assignments_df)
            )
            components_df = connected_components(edges_df)
        return components_df

    def _links(self, candidates_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        """Probe the candidate blocks and return verified edges ``(a, b)`` between components."""
        probe_df = candidates_df.join(assignments_df.drop("block"), "node").withColumn(
            "is_guest", F.lit(True)
        )
        build_df = assignments_df.join(
            candidates_df.select("block").distinct(), "block", "semi"
        )
        partitioned_df = (
            probe_df.unionByName(build_df.withColumn("is_guest", F.lit(False)))
            .join(self._texts, "node")
            .repartition("block")
            .sortWithinPartitions("block", "is_guest")
            .select("block", "is_guest", "component", "text")
        )
        similarity = self._similarity
        return map_rows(
            partitioned_df,
            lambda rows: _match_within_blocks(rows, similarity),
            "a long, b long",
        )

    def _rarest_shingles(self) -> DataFrame:
        """Build postings for each document's rarest shared shingles, with ``size`` and ``reach``.

        The overlap of two documents is limited to the shingles ranked at or after their rarest
        common one. ``size`` is the document's shingle count, and ``reach`` is the largest candidate
        size for which that overlap could still meet the similarity threshold.
        """
        similarity = self._similarity
        percent = self._similarity.percent
        shingle_sets_df = map_rows(
            self._texts,
            lambda rows: ((node, similarity.hashes(text)) for node, text in rows),
            "node long, shingles array<long>",
        )
        postings_df = store(shingle_sets_df, "crowded-sets").select(
            "node",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_df = store(
            postings_df.groupBy("shingle").count().filter("count > 1"), "frequencies"
        )
        min_overlap = F.ceil(F.col("size") * percent / 100)
        prefix = F.slice(
            "ranked.shingle", 1, (F.col("n_shared") - min_overlap + 1).cast("int")
        )
        max_overlap = F.col("n_shared") - F.col("place")
        return (
            postings_df.join(shared_df, "shingle")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
                    "ranked"
                )
            )
            .withColumn("n_shared", F.size("ranked").cast("long"))
            .filter(F.col("n_shared") >= min_overlap)
            .select(
                "node",
                "size",
                "n_shared",
                F.posexplode(prefix).alias("place", "shingle"),
            )
            .withColumn(
                "reach",
                F.floor(max_overlap * (100 + percent) / percent) - F.col("size"),
            )
            .select("shingle", "node", "size", "reach")
        )

    def _nearest_centres(self) -> DataFrame:
        """Assign each document a ``centre``.

        This is the most central member of the posting list of its most frequent prefix shingle.
        """
        centres_df = self._postings.groupBy("shingle").agg(
            _most_central_member_value("node").alias("centre")
        )
        most_frequent_df = self._postings.groupBy("node", "size").agg(
            F.min_by("shingle", "reach").alias("shingle")
        )
        return store(most_frequent_df, "anchors").join(
            store(centres_df, "centres"), "shingle"
        )

    def _blocks(self) -> DataFrame:
        """Hash each document into a ``block`` of documents with the same centre."""
        total_size = F.sum(F.greatest("size", F.lit(MIN_BLOCK_CAPACITY)))
        counts_df = self._families.groupBy("centre").agg(
            F.ceil(total_size / self._shingles_per_block).alias("blocks")
        )
        block = F.xxhash64("centre", F.pmod(F.xxhash64("node"), "blocks")).alias(
            "block"
        )
        return self._families.join(store(counts_df, "block-counts"), "centre").select(
            "node", block
        )


class ShingleBlock:
    """Shingle sets for a bounded number of documents, stored as one bitset per document."""

    def __init__(self, shingle_sets: Iterable[tuple[int, set]]) -> None:
        self._columns: dict[tuple, int] = {}
        components, rows = [], []
        for component, shingles in shingle_sets:
            components.append(component)
            rows.append(
                [self._columns.setdefault(s, len(self._columns)) for s in shingles]
            )
        self.components = np.array(components)
        self.sizes = np.array([len(row) for row in rows])
        self._bits = np.stack([self._as_bits(row) for row in rows], axis=1)

    def shared_with(self, shingles: set) -> np.ndarray:
        """Return the intersection size between ``shingles`` and each document in the block."""
        bitset = self._as_bits(
            [self._columns[s] for s in shingles if s in self._columns]
        )
        nonzero = np.flatnonzero(bitset)
        return np.bitwise_count(self._bits[nonzero] & bitset[nonzero, None]).sum(
            axis=0, dtype=np.int64
        )

    def _as_bits(self, indices: list[int]) -> np.ndarray:
        flags = np.zeros((len(self._columns) + 63) // 64 * 64, bool)
        flags[indices] = True
        return np.packbits(flags).view(np.uint64)


def _most_central_member_value(column: str) -> Column:
    """Select ``column`` from the posting list member with the lowest fraction of rarer shingles."""
    return F.max_by(column, F.struct(F.col("reach") / F.col("size"), "node"))


def _find_candidate_blocks(postings_df: DataFrame, exhaustive: bool) -> DataFrame:
    """Find blocks where a document may match another component: one, or all if ``exhaustive``.

    At most one document of such a pair is in the posting list's main component, so members of
    that component, the vast majority, do not need to be shuffled to other blocks.
    """
    bounds = (F.min("size").alias("smallest"), F.max("reach").alias("furthest"))
    in_bounds = (F.col("smallest") <= F.col("reach")) & (
        F.col("size") <= F.col("furthest")
    )
    main_aggs = [
        _most_central_member_value(name).alias(f"main_{name}")
        for name in ("component", "block")
    ]
    probe_df = (
        postings_df.join(
            store(postings_df.groupBy("shingle").agg(*main_aggs, *bounds), "lists"),
            "shingle",
        )
        .filter(in_bounds & (F.col("component") != F.col("main_component")))
        .select("shingle", "node", "component", "size", "reach", "main_block")
    )
    if not exhaustive:
        return probe_df.groupBy("node").agg(
            F.min_by("main_block", "reach").alias("block")
        )
    block_stats_df = postings_df.groupBy("shingle", "block").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest"), *bounds
    )
    return (
        store(probe_df, "outsiders")
        .join(store(block_stats_df, "list-blocks"), "shingle")
        .filter(in_bounds & F.expr("component != lowest OR component != highest"))
        .select("node", "block")
        .distinct()
    )


def _match_within_blocks(
    rows: Iterator[tuple], similarity: Similarity
) -> Iterator[tuple]:
    """Index each block's build-side rows, which must sort first, then stream its probe rows."""
    for (_, is_probe), group in groupby(rows, itemgetter(0, 1)):
        shingle_sets = (
            (component, similarity.shingles(text)) for _, _, component, text in group
        )
        if not is_probe:
            block = ShingleBlock(shingle_sets)
            union_find = DisjointSets()
            continue
        for component, shingles in shingle_sets:
            is_match = similarity.links(
                block.shared_with(shingles), block.sizes, len(shingles)
            )
            for matched_component in set(block.components[is_match].tolist()):
                if union_find.unite(component, matched_component):
                    yield component, matched_component
