"""Connected components by repeated contraction, with a bounded number of edges per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.frames import map_rows, store

EDGES_PER_TASK = 500_000


class DisjointSets:
    """Union-find structure that uses the smallest node of each set as its root."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Find the root of a node's set, creating a singleton set for an unseen node."""
        while (parent := self.parents.setdefault(node, node)) != node:
            self.parents[node] = self.parents[parent]
            node = parent
        return node

    def unite(self, node_a: int, node_b: int) -> bool:
        """Merge the sets of two nodes and return whether they were previously disjoint."""
        min_root, max_root = sorted((self.root(node_a), self.root(node_b)))
        self.parents[max_root] = min_root
        return min_root != max_root


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its smallest reachable node, as ``component``.

    Each task contracts its partition of the edges into star graphs. When stars from different
    tasks share a node, their centres are connected and the reduced graph is solved recursively.
    Edges are range-partitioned by a pseudorandom endpoint, so chains shrink geometrically and
    high-degree nodes are split across tasks.
    """
    edges_df = store(edges_df.select("a", "b"), "links")
    num_partitions = math.ceil(edges_df.count() / links_per_task)
    if num_partitions <= 1:
        return _contract_to_stars(edges_df.coalesce(1))
    endpoint_hash = F.least(*(F.xxhash64(F.lit(depth), name) for name in "ab"))
    stars_df = _contract_to_stars(
        edges_df.repartitionByRange(num_partitions, endpoint_hash, "a", "b")
    )
    centres_df = store(
        stars_df.groupBy("node").agg(F.min("component").alias("centre")), "centres"
    )
    centre_edges_df = (
        stars_df.join(centres_df, "node")
        .filter("component != centre")
        .select(F.col("component").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )
    merged_df = connected_components(centre_edges_df, links_per_task, depth + 1).toDF(
        "centre", "component"
    )
    labelled_df = centres_df.join(merged_df, "centre", "left")
    return store(
        labelled_df.select(
            "node", F.coalesce("component", "centre").alias("component")
        ),
        "components",
    )


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    def contract(edges: Iterator[tuple]) -> Iterator[tuple]:
        union_find = DisjointSets()
        for node_a, node_b in edges:
            union_find.unite(node_a, node_b)
        return ((node, union_find.root(node)) for node in union_find.parents)

    return store(
        map_rows(edges_df, contract, "node long, component long", 10_000), "stars"
    )
