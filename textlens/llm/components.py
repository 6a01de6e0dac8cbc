"""Distributed connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from textlens.llm.staging import Stage
from textlens.runtime import enable_skew_join

EDGE_SCHEMA = "node bigint, component bigint"


class UnionFind:
    """Union-find over the edges of one partition. The root of each tree is its smallest node ID."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def root(self, node: int) -> int:
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def unite(self, node: int, other: int) -> None:
        low, high = sorted((self.root(node), self.root(other)))
        if low != high:
            self._parents[high] = low

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        nodes = list(self._parents)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(self.root, nodes), pa.int64()),
        ]
        return pa.record_batch(columns, ["node", "component"])


def connected_components(
    edges: DataFrame, stage: Stage, links_per_task: int = 200_000
) -> DataFrame:
    """Reduce ``(node, component)`` edges to one edge from each node to the smallest node ID in its component.

    Component roots have no output row. Each iteration runs union-find within each partition, followed by one
    large-star and one small-star step (Kiveris et al., 2014), so even long chains converge in few iterations.
    Both steps use a partial aggregation and a join, and never collect a node's adjacency list.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        union_find = UnionFind()
        for batch in batches:
            for node, neighbour in zip(
                batch["node"].to_pylist(), batch["component"].to_pylist()
            ):
                union_find.unite(node, neighbour)
                if len(union_find) >= links_per_task:
                    yield union_find.links()
                    union_find = UnionFind()
        yield union_find.links()

    while True:
        edges = stage(edges)
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = stage(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("component").alias("lowest"), count("*").alias("degree"))
    )
    return (
        node_stats.filter((col("lowest") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    joined = edges.join(enable_skew_join(min_neighbours), "component", "left")
    return joined.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    other_neighbours = edges.join(enable_skew_join(min_neighbours), "node").filter(
        col("component") != col("lowest")
    )
    return (
        min_neighbours.union(other_neighbours.select("component", "lowest"))
        .toDF("node", "component")
        .distinct()
    )
