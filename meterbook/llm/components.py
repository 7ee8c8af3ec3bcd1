"""In-memory and distributed connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.operators.skew import with_group_totals
from meterbook.sinks.scratch import materialize


class UnionFind:
    """Vectorized union-find over the node ids in ``range(size)``."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest node in its tree."""
        while not np.array_equal(ancestors := self._parent[nodes], nodes):
            ancestors = self._parent[ancestors]
            self._parent[nodes] = ancestors
            nodes = ancestors
        return nodes

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given ``node``-``root`` edges.

    The smallest node of each component has no output row. Large-star and small-star steps alternate
    until the graph is a star forest (Kiveris et al., 2014). The edge count never grows, and each
    step is materialized, so losing an executor requires recomputing at most one step.
    """
    edges = _stored(input_edges)
    while not _is_star_forest(edges):
        edges = _stored(_large_star(edges))
        edges = _stored(_small_star(edges))
    return edges


def _stored(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from larger to smaller node, deduplicate and materialize."""
    oriented_edges = edges.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return materialize(oriented_edges.distinct(), "links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, "node", "root", F.min(F.least("node", "root")).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbors.select(
        F.col("root").alias("node"), F.col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbor(edges).select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has no other neighbors."""
    is_internal = ((F.count("*") > 1) & (F.min("root") < F.col("node"))).alias("inner")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_internal)
        .filter(F.col("inner"))
        .isEmpty()
    )
