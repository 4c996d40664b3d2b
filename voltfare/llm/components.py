"""Distributed connected components for graphs with bigint node ids."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.llm.workers import prepare_workers
from voltfare.runtime import materialize

EDGES_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over the distinct nodes of one partition."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.root = np.arange(len(nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at each pair of indices in ``left`` and ``right``."""
        while (disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[disjoint]]
            right = self.root[right[disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return a minimal edge set linking each node to the smallest node in its component."""
        min_nodes = self.nodes.copy()
        np.minimum.at(min_nodes, self.root, self.nodes)
        parents = min_nodes[self.root]
        has_parent = parents != self.nodes
        return pa.record_batch(
            {"node": self.nodes[has_parent], "parent": parents[has_parent]}
        )


def smallest_reachable(edges: DataFrame, task_links: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest node in its component, omitting self-loops.

    Each partition of about ``task_links`` edges is first contracted to stars locally. Iterations of
    the small-star and large-star operations (Kiveris et al., 2014) then merge stars across
    partitions. An iteration consists of a pre-aggregated minimum and two joins on materialized,
    distinct rows, so adaptive query execution can split partitions skewed by a high-degree node.
    """
    prepare_workers(edges.sparkSession)
    edges = materialize(edges)
    num_partitions = max(ceil(edges.count() / task_links), 1)
    edges = materialize(
        edges.repartition(num_partitions).mapInArrow(_contract_to_stars, EDGES_SCHEMA)
    )
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, parent, 1, parent, parent, 0) AS (node, low, up)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("low"),
            F.expr("sum(up) > 0 AND count(*) > 1").alias("unsettled"),
        )
        nodes = materialize(nodes)
        if nodes.filter("unsettled").isEmpty():
            return edges
        with_minima = edges.join(nodes.select("node", "low"), "node")
        with_minima = with_minima.join(
            nodes.selectExpr("node AS parent", "low AS target"), "parent"
        )
        new_edges = with_minima.selectExpr(
            "if(parent = low, node, low) AS source", "target"
        )
        orient_exprs = (
            "greatest(source, target) AS node",
            "least(source, target) AS parent",
        )
        new_edges = new_edges.selectExpr(*orient_exprs)
        edges = materialize(new_edges.filter("node != parent").distinct())


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["node"], batch["parent"]]) for batch in batches]:
        nodes, indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        union_find = UnionFind(nodes)
        union_find.join(*indices)
        yield union_find.stars()
