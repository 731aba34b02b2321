"""Connected components for near-duplicate graphs with 64-bit node ids."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.graph.components import connected_components
from spokehouse.llm.arrays import mix64


def components(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Map each `node` that shares an edge (`source`, `target`) with another to its `component`.

    Each pass hash-partitions the edges into groups of about `edges_per_task`, regardless of node
    degree, and contracts the components within each group. Passes repeat until no edges remain.
    """

    def select_leaders(symmetric_edges: DataFrame, seed: int) -> DataFrame:
        canonical_edges = symmetric_edges.filter("source < target")
        num_groups = math.ceil(canonical_edges.count() / edges_per_task)
        candidates = (
            canonical_edges.withColumn(
                "group", F.pmod(F.xxhash64("source", "target"), F.lit(num_groups))
            )
            .groupBy("group")
            .applyInArrow(
                lambda group: _elect_leaders(group, seed),
                "node long, leader long, rank long",
            )
        )
        return candidates.groupBy("node").agg(
            F.min_by("leader", "rank").alias("leader")
        )

    return connected_components(edges, select_leaders)


def _elect_leaders(edges: pa.Table, seed: int) -> pa.Table:
    """Map each node to the node with the lowest pseudo-random rank in its component of `edges`."""
    endpoints = np.append(edges["source"].to_numpy(), edges["target"].to_numpy())
    hashes = mix64(endpoints.view(np.uint64) + seed).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    roots = node_indices.reshape(2, -1)
    while roots.size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[roots]
        roots = roots[:, roots[0] != roots[1]]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "leader": nodes[parent], "rank": ranks[parent]})
