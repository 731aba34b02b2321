"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. After convergence,
whole communities move in the same way, and the two phases alternate until neither improves.
Simultaneous moves can cancel out, so each iteration moves only a pseudo-random sample of the nodes
with positive gain. An iteration that does not increase modularity is discarded and retried with
half the sampling fraction. The best move is always included, which guarantees eventual progress.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import Lookup, join_dimension, join_dimensions
from spokehouse.sources.scratch import materialize

NODE_MOVE_FRACTION = 0.7

# Local moves have converged when no gain exceeds GAIN_TOLERANCE_PER_NODE divided by the node
# count. That tolerance is capped at MAX_GAIN_TOLERANCE.
GAIN_TOLERANCE_PER_NODE = 0.05
MAX_GAIN_TOLERANCE = 0.0002


@dataclass(frozen=True)
class CommunityAssignment:
    """An assignment of nodes to communities, with its modularity and best available move.

    `nodes` holds each node's `degree`, current `community`, best community (`choice`) and the
    modularity `gain` of moving there.
    """

    nodes: DataFrame
    modularity: float
    best_gain: float = 0.0
    best_mover: int | None = None


class WeightedGraph:
    """An undirected graph of edges (`source`, `target`, `weight`) between integer node IDs."""

    def __init__(self, edges: DataFrame):
        both_directions = "source, target, weight, target, source, weight"
        # Add a zero-weight self-loop to each node so its current community is always a candidate.
        self_loops = "source, source, 0L, target, target, 0L"
        self._edges = materialize(
            edges.selectExpr(
                f"stack(4, {both_directions}, {self_loops}) AS (node, neighbour, weight)"
            )
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        self.nodes = self._edges.groupBy("node").agg(F.sum("weight").alias("degree"))
        num_nodes, volume = self.nodes.agg(F.count("*"), F.sum("degree")).first()
        self._volume = float(volume or 1)
        self._ignored_gain = min(
            MAX_GAIN_TOLERANCE, GAIN_TOLERANCE_PER_NODE / max(num_nodes, 1)
        )

    def divide(self, labels: DataFrame) -> CommunityAssignment:
        """Compute modularity and each node's best move, given `nodes` with a `community` column."""
        is_current = F.isnotnull("own_weight")
        # A node's self-loop and degree contribute equally in any community, so they are excluded.
        self_excess = F.zeroifnull(self._excess("own_weight", "degree"))
        candidates = (
            self._ties(labels)
            .withColumn("excess", self._excess("weight", "volume"))
            .withColumn("pull", F.col("excess") - self_excess)
        )
        raw_gain = F.max("pull") - F.max(F.when(is_current, F.col("pull")))
        nodes = materialize(
            candidates.groupBy("node", "degree").agg(
                F.max(F.when(is_current, F.col("community"))).alias("community"),
                F.max(F.when(is_current, F.col("excess"))).alias("excess"),
                F.max(F.struct("pull", "community"))["community"].alias("choice"),
                (2 * raw_gain / self._volume**2).alias("gain"),
            )
        )
        total_excess, best_move = nodes.agg(
            F.sum("excess"), F.max(F.struct("gain", "node"))
        ).first()
        return (
            CommunityAssignment(nodes, total_excess / self._volume**2, *best_move)
            if best_move
            else CommunityAssignment(nodes, 0.0)
        )

    def singletons(self) -> CommunityAssignment:
        """Assign each node to its own community."""
        return self.divide(self.nodes.withColumn("community", F.col("node")))

    def optimise(self, assignment: CommunityAssignment) -> CommunityAssignment:
        """Move nodes and merge communities until neither improves modularity."""
        while True:
            assignment = self._settle(assignment)
            coarse_graph = WeightedGraph(self._links_between_communities(assignment))
            unmerged = coarse_graph.singletons()
            merged = coarse_graph._settle(unmerged)
            if merged is unmerged:
                return assignment
            merge_mapping = merged.nodes.selectExpr("node AS former", "community")
            members = assignment.nodes.selectExpr(
                "node", "degree", "community AS former"
            )
            assignment = self.divide(
                materialize(join_dimension(members, merge_mapping, "former"))
            )

    def _ties(self, labels: DataFrame) -> DataFrame:
        """Sum edge `weight` by node and adjacent community, and add that community's `volume`."""
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        neighbours = labels.selectExpr("node AS neighbour", "community")
        return (
            join_dimension(self._edges, neighbours, "neighbour", "inner")
            .groupBy("node", "community")
            .agg(
                F.sum("weight").alias("weight"),
                F.expr("sum(weight) FILTER (WHERE node = neighbour) AS own_weight"),
            )
            .join(volumes, "community")
            .join(labels.select("node", "degree"), "node")
        )

    def _excess(self, weight_col: str, volume_col: str) -> Column:
        """Return a node's observed minus expected edge weight into a group of the given volume.

        The result is scaled by the graph's volume so it stays integer-valued and sums exactly.
        """
        return self._volume * F.col(weight_col) - F.col("degree").cast(
            "double"
        ) * F.col(volume_col)

    def _settle(self, assignment: CommunityAssignment) -> CommunityAssignment:
        fraction = NODE_MOVE_FRACTION
        for attempt in count():
            if assignment.best_gain <= self._ignored_gain:
                break
            is_sampled = F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(1000)) < int(
                1000 * fraction
            )
            should_move = (is_sampled & (F.col("gain") > 0)) | (
                F.col("node") == assignment.best_mover
            )
            community = F.when(should_move, F.col("choice")).otherwise(
                F.col("community")
            )
            candidate = self.divide(assignment.nodes.withColumn("community", community))
            if candidate.modularity > assignment.modularity:
                assignment = candidate
                fraction = NODE_MOVE_FRACTION
            else:
                fraction /= 2
        return assignment

    def _links_between_communities(self, assignment: CommunityAssignment) -> DataFrame:
        labels = assignment.nodes.select("node", "community")
        return join_dimensions(
            self._edges.filter(F.col("node") < F.col("neighbour")),
            [
                Lookup(labels.toDF("node", "source"), "node"),
                Lookup(labels.toDF("neighbour", "target"), "neighbour"),
            ],
        )
