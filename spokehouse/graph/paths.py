"""All-pairs shortest paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import materialize

# Path cost is encoded as length * HOP_RANGE + hops, so a single integer minimum picks the shortest
# path and breaks ties by hop count. No graph small enough for an all-pairs computation has a
# shortest path with this many hops.
HOP_RANGE = 2**24


def all_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest `length` from each `source` to each `target`, and its fewest `hops`.

    `edges` must have one row per ordered pair of distinct nodes, with a positive integer `length`.

    Runs Bellman-Ford from all sources at once. Each iteration extends only the paths found in the
    previous one, and only along edges with no known shorter path, which quickly prunes most edges.
    """
    cost = F.col("length").cast("long") * HOP_RANGE + 1
    paths = materialize(edges.select("source", "target", cost.alias("cost")))
    hops = F.col("cost") % HOP_RANGE
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for depth in count(1):
        frontier = paths.filter(hops == depth).withColumnRenamed("target", "via")
        if frontier.isEmpty():
            break
        direct_edges = paths.filter(hops == 1).toDF("via", "target", "step")
        # The join fans out, so use more partitions than the input size alone would suggest.
        repartitioned = frontier.repartition(num_partitions, "source")
        extended = join_dimension(
            repartitioned, direct_edges, "via", "inner"
        ).selectExpr("source", "target", "cost + step AS cost")
        candidates = paths.unionByName(
            extended.filter(F.col("source") != F.col("target"))
        )
        paths = materialize(
            candidates.groupBy("source", "target").agg(F.min("cost").alias("cost"))
        )
    length = F.expr(f"cost DIV {HOP_RANGE}")
    return paths.select("source", "target", length.alias("length"), hops.alias("hops"))
