"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
node elects a leader among itself and its neighbours, and edges are remapped to the leaders. With a
new pseudo-random ordering per iteration, the graph shrinks by a constant factor each time, so even
a long chain needs only a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import Lookup, join_dimensions
from spokehouse.sources.scratch import materialize


def connected_components(
    edges: DataFrame, elect_leaders: Callable[[DataFrame, int], DataFrame] | None = None
) -> DataFrame:
    """Map each `node` that shares an edge (`source`, `target`) with another to its `component`.

    The component ID is an arbitrary member node. A custom `elect_leaders(edges, iteration)` may
    pick the `leader` of each `node` from beyond its direct neighbours to converge faster.
    """
    elect_leaders = elect_leaders or _elect_leaders
    levels: list[DataFrame] = []
    edges = _symmetrize_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(elect_leaders(edges, len(levels)))
        levels.append(leaders)
        edges = _symmetrize_edges(
            _replace_with_leaders(edges, leaders, "source", "target")
        )
    # Join from the smallest level to the largest so each level is processed only once.
    labels = levels.pop() if levels else edges
    for leaders in reversed(levels):
        labels = materialize(_replace_with_leaders(leaders, labels, "leader"))
    return labels.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    symmetric = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return materialize(symmetric.filter(F.col("source") != F.col("target")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        # The first iteration orders by ID, so a star centred on its smallest node contracts at once.
        order = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(order.alias("order"), F.col(node_col).alias("node"))

    min_key = F.min(F.least(build_sort_key("source"), build_sort_key("target")))
    return edges.groupBy(F.col("source").alias("node")).agg(
        min_key["node"].alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace each node in `columns` with its leader, if it has one."""
    joined = join_dimensions(
        df, [Lookup(leaders.toDF(name, f"_{name}"), name) for name in columns]
    )
    replaced = joined.withColumns(
        {name: F.coalesce(f"_{name}", name) for name in columns}
    )
    return replaced.select(df.columns)
