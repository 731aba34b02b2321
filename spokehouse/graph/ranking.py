"""PageRank: the stationary distribution of a random walk with teleportation.

Expected visit counts solve `visits = 1 + damping * inflow(visits)`. Normalizing them to sum to one
gives the stationary distribution, and dangling nodes need no special handling.

Plain power iteration takes over a hundred iterations on a graph with an isolated component. To
speed this up, the iterates are periodically combined with weights that minimize the residual
(reduced rank extrapolation, Eddy 1979), which needs only the inner products of their differences.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import materialize

ITERATIONS_PER_CYCLE = 8


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the `score` of each `node` from distinct edges (`source`, `target`, `weight`).

    Stops when the largest relative score change in an iteration is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(edges))
    visits = transitions.filter("is_own").select("source", F.lit(1.0).alias("v0"))
    extrapolate, prev_residual = True, float("inf")
    while True:
        history = materialize(_run_power_iterations(transitions, visits, damping))
        iterates = [F.col(f"v{step}") for step in range(ITERATIONS_PER_CYCLE + 1)]
        deltas = [curr - prev for prev, curr in pairwise(iterates)]
        inner_products = [
            F.sum(a * b) for a, b in combinations_with_replacement(deltas, 2)
        ]
        max_relative_change, residual, total_visits, gram = history.agg(
            F.max(F.abs(deltas[-1]) / F.greatest(iterates[-1], F.lit(1.0))),
            F.sum(F.abs(deltas[-1])),
            F.sum(iterates[-1]),
            F.array(*inner_products),
        ).first()
        if max_relative_change is None or max_relative_change <= tolerance:
            score = iterates[-1] / F.lit(total_visits)
            return history.select(F.col("source").alias("node"), score.alias("score"))
        # Power iteration guarantees this convergence rate. Disable extrapolation if it is slower.
        extrapolate = (
            extrapolate and residual <= prev_residual * damping**ITERATIONS_PER_CYCLE
        )
        prev_residual = residual
        next_iterate = (
            sum(map(mul, iterates[1:], _solve_extrapolation_weights(gram)))
            if extrapolate
            else iterates[-1]
        )
        visits = history.select("source", next_iterate.alias("v0"))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute transition probabilities (`share`) and add a zero-weight self-loop to each node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = join_dimension(edges, out_weights, "source").selectExpr(
        "source", "target", "weight / total AS share", "false AS is_own"
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(True)))


def _run_power_iterations(
    transitions: DataFrame, visits: DataFrame, damping: float
) -> DataFrame:
    """Run one cycle of power iterations from `v0`, propagating earlier iterates via self-loops."""
    for step in range(ITERATIONS_PER_CYCLE):
        prev_cols = [f"v{i}" for i in range(step + 1)]
        inflow = F.sum(F.col("share") * F.col(prev_cols[-1]))
        visits = (
            transitions.join(visits, "source")
            .groupBy(F.col("target").alias("source"))
            .agg(
                *[
                    F.expr(f"max({name}) FILTER (WHERE is_own) AS {name}")
                    for name in prev_cols
                ],
                (1 + damping * inflow).alias(f"v{step + 1}"),
            )
        )
    return visits


def _solve_extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Solve for weights that sum to one and minimize the norm of the weighted sum of deltas."""
    gram = np.zeros((ITERATIONS_PER_CYCLE, ITERATIONS_PER_CYCLE))
    gram[np.triu_indices(ITERATIONS_PER_CYCLE)] = inner_products
    gram += np.triu(gram, 1).T
    # The deltas are nearly collinear, so the system is scaled and lightly regularized.
    scale = 1 / np.sqrt(np.diag(gram))
    scaled_gram = gram * np.outer(scale, scale) + 1e-13 * np.eye(ITERATIONS_PER_CYCLE)
    weights = scale * np.linalg.solve(scaled_gram, scale)
    return (weights / weights.sum()).tolist()
