"""Prune pairwise comparisons within large families of near-duplicates.

Jaccard distance satisfies the triangle inequality, so the distances of two sets from a shared
centre can determine whether they match. Each large family gets a centre in its densest cluster
and is partitioned into zones:

- `CORE`: sets so close to the centre that they can be clustered without being compared;
- `RIM`: sets that may match some of the core sets;
- `BEYOND`: sets too far from the centre to match any core set.

A poorly chosen centre gives a small core, which increases runtime but does not affect results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import from_binary
from spokehouse.llm.frames import store
from spokehouse.llm.shingles import ShingleSets
from spokehouse.operators.joins import join_dimension

CORE, RIM, BEYOND = 0, 1, 2


def find_family_centres(
    members: DataFrame, cell_count: Column, threshold_pct: int
) -> DataFrame:
    """Compute the `centre` of each `family` whose `cell_count` aggregate is greater than one.

    The centre is the consensus of the densest cluster in a cell-sized sample of the family's sets.
    """

    def compute_centre(key: tuple, sample: pa.Table) -> pa.Table:
        sets = ShingleSets(*from_binary(sample.sort_by("set_id")["shingles"], "<u8"))
        return pa.table(
            {
                "family": [key[0]],
                "centre": [_consensus_shingles(sets, threshold_pct).tobytes()],
            }
        )

    large_families = (
        members.groupBy("family").agg(cell_count.alias("cells")).filter("cells > 1")
    )
    sample = join_dimension(members, store(large_families), "family", "inner").filter(
        "set_id % cells = 0"
    )
    return store(
        sample.groupBy("family").applyInArrow(
            compute_centre, "family long, centre binary"
        )
    )


def snap_centres_to_members(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Replace each `centre` with the nearest member of its family."""
    sort_key = F.struct(F.col("unshared") / F.col("united"), "set_id")
    nearest = (
        _add_centre_distances(members, centres)
        .groupBy("family")
        .agg(F.min_by("set_id", sort_key))
    )
    nearest_ids = store(nearest.drop("family").toDF("set_id"))
    return store(
        members.join(nearest_ids, "set_id").selectExpr("family", "shingles AS centre")
    )


def assign_zones(
    members: DataFrame, centres: DataFrame, radius: float, max_link_distance: int
) -> DataFrame:
    """Return `set_id`, `family`, `copies` and `zone` for members of families that have a centre.

    The core's `radius` and `max_link_distance` are Jaccard distances in percent.
    """

    def within(distance_pct: float) -> Column:
        return 100 * F.col("unshared") <= distance_pct * F.col("united")

    zone = (
        F.when(within(radius), CORE)
        .when(within(radius + max_link_distance), RIM)
        .otherwise(BEYOND)
    )
    with_distances = _add_centre_distances(members, centres)
    return store(
        with_distances.select("set_id", "family", "copies", zone.alias("zone"))
    )


def needs_comparison(zone_col: str, other_zone_col: str) -> Column:
    """Return whether a pair with the zones in these two columns must be compared directly."""
    return (F.least(zone_col, other_zone_col) != CORE) | (
        F.greatest(zone_col, other_zone_col) == RIM
    )


def build_core_forests(zones: DataFrame) -> DataFrame:
    """Build an edge from each core set (`source`) to the root of its core (`target`).

    `n_links` is the number of documents in the core's other sets.
    """
    core = zones.filter(F.col("zone") == CORE)
    totals = core.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    return join_dimension(core, totals, "family", "inner").selectExpr(
        "set_id AS source", "root AS target", "n - copies AS n_links"
    )


def _consensus_shingles(sets: ShingleSets, threshold_pct: int) -> np.ndarray:
    """Select shingles by majority vote among the highest-degree set and its neighbours."""
    indices = np.arange(len(sets.sizes))
    adjacency = np.eye(len(indices), dtype=bool)
    # Two near-duplicates of a text can be twice as far from each other as from that text.
    for index, neighbours in sets.links(indices, None, max(2 * threshold_pct - 100, 1)):
        adjacency[index, neighbours] = adjacency[neighbours, index] = True
    cluster = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
    shingles, counts = np.unique(sets.take(cluster).hashes, return_counts=True)
    return shingles[2 * counts > len(cluster)]


def _add_centre_distances(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Inner join members to their centre and add the terms of their Jaccard distance from it.

    `unshared` is the size of the symmetric difference and `united` is the size of the union.
    """

    @F.arrow_udf("long")
    def symmetric_difference_size(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(s.as_buffer(), "<u8") for s in pair]
            for pair in zip(left, right)
        )
        return pa.array(
            (len(np.setxor1d(*pair, assume_unique=True)) for pair in pairs), pa.int64()
        )

    return (
        join_dimension(members, centres, "family", "inner")
        .withColumn("unshared", symmetric_difference_size("shingles", "centre"))
        .withColumn(
            "united",
            F.expr("(n_shingles + octet_length(centre) DIV 8 + unshared) DIV 2"),
        )
    )
