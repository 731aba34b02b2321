"""Analysis of the station graph built from rides.

Rides are first aggregated to one row per route, the only step whose cost grows with ride count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.ordering import min_aggs
from spokehouse.graph.communities import WeightedGraph
from spokehouse.graph.paths import all_shortest_paths
from spokehouse.graph.ranking import compute_pagerank
from spokehouse.operators import quantiles
from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import materialize

ROUTE_KEYS = ["source", "target"]


def _rides_to_edges(rides: DataFrame) -> DataFrame:
    column_mapping = {"start_station_id": "source", "end_station_id": "target"}
    return rides.withColumnsRenamed(column_mapping).dropna(subset=ROUTE_KEYS)


def _one_way_edges(rides: DataFrame) -> DataFrame:
    return _rides_to_edges(rides).filter(F.col("source") != F.col("target"))


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("weight"))


def rank(rides: DataFrame) -> DataFrame:
    """Compute each station's departures, arrivals and PageRank (its long-run share of bikes)."""
    routes = materialize(_count_trips_by_route(_rides_to_edges(rides)))
    traffic = (
        routes.selectExpr("stack(2, source, weight, 0L, target, 0L, weight)")
        .toDF("node", "outgoing", "incoming")
        .groupBy("node")
        .agg(F.sum("outgoing").alias("departures"), F.sum("incoming").alias("arrivals"))
    )
    return traffic.join(compute_pagerank(routes), "node").withColumnRenamed(
        "node", "station_id"
    )


def compute_travel_times(rides: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times, using each route's lower median ride duration."""
    histogram = (
        _one_way_edges(rides)
        .filter(F.col("ride_length_mins") >= 1)
        .groupBy(*ROUTE_KEYS, "ride_length_mins")
        .count()
    )
    routes = materialize(
        quantiles.with_cumulative_weights(
            histogram, ROUTE_KEYS, "ride_length_mins", "count"
        )
        .groupBy(*ROUTE_KEYS)
        .agg(quantiles.percentile("ride_length_mins", 50).alias("length"))
    )
    return (
        all_shortest_paths(routes)
        .join(routes.withColumnRenamed("length", "direct"), ROUTE_KEYS, "left")
        .toDF("from_station_id", "to_station_id", "minutes", "hops", "direct_minutes")
    )


def detect_service_areas(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Detect station communities from rides and compare their modularity with the official zones.

    The search starts from singletons and is rerun from the zones if they have higher modularity.
    If modularity is still negative, all stations are assigned to a single community.
    """
    graph = WeightedGraph(_count_trips_by_route(_one_way_edges(rides)))
    zones = stations.groupBy(F.col("station_id").alias("node")).agg(
        *min_aggs("zone_name")
    )
    zone_labels = _label_by_min_node(
        graph.nodes.join(zones, "node", "left"), "zone_name"
    )
    zone_baseline = graph.divide(materialize(zone_labels))
    detected = graph.optimise(graph.singletons())
    if detected.modularity < zone_baseline.modularity:
        detected = graph.optimise(zone_baseline)
    if detected.modularity < 0:
        detected = graph.divide(graph.nodes.withColumn("community", F.lit(0)))
    return _label_by_min_node(detected.nodes, "community").select(
        F.col("node").alias("station_id"),
        "degree",
        F.col("community").alias("community_id"),
        F.lit(detected.modularity).alias("modularity"),
        F.lit(zone_baseline.modularity).alias("zone_modularity"),
    )


def _label_by_min_node(nodes: DataFrame, group_col: str) -> DataFrame:
    """Set `community` to each group's minimum node ID, or the node's own if `group_col` is null."""
    min_nodes = nodes.groupBy(group_col).agg(F.min("node").alias("first_node"))
    joined = join_dimension(nodes, min_nodes, group_col)
    return joined.select(
        "node", "degree", F.coalesce("first_node", "node").alias("community")
    )
