"""Ride demand reports by time of day, weather and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day, iso_weekday
from spokehouse.functions.measures import haversine_km
from spokehouse.functions.ordering import min_aggs
from spokehouse.operators import quantiles
from spokehouse.operators.joins import Lookup, join_dimension, join_dimensions


def aggregate_hourly_demand(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each member type's ride count, share and mean duration by weekday and start hour."""
    member_types = users.groupBy("user_id").agg(*min_aggs("member_type"))
    ride_times = rides.filter(F.isnotnull("started_at")).select(
        "user_id",
        iso_weekday("started_at").alias("weekday_number"),
        "start_hour",
        "ride_length_mins",
    )
    keys = ["member_type", "weekday_number", "start_hour"]
    share = F.col("rides") / F.sum("rides").over(Window.partitionBy("member_type"))
    return (
        join_dimension(ride_times, member_types, "user_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rides"), F.avg("ride_length_mins").alias("avg_minutes")
        )
        .select(*keys, "rides", share.alias("share"), "avg_minutes")
    )


def by_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute ride volume, exact median duration and profitable share by weather and bike type."""
    histogram_keys = ["weather_id", "bike_type_id", "ride_length_mins"]
    keys = ["season_year", "temp_category", "bike_type_id"]
    histogram = rides.groupBy(
        *histogram_keys, truncate_to_day("started_at").alias("day")
    ).agg(F.count("*").alias("rides"), F.count_if("is_profitable").alias("profitable"))
    with_weather = join_dimension(histogram, weather, "weather_id", "inner")
    return (
        quantiles.with_cumulative_weights(
            with_weather, keys, "ride_length_mins", "rides"
        )
        .groupBy(*keys)
        .agg(
            F.sum("rides").alias("rides"),
            F.count_distinct("day").alias("days"),
            F.try_divide(F.sum("rides"), F.count_distinct("day")).alias(
                "rides_per_day"
            ),
            quantiles.median("ride_length_mins").alias("median_minutes"),
            (F.sum("profitable") / F.sum("rides")).alias("profitable_share"),
        )
    )


def with_straight_line_distance(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `straight_km`, the haversine distance; null if either station has no coordinates."""
    coords = (
        stations.dropna(subset=["latitude", "longitude"])
        .groupBy("station_id")
        .agg(F.min(F.struct("latitude", "longitude")))
    )
    aliases = {"start_station_id": "_start", "end_station_id": "_end"}
    joined = join_dimensions(
        routes, [Lookup(coords.toDF(key, aliases[key]), key) for key in aliases]
    )
    distance = haversine_km(F.col("_start"), F.col("_end"))
    return joined.select(*routes.columns, distance.alias("straight_km"))


def top_routes(rides: DataFrame, stations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each station's `top_n` destinations, with their share of all its one-way rides."""
    origin_window = Window.partitionBy("start_station_id")
    rank = F.row_number().over(origin_window.orderBy(F.desc("rides"), "end_station_id"))
    routes = (
        rides.filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count("*").alias("rides"))
        .select(
            "start_station_id",
            rank.cast("long").alias("route_rank"),
            "end_station_id",
            "rides",
            (F.col("rides") / F.sum("rides").over(origin_window)).alias("share"),
        )
    )
    return with_straight_line_distance(
        routes.filter(F.col("route_rank") <= top_n), stations
    )
