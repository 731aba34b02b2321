"""Financial and operational reports over the star schema.

Facts are pre-aggregated by their foreign keys, so dimension joins process one row per key
combination rather than one per ride. Duplicate keys fan out as they would in a regular join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.functions.ordering import min_aggs
from spokehouse.models.silver import COMPLETED
from spokehouse.operators.joins import (
    Lookup,
    has_hot_keys,
    join_dimension,
    join_dimensions,
)
from spokehouse.reports.billing import completed

_REVENUE_KEYS = ("start_date", "start_station_id", "bike_type_id")


def _select_station_zones(stations: DataFrame, prefix: str) -> DataFrame:
    return stations.select(
        F.col("station_id").alias(f"{prefix}_station_id"),
        F.col("zone_name").alias(f"{prefix}_zone"),
    )


def revenue(
    payments: DataFrame,
    rides: DataFrame,
    dates: DataFrame,
    stations: DataFrame,
    bikes: DataFrame,
) -> DataFrame:
    """Sum rides and net revenue of completed payments by ride month, start zone and bike type."""
    sum_aggs = [F.sum(name).alias(name) for name in ("payments", "net_price_usd")]
    payment_totals = completed(payments).groupBy("ride_id").agg(*sum_aggs)
    ride_revenue = join_dimension(
        rides.select("ride_id", *_REVENUE_KEYS), payment_totals, "ride_id", "inner"
    )
    return _aggregate_by_month_zone_and_bike(ride_revenue, dates, stations, bikes)


def revenue_from_feeds(
    attempts: DataFrame,
    rides: DataFrame,
    dates: DataFrame,
    stations: DataFrame,
    bikes: DataFrame,
) -> DataFrame:
    """Compute `revenue` directly from the cleaned feeds, where rides still have price columns.

    The facts are joined once. Each ride row is credited with the total price of all rows sharing
    its `ride_id`, times the number of completed attempts. Duplicate rides therefore fan out twice,
    as they do in the star schema.
    """
    payment_counts = (
        attempts.filter(F.col("payment_status") == COMPLETED).groupBy("ride_id").count()
    )
    rides = rides.filter(F.isnotnull("ride_id")).select(
        "ride_id", *_REVENUE_KEYS, "net_price_usd"
    )
    # Reuse one shuffle for the aggregation, join and window. Skewed keys must be aggregated first.
    if not has_hot_keys(rides, "ride_id"):
        rides = rides.repartition("ride_id")
    fares = rides.groupBy("ride_id", *_REVENUE_KEYS).agg(
        F.count("*").alias("copies"), F.sum("net_price_usd").alias("price")
    )
    multiplier = F.col("count") * F.col("copies")
    ride_window = Window.partitionBy("ride_id")
    ride_revenue = fares.join(payment_counts, "ride_id").select(
        *_REVENUE_KEYS,
        (multiplier * F.sum("copies").over(ride_window)).alias("payments"),
        (multiplier * F.sum("price").over(ride_window)).alias("net_price_usd"),
    )
    return _aggregate_by_month_zone_and_bike(ride_revenue, dates, stations, bikes)


def _aggregate_by_month_zone_and_bike(
    ride_revenue: DataFrame, dates: DataFrame, stations: DataFrame, bikes: DataFrame
) -> DataFrame:
    return (
        ride_revenue.groupBy(*_REVENUE_KEYS)
        .agg(*[F.sum(name).alias(name) for name in ("payments", "net_price_usd")])
        .join(dates, F.col("start_date") == F.col("date_id"))
        .join(_select_station_zones(stations, "start"), "start_station_id")
        .join(bikes, "bike_type_id")
        .groupBy(
            "year",
            "month_number",
            F.col("start_zone").alias("zone_name"),
            "bike_type_id",
        )
        .agg(
            F.sum("payments").alias("rides"),
            total("net_price_usd").alias("net_revenue_usd"),
        )
    )


def traffic(
    rides: DataFrame, stations: DataFrame, weather: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Sum rides, minutes and distance by start zone, end zone, weather and optional promotion."""
    return (
        rides.groupBy("start_station_id", "end_station_id", "weather_id", "promo_code")
        .agg(
            F.count("*").alias("rides"),
            F.sum("ride_length_mins").alias("minutes"),
            F.sum("distance_km").alias("km"),
        )
        .withColumnRenamed("promo_code", "ridden_with")
        .join(_select_station_zones(stations, "start"), "start_station_id")
        .join(_select_station_zones(stations, "end"), "end_station_id")
        .join(weather, "weather_id")
        .join(promotions, F.col("ridden_with") == F.col("promo_code"), "left")
        .groupBy(
            "start_zone",
            "end_zone",
            "season_year",
            "temp_category",
            *promotions.columns,
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("minutes").alias("total_minutes"),
            total("km").alias("total_km"),
        )
    )


def wide_extract(
    rides: DataFrame,
    attempts: DataFrame,
    users: DataFrame,
    stations: DataFrame,
    bikes: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Return one denormalized row per ride, deduplicating lookups by join key to avoid fan-out."""
    zones = stations.groupBy("station_id").agg(*min_aggs("zone_name"))
    lookups = {
        "start_station_id": _select_station_zones(zones, "start"),
        "end_station_id": _select_station_zones(zones, "end"),
        "bike_type_id": bikes.groupBy("bike_type_id").agg(*min_aggs("bike_type_name")),
        "weather_id": weather.groupBy("weather_id").agg(*min_aggs("temp_category")),
        "user_id": users.groupBy("user_id").agg(
            *min_aggs("member_type", "age_segment")
        ),
        "ride_id": attempts.groupBy("ride_id").agg(
            F.count_distinct("payment_id").alias("payment_attempts"),
            F.bool_or(F.col("payment_status") == COMPLETED).alias("is_paid"),
        ),
    }
    extract = join_dimensions(
        rides, [Lookup(table, key) for key, table in lookups.items()]
    )
    return extract.select(
        "ride_id",
        "started_at",
        "start_zone",
        "end_zone",
        "bike_type_name",
        "temp_category",
        "member_type",
        "age_segment",
        "net_price_usd",
        F.zeroifnull("payment_attempts").alias("payment_attempts"),
        F.coalesce("is_paid", F.lit(False)).alias("is_paid"),
    )
