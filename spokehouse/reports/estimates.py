"""Approximate metrics computed from sketches to avoid shuffling every ride."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day, truncate_to_month
from spokehouse.operators.profiling import distinct_sketch

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maps each measure to its raw, unrounded column.
RIDE_MEASURES = {
    "minutes": "ride_length_mins",
    "km": "distancia_km",
    "kmh": "velocidad_kmh",
}


def build_daily_rider_sketches(rides: DataFrame) -> DataFrame:
    """Return one row per day with the ride count and a mergeable sketch of distinct riders."""
    return (
        rides.dropna(subset=["user_id", "started_at"])
        .groupBy(truncate_to_day("started_at").alias("ride_date"))
        .agg(F.count("*").alias("rides"), distinct_sketch("user_id").alias("riders"))
    )


def estimate_active_riders(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count rides and estimate distinct riders over trailing windows for each day with rides.

    Only the daily sketches are read. A day may have several, such as one per late-arriving batch.
    """
    return (
        sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(
            F.date_add("ride_date", "age").alias("ride_date"),
            F.col("window_days").cast("long").alias("window_days"),
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders"),
            F.min("age").alias("newest"),
        )
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def estimate_ride_quantiles(raw_rides: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of ride duration, distance and speed by month and bike type."""
    keys = ["month", "bike_type_id"]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(column).alias("value_count"),
            F.percentile_approx(
                F.col(column).cast("double"),
                list(QUANTILES.values()),
                QUANTILE_ACCURACY,
            ).alias("quantiles"),
        )
        for measure, column in RIDE_MEASURES.items()
    ]
    return (
        raw_rides.withColumn("month", truncate_to_month("started_at"))
        .withColumn("bike_type_id", F.upper("rideable_type"))
        .groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*keys, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )
