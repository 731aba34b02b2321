"""Predict ride duration from features available when the ride starts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import is_weekend, time_literal
from spokehouse.learning.fitting import FeatureColumns, fit_regression, predict
from spokehouse.reports.demand import with_straight_line_distance
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import overwrite_table

# Durations outside these bounds indicate dock faults or unreturned bikes rather than real rides.
SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180

FEATURES = FeatureColumns(
    numbers=("log_km", "log_km_beyond_first"),
    categories=("route_kind", "bike_type_id", "weather", "weekend"),
)


def has_plausible_length() -> Column:
    return F.col("ride_length_mins").between(SHORTEST_MINUTES, LONGEST_MINUTES)


def add_ride_features(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the feature columns. To avoid target leakage, none is measured at the end of the ride."""
    km = F.round(F.zeroifnull("straight_km"), 2)
    route_kind = (
        F.when(F.col("start_station_id") == F.col("end_station_id"), "round trip")
        .when(F.isnull("straight_km"), "unmapped")
        .otherwise("one way")
    )
    return with_straight_line_distance(rides, stations).withColumns(
        {
            "log_km": F.log(km + 0.1),
            "log_km_beyond_first": F.log(F.greatest(km, F.lit(1.0))),
            "route_kind": route_kind,
            "weather": F.col("weather_id").cast("string"),
            "weekend": is_weekend("started_at").cast("string"),
        }
    )


def train_and_score(
    rides: DataFrame, stations: DataFrame, held_out_from: datetime, output_dir: str
) -> DataFrame:
    """Train on rides before `held_out_from` and predict the duration of the rest in minutes.

    The saved model predicts log minutes. Durations are right-skewed, so fitting on a log scale
    targets the typical ride rather than a mean inflated by a few long rides.
    """
    complete_rides = rides.dropna(
        subset=["started_at", "start_station_id", "end_station_id"]
    )
    examples = add_ride_features(
        complete_rides.filter(has_plausible_length()), stations
    ).withColumnRenamed("ride_length_mins", "actual_minutes")
    is_held_out = F.col("started_at") >= time_literal(held_out_from)
    training = examples.filter(~is_held_out).withColumn(
        "label", F.log("actual_minutes")
    )
    model = fit_regression(training, FEATURES, output_dir)
    lower_bounded = F.greatest(F.exp("log_minutes"), F.lit(SHORTEST_MINUTES))
    clipped_minutes = F.least(lower_bounded, F.lit(LONGEST_MINUTES))
    scored = materialize(
        predict(model, examples.filter(is_held_out), "log_minutes").select(
            "ride_id",
            "started_at",
            "actual_minutes",
            clipped_minutes.alias("predicted_minutes"),
        )
    )
    # There are only 180 distinct durations, so an exact median uses very little memory.
    baseline = training.agg(F.median("actual_minutes")).scalar()
    metrics = scored.withColumn("baseline", baseline).agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes"))).alias(
            "model_mae"
        ),
        F.avg(F.abs(F.col("actual_minutes") - F.col("baseline"))).alias("baseline_mae"),
    )
    overwrite_table(metrics, f"{output_dir}/quality")
    return scored
