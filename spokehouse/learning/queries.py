"""Entry points that run the machine learning jobs directly on a directory of raw tables.

Each job saves its model under `output_dir`, which defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.learning import anomalies, churn, duration, failures, forecast, segments
from spokehouse.models.registry import DataFolder
from spokehouse.sources.scratch import scratch_dir

DEFAULT_HELD_OUT_FROM = datetime(2022, 11, 1)
DEFAULT_FORECAST_FROM = date(2022, 12, 1)


def ride_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    held_out_from: datetime = DEFAULT_HELD_OUT_FROM,
) -> DataFrame:
    """Train a duration model on station, bike and start-time features, and score later rides."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "ride-duration")
    return duration.train_and_score(
        data.rides(), data.stations(), held_out_from, output_dir
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    held_out_from: datetime = DEFAULT_HELD_OUT_FROM,
) -> DataFrame:
    """Train a payment failure classifier and score later attempts."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "payment-failure")
    return failures.train_and_score(
        data.payments(),
        data.rides(),
        data.read("stg_users"),
        held_out_from.date(),
        output_dir,
    )


def member_churn_model(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Train on past exports to predict churn by the next export, and score the latest period."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "member-churn")
    return churn.train_and_score(
        data.read("user_exports"),
        data.read("membership_exports"),
        data.rides(),
        output_dir,
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    first_day: date = DEFAULT_FORECAST_FROM,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily departures per station, for two weeks by default, and compare with actuals."""
    rides = DataFolder(spark, data_dir).rides()
    output_dir = output_dir or scratch_dir(spark, "demand-forecast")
    return forecast.forecast_departures(rides, first_day, horizon_days, output_dir)


def rider_segments(
    spark: SparkSession, data_dir: str, output_dir: str = "", num_segments: int = 5
) -> DataFrame:
    """Cluster regular riders by ride count, average duration and weekend share."""
    rides = DataFolder(spark, data_dir).rides()
    return segments.segment_riders(
        rides, num_segments, output_dir or scratch_dir(spark, "rider-segments")
    )


def ride_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Score each ride for sensor faults or misuse against its route and bike type baseline."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "ride-anomalies")
    return anomalies.score_rides(
        data.rides(), data.stations(), data.read("dim_bike"), output_dir
    )
