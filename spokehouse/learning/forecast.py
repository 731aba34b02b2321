"""Forecast daily departures per station.

Daily counts for a single station are too noisy to model directly, so the model is multiplicative:

    system level  x  weekday factor  x  station share for the day type

The level tracks seasonality with a damped linear trend, fitted to all daily totals with more weight
on recent days. Shares are estimated separately for weekdays and weekends, and are shrunk towards
the station's overall share when its history is sparse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day, is_weekend, iso_weekday
from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import overwrite_table

# Half-life of the exponential weights used to fit the system level.
LEVEL_HALF_LIFE_DAYS = 10

# The slope is shrunk by half when the weighted sum of squared day deviations reaches this value,
# which takes about five weeks of history. The trend decays by TREND_DAMPING per day ahead.
SLOPE_PRIOR_SPREAD = 1000
TREND_DAMPING = 0.97

# Half-life of the exponential weights used to estimate station shares.
SHARE_HALF_LIFE_DAYS = 180

# A station's own weekday/weekend split gets 50% weight when it has this many departures.
WEEKEND_PRIOR_RIDES = 50


def forecast_departures(
    rides: DataFrame, first_day: date, horizon_days: int, output_dir: str
) -> DataFrame:
    """Forecast departures from `first_day` onwards, using only earlier rides.

    The result includes actuals and a historical-mean baseline. Writes the `forecast` and `quality`
    tables under `output_dir`.
    """
    daily_counts = materialize(
        rides.withColumnRenamed("start_station_id", "station_id")
        .groupBy("station_id", truncate_to_day("started_at").alias("day"))
        .agg(F.count("*").alias("rides"))
        .dropna()
    )
    history = daily_counts.filter(F.col("day") < first_day)
    system_totals = materialize(_daily_system_departures(history, first_day))
    weekday_factors = _weekday_factors(system_totals)
    share = F.when(is_weekend("day"), F.col("weekend_share")).otherwise(
        F.col("workday_share")
    )
    level = _forecast_level(
        join_dimension(system_totals, weekday_factors, "weekday"), F.col("ahead")
    )
    predicted = level * F.coalesce("weekday_factor", F.lit(1.0)) * share
    station_days = (
        _station_shares(history, first_day)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumn("day", F.date_add(F.lit(first_day), "ahead"))
        .withColumn("weekday", iso_weekday("day"))
    )
    forecast = overwrite_table(
        join_dimension(station_days, weekday_factors, "weekday")
        .join(
            daily_counts.filter(F.col("day") >= first_day),
            ["station_id", "day"],
            "left",
        )
        .select(
            "station_id",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("rides").alias("actual_rides"),
            (F.col("past_rides") / system_totals.agg(F.count("*")).scalar()).alias(
                "baseline_rides"
            ),
            predicted.alias("predicted_rides"),
        ),
        f"{output_dir}/forecast",
    )
    metrics = forecast.agg(
        F.count("*").alias("station_days"),
        F.avg((F.col("predicted_rides") - F.col("actual_rides")) ** 2).alias(
            "model_mse"
        ),
        F.avg((F.col("baseline_rides") - F.col("actual_rides")) ** 2).alias(
            "baseline_mse"
        ),
    )
    overwrite_table(metrics, f"{output_dir}/quality")
    return forecast


def _daily_system_departures(history: DataFrame, first_day: date) -> DataFrame:
    """Return zero-filled daily totals across all stations. `ahead` is -1 on the last day."""
    date_range = history.agg(
        F.sequence(F.min("day"), F.date_sub(F.lit(first_day), 1)).alias("days")
    )
    date_spine = date_range.select(
        F.explode("days").alias("day"), F.lit(0).alias("rides")
    )
    return (
        history.select("day", "rides")
        .unionByName(date_spine)
        .groupBy("day")
        .agg(F.sum("rides").alias("rides"))
        .withColumns(
            {
                "ahead": F.datediff("day", F.lit(first_day)),
                "weekday": iso_weekday("day"),
            }
        )
    )


def _weekday_factors(system_totals: DataFrame) -> DataFrame:
    """Return each weekday's ratio to a centred 7-day moving average, removing the seasonal trend."""
    # The unpartitioned window is safe because there is only one row per calendar day.
    moving_avg = F.avg("rides").over(Window.orderBy("ahead").rangeBetween(-3, 3))
    factor = F.try_divide(F.sum("rides"), F.sum("week")).alias("weekday_factor")
    return system_totals.withColumn("week", moving_avg).groupBy("weekday").agg(factor)


def _forecast_level(system_totals: DataFrame, days_ahead: Column) -> Column:
    """Return expected system-wide departures at `days_ahead`, before the weekday factor."""
    weight = F.pow(F.lit(2), F.col("ahead") / LEVEL_HALF_LIFE_DAYS) * F.col(
        "weekday_factor"
    )
    x = F.col("ahead").cast("double")
    y = F.try_divide("rides", "weekday_factor")
    means = [
        F.try_divide(F.sum(weight * term), F.sum(weight))
        for term in (x, y, x * x, x * y)
    ]
    total_weight, mean_x, mean_y, mean_xx, mean_xy = (
        v or 0.0 for v in system_totals.agg(F.sum(weight), *means).first()
    )
    slope = (
        total_weight
        * (mean_xy - mean_x * mean_y)
        / (total_weight * (mean_xx - mean_x**2) + SLOPE_PRIOR_SPREAD)
    )
    damped_days = (1 - F.pow(F.lit(TREND_DAMPING), days_ahead)) / (1 - TREND_DAMPING)
    return F.greatest(mean_y + slope * (damped_days - mean_x), F.lit(0.0))


def _station_shares(history: DataFrame, first_day: date) -> DataFrame:
    half_lives = F.datediff(F.lit(first_day), "day") / SHARE_HALF_LIFE_DAYS
    weight = F.col("rides") * F.pow(F.lit(0.5), half_lives)
    stations = history.groupBy("station_id").agg(
        F.sum("rides").alias("past_rides"),
        F.sum(weight).alias("weight"),
        F.sum(F.when(is_weekend("day"), weight).otherwise(0)).alias("weekend"),
        F.sum(F.when(is_weekend("day"), 0).otherwise(weight)).alias("workday"),
    )
    totals = stations.agg(
        *[F.sum(c).alias(c) for c in ("weight", "weekend", "workday")]
    ).first()
    overall_share = F.zeroifnull(F.try_divide("weight", F.lit(totals.weight)))

    def estimate_share(day_type: str) -> Column:
        system_fraction = F.zeroifnull(
            F.try_divide(F.lit(totals[day_type]), F.lit(totals.weight))
        )
        station_fraction = (F.col(day_type) + WEEKEND_PRIOR_RIDES * system_fraction) / (
            F.col("weight") + WEEKEND_PRIOR_RIDES
        )
        lift = F.coalesce(F.try_divide(station_fraction, system_fraction), F.lit(1.0))
        return (overall_share * lift).alias(f"{day_type}_share")

    return stations.select(
        "station_id", "past_rides", estimate_share("weekend"), estimate_share("workday")
    )
