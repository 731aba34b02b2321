"""Report entry points that read a directory of raw tables, treating it as an initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_month
from spokehouse.models.registry import DataFolder
from spokehouse.operators.profiling import approximate_profile
from spokehouse.operators.projection import union_all
from spokehouse.reports import demand, estimates, fleet, revenue, riders, star
from spokehouse.reports.billing import aggregate_billed_payments
from spokehouse.sources.scratch import scratch_dir
from spokehouse.sources.tables import overwrite_table


def _aggregate_net_payments(data: DataFolder, *keys: str) -> DataFrame:
    return aggregate_billed_payments(
        data.payments(), data.rides(), keys, ["net_price_usd"]
    )


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides and net revenue of completed payments by month, start zone and bike type."""
    data = DataFolder(spark, data_dir)
    dimensions = map(data.read, ("dim_date", "dim_station", "dim_bike"))
    return star.revenue_from_feeds(data.payments(), data.rides(), *dimensions)


def star_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides, minutes and distance by start zone, end zone, weather and promotion."""
    data = DataFolder(spark, data_dir)
    relations = map(
        data.read, ("fct_rides", "dim_station", "dim_weather", "dim_promotion")
    )
    return star.traffic(*relations)


def star_wide_extract(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export one denormalized row per ride for dashboards, overwriting any previous extract."""
    data = DataFolder(spark, data_dir)
    extract = star.wide_extract(
        data.rides(),
        data.payments(),
        data.read("stg_users"),
        data.stations(),
        data.read("dim_bike"),
        data.read("dim_weather"),
    )
    return overwrite_table(extract, output_dir or scratch_dir(spark, "wide-extract"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down gross price into discounts and net revenue by year, month and payment method."""
    data = DataFolder(spark, data_dir)
    keys = ["payment_date", "payment_method"]
    price_cols = list(revenue.ROLLUP_AMOUNTS.values())
    return revenue.rollup(
        aggregate_billed_payments(data.payments(), data.rides(), keys, price_cols)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with trailing 7-day, YTD and week-over-week metrics."""
    return revenue.daily_trend(
        _aggregate_net_payments(DataFolder(spark, data_dir), "payment_date")
    )


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment failures, and those recovered within a week, by month and payment method."""
    return revenue.summarize_payment_outcomes(DataFolder(spark, data_dir).payments())


def promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost, rider acquisition and retention for each promotion."""
    return revenue.promotion_results(DataFolder(spark, data_dir).rides())


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by weekday and start hour for members and casual riders."""
    data = DataFolder(spark, data_dir)
    return demand.aggregate_hourly_demand(data.rides(), data.read("stg_users"))


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride volume, duration and profitability across weather conditions and bike types."""
    data = DataFolder(spark, data_dir)
    return demand.by_weather(data.rides(), data.read("dim_weather"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's top five destinations, with share of rides and straight-line distance."""
    data = DataFolder(spark, data_dir)
    return demand.top_routes(data.rides(), data.stations())


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departures, arrivals and the required bikes and docks per station and day."""
    return fleet.station_daily_flow(DataFolder(spark, data_dir).rides())


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of bikes in use per bike type, for fleet sizing."""
    return fleet.peak_concurrency(DataFolder(spark, data_dir).rides())


def rider_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides and riders for every combination of age segment, gender and city."""
    data = DataFolder(spark, data_dir)
    return riders.demographics_cube(data.rides(), data.read("stg_users"))


def ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's consecutive rides into journeys."""
    return riders.journeys(DataFolder(spark, data_dir).rides())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly registration cohort that is active in each month."""
    data = DataFolder(spark, data_dir)
    return riders.cohort_retention(data.rides(), data.read("raw_users"))


def rider_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying rider by recency, frequency and spend (RFM) quintile."""
    payments = _aggregate_net_payments(
        DataFolder(spark, data_dir), "payment_date", "user_id"
    )
    return riders.value_scores(payments)


def approx_active_riders(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write daily rider sketches and estimate daily, weekly and monthly active riders from them."""
    sketches = estimates.build_daily_rider_sketches(DataFolder(spark, data_dir).rides())
    return estimates.estimate_active_riders(
        overwrite_table(sketches, output_dir or scratch_dir(spark, "sketches"))
    )


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of ride duration, distance and speed by month and bike type."""
    return estimates.estimate_ride_quantiles(
        DataFolder(spark, data_dir).read("raw_rides")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the event feeds per load month, for low-cost drift detection."""

    def profile_table(table_name: str) -> DataFrame:
        raw = DataFolder(spark, data_dir).read(table_name)
        with_month = raw.withColumn("load_month", truncate_to_month("loaded_at")).drop(
            "loaded_at"
        )
        stats = approximate_profile(with_month, "load_month")
        return stats.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(map(profile_table, ("raw_rides", "raw_payments")))
