"""Rider reports: demographics, journey sessionization, cohort retention and RFM scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import try_cast_date
from spokehouse.functions.clock import truncate_to_month
from spokehouse.functions.measures import TOTAL_TYPE, sum_or_zero
from spokehouse.functions.ordering import min_aggs
from spokehouse.operators.quantiles import with_quantile_scores
from spokehouse.operators.sweeps import merge_intervals
from spokehouse.reports.billing import completed
from spokehouse.sources.scratch import materialize


def demographics_cube(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Count rides and exact distinct riders over a cube of age segment, gender and city.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Each user
    belongs to one base group, so distinct rider counts are additive and only pre-aggregated rows
    are expanded into the eight grouping sets.
    """
    dimensions = ["age_segment", "customer_gender", "registration_city"]
    measures = ["rides", "riders", "total_minutes"]
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    user_totals = rides.groupBy("user_id").agg(
        F.count("*").alias("rides"),
        F.lit(1).alias("riders"),
        F.sum("ride_length_mins").alias("total_minutes"),
    )
    return (
        user_totals.join(
            users.groupBy("user_id").agg(*min_aggs(*dimensions)), "user_id"
        )
        .groupBy(*dimensions)
        .agg(*sum_aggs)
        .cube(*dimensions)
        .agg(F.grouping_id().alias("rolled_up"), *sum_aggs)
        .select("rolled_up", *dimensions, *measures)
    )


def journeys(
    rides: DataFrame, max_pause: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Sessionize each user's consecutive rides into journeys, so a bike swap is not a new trip."""
    legs = rides.filter(
        F.isnotnull("user_id") & (F.col("ended_at") >= F.col("started_at"))
    ).select(
        "user_id",
        F.col("started_at").alias("journey_start"),
        F.col("ended_at").alias("journey_end"),
        F.lit(1).alias("legs"),
        F.col("distance_km").alias("total_km"),
    )
    return merge_intervals(
        legs,
        ["user_id"],
        "journey_start",
        "journey_end",
        max_pause,
        ["legs", "total_km"],
    ).withColumn("total_km", F.col("total_km").cast(TOTAL_TYPE))


def cohort_retention(rides: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that rides in each month from registration onward.

    Takes raw users so that an unparseable date excludes the user instead of failing the job.
    """
    cohorts = (
        raw_users.groupBy(F.upper("user_id").alias("user_id"))
        .agg(
            truncate_to_month(F.min(F.expr(try_cast_date("fecha_registro")))).alias(
                "cohort_month"
            )
        )
        .dropna()
    )

    def to_month_index(column: str) -> Column:
        return (F.year(column) * 12 + F.month(column)).cast("long")

    active_counts = (
        rides.select("user_id", to_month_index("started_at").alias("month"))
        .distinct()
        .join(cohorts, "user_id")
        .withColumn("months_since", F.col("month") - to_month_index("cohort_month"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def value_scores(payments: DataFrame) -> DataFrame:
    """Score each paying rider from 1 to 5 by recency, frequency and spend (RFM) quintile."""
    user_totals = materialize(
        completed(payments)
        .dropna(subset=["user_id", "payment_date"])
        .groupBy("user_id")
        .agg(
            F.max("payment_date").alias("last_paid"),
            F.sum("payments").alias("payments"),
            sum_or_zero("net_price_usd").alias("net_spend_usd"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_paid"),
        "frequency_score": F.col("payments"),
        "spend_score": F.col("net_spend_usd") * 100,
    }
    return with_quantile_scores(user_totals, measures, tiles=5)
