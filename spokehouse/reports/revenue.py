"""Revenue reports by time period, payment method and promotion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import add_interval, truncate_to_month
from spokehouse.functions.measures import (
    TOTAL_TYPE,
    weighted_count_if,
    total,
    sum_or_zero,
)
from spokehouse.models.silver import COMPLETED, FAILED, PENDING
from spokehouse.reports.billing import completed
from spokehouse.sources.scratch import materialize

# Maps each output column to the price column it sums.
ROLLUP_AMOUNTS = {
    "gross_usd": "gross_price_usd",
    "promo_discount_usd": "promo_discount_usd",
    "plan_discount_usd": "plan_discount_usd",
    "net_revenue_usd": "net_price_usd",
}


def rollup(payments: DataFrame) -> DataFrame:
    """Roll up gross price, discounts and net revenue by year, month and payment method.

    `depth` counts the active grouping columns, which distinguishes a subtotal from a null key.
    """
    keys = ["year", "month_number", "payment_method"]
    sum_aggs = [
        F.sum(name).alias(name) for name in ("payments", *ROLLUP_AMOUNTS.values())
    ]
    pre_aggregated = (
        completed(payments)
        .withColumn("year", F.year("payment_date").cast("long"))
        .withColumn("month_number", F.month("payment_date").cast("long"))
        .groupBy(*keys)
        .agg(*sum_aggs)
    )
    return (
        pre_aggregated.rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).cast("long").alias("depth"),
            F.sum("payments").alias("payments"),
            *[
                total(price_col).alias(name)
                for name, price_col in ROLLUP_AMOUNTS.items()
            ],
        )
        .select("depth", *keys, "payments", *ROLLUP_AMOUNTS)
    )


def daily_trend(payments: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with trailing 7-day, YTD and week-over-week metrics."""
    daily_totals = materialize(
        completed(payments)
        .filter(F.isnotnull("payment_date"))
        .groupBy("payment_date")
        .agg(F.sum("payments").alias("payments"), total("net_price_usd").alias("net"))
    )
    date_range = daily_totals.agg(
        F.sequence(F.min("payment_date"), F.max("payment_date")).alias("days")
    )
    date_spine = date_range.select(F.posexplode("days").alias("day_no", "payment_date"))
    # Replicate each day's totals onto the next seven days, with `age` as the offset in days.
    day_offset = F.col("age")
    net_revenue = F.col("net")
    lagged_totals = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).withColumn("payment_date", F.date_add("payment_date", day_offset))
    ytd_window = Window.partitionBy(F.year("payment_date")).orderBy("payment_date")
    week_change = F.when(
        F.col("day_no") >= 7, F.col("net_revenue_usd") - F.col("week_before")
    )
    return (
        date_spine.join(lagged_totals, "payment_date", "left")
        .groupBy("payment_date", "day_no")
        .agg(
            weighted_count_if(day_offset == 0, "payments").alias("payments"),
            sum_or_zero(F.when(day_offset == 0, net_revenue)).alias("net_revenue_usd"),
            sum_or_zero(F.when(day_offset < 7, net_revenue)).alias("trailing_7d_usd"),
            sum_or_zero(F.when(day_offset == 7, net_revenue)).alias("week_before"),
        )
        .withColumn(
            "year_to_date_usd",
            F.sum("net_revenue_usd").over(ytd_window).cast(TOTAL_TYPE),
        )
        .withColumn("week_change_usd", week_change.cast(TOTAL_TYPE))
        .drop("day_no", "week_before")
    )


def summarize_payment_outcomes(
    payments: DataFrame, recovery_days: int = 7
) -> DataFrame:
    """Count attempts by status and failures recovered within `recovery_days`, per month and method.

    `payments` holds cleaned payment rows. Redelivered attempts are deduplicated before counting.
    """
    outcome_cols = ["ride_id", "payment_date", "payment_method", "payment_status"]
    attempts = (
        payments.select("payment_id", *outcome_cols)
        .distinct()
        .groupBy(*outcome_cols)
        .agg(F.count("*").alias("attempts"))
    )
    status = F.col("payment_status")
    recovery_window = (
        Window.partitionBy("ride_id")
        .orderBy(F.unix_date("payment_date"))
        .rangeBetween(0, recovery_days)
    )
    has_ride_and_date = F.isnotnull("ride_id") & F.isnotnull("payment_date")
    return (
        attempts.withColumn(
            "paid",
            has_ride_and_date & F.bool_or(status == COMPLETED).over(recovery_window),
        )
        .groupBy(truncate_to_month("payment_date").alias("month"), "payment_method")
        .agg(
            F.sum("attempts").alias("attempts"),
            weighted_count_if(status == COMPLETED, "attempts").alias("completed"),
            weighted_count_if(status == PENDING, "attempts").alias("pending"),
            weighted_count_if(status == FAILED, "attempts").alias("failed"),
            weighted_count_if((status == FAILED) & F.col("paid"), "attempts").alias(
                "recovered"
            ),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("attempts"))
    )


def promotion_results(
    rides: DataFrame, return_window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute each promotion's cost, new riders and how many returned within `return_window`.

    Rides without a promotion form the comparison group, with a null `promo_code`.
    """
    promo_usage = rides.groupBy("promo_code").agg(
        F.count("*").alias("rides"),
        F.count_distinct("user_id").alias("riders"),
        F.sum("promo_discount_usd").alias("promo_discount_usd"),
        F.sum("net_price_usd").alias("net_billed_usd"),
    )
    # A rider's first two start times determine whether they returned. Spark also applies the rank
    # filter before the shuffle, so each task shuffles at most two rows per user.
    first_start = F.min("started_at")
    second_start = F.max("started_at")
    first_rides = (
        rides.dropna(subset=["user_id", "started_at"])
        .groupBy("user_id", "started_at")
        .agg(F.min("promo_code").alias("promo_code"))
        .withColumn(
            "nth",
            F.row_number().over(Window.partitionBy("user_id").orderBy("started_at")),
        )
        .filter(F.col("nth") <= 2)
        .groupBy("user_id")
        .agg(
            F.min_by("promo_code", "started_at").alias("promo_code"),
            (
                (second_start > first_start)
                & (second_start <= add_interval(first_start, return_window))
            ).alias("returned"),
        )
    )
    return (
        promo_usage.unionByName(first_rides, allowMissingColumns=True)
        .groupBy("promo_code")
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("riders").alias("riders"),
            total("promo_discount_usd").alias("promo_discount_usd"),
            total("net_billed_usd").alias("net_billed_usd"),
            F.count("user_id").alias("new_riders"),
            F.count_if("returned").alias("returned_riders"),
        )
    )
