"""Point-in-time attribution of rides and revenue using the user history.

`dim_user` contains only members, starting from their first snapshot, so facts are always
left-joined to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_month
from spokehouse.functions.measures import total, sum_or_zero
from spokehouse.operators.joins import join_as_of, join_dimension, valid_at
from spokehouse.reports.billing import completed

VERSION_ATTRIBUTES = ("membership_id", "plan_type", "discount_pct", "registration_city")


def rides_with_user_version(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per ride with the user's membership and plan as of the ride's start."""
    return join_as_of(
        rides.select("ride_id", "user_id", "started_at"),
        history.select("user_id", "valid_from", "valid_to", *VERSION_ATTRIBUTES),
        "user_id",
        F.col("started_at"),
    ).drop("valid_to")


def revenue_by_plan(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate completed payments by month, plan as of the payment date and current plan."""
    versions = history.select(
        F.col("user_id").alias("member"),
        F.col("plan_type").alias("plan_then"),
        "valid_from",
        "valid_to",
    )
    current_plans = history.filter(F.isnull("valid_to")).selectExpr(
        "user_id", "plan_type AS plan_now"
    )
    # Pre-aggregate by user and day to limit skew: even a shared account has at most one row per day.
    daily_totals = (
        completed(payments)
        .groupBy("user_id", "payment_date")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("payments", "plan_discount_usd", "net_price_usd")
            ]
        )
    )
    same_user = F.col("user_id") == F.col("member")
    valid_at_midnight = valid_at(F.col("payment_date").cast("timestamp_ntz"))
    return (
        daily_totals.join(versions, same_user & valid_at_midnight, "left")
        .join(current_plans, "user_id", "left")
        .groupBy(
            truncate_to_month("payment_date").alias("month"), "plan_then", "plan_now"
        )
        .agg(
            F.sum("payments").alias("payments"),
            F.count_distinct("user_id").alias("payers"),
            total("plan_discount_usd").alias("plan_discount_usd"),
            total("net_price_usd").alias("net_revenue_usd"),
        )
    )


def compute_break_even(rides: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Compare fees with ride savings by month and plan, for members as of the start of the month."""
    months = F.array(*[F.lit(date(year, month, 1)) for month in range(1, 13)])
    members = history.withColumn("month", F.explode(months)).filter(
        valid_at(F.col("month").cast("timestamp_ntz"))
    )
    usage = (
        rides.filter(F.year("started_at") == year)
        .groupBy("user_id", truncate_to_month("started_at").alias("month"))
        .agg(sum_or_zero("plan_discount_usd").alias("saving"))
    )
    savings_exceed_fee = F.zeroifnull("saving") > F.zeroifnull("monthly_price_usd")
    return (
        members.join(usage, ["user_id", "month"], "left")
        .groupBy("month", "plan_type")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.isnull("saving")).alias("idle_members"),
            F.count_if(savings_exceed_fee).alias("members_ahead"),
            sum_or_zero("monthly_price_usd").alias("fees_usd"),
            sum_or_zero("saving").alias("savings_usd"),
        )
    )


def check_history_coverage(
    rides: DataFrame, users: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile the user history with accounts and rides, for every user ID in any input."""
    history_summary = history.groupBy("user_id").agg(
        F.count("*").alias("versions"),
        F.min("valid_from").alias("first_version"),
        F.max(F.when(F.isnull("valid_to"), F.col("membership_id"))).alias(
            "open_membership"
        ),
    )

    def join_and_group_by_user(df: DataFrame, column: str) -> GroupedData:
        keyed_df = df.select("user_id", column).filter(F.isnotnull("user_id"))
        return join_dimension(keyed_df, history_summary, "user_id").groupBy("user_id")

    accounts = join_and_group_by_user(users, "membership_id").agg(
        F.bool_or(F.col("membership_id") == F.col("open_membership")).alias(
            "is_current"
        ),
        F.bool_or(F.isnotnull("membership_id")).alias("is_member"),
    )
    usage = join_and_group_by_user(rides, "started_at").agg(
        F.count("*").alias("rides"),
        F.count_if(F.col("started_at") >= F.col("first_version")).alias("covered"),
    )
    has_account = F.isnotnull("is_member")
    status = (
        F.when(
            F.isnull("versions"),
            F.when(has_account, "unversioned").otherwise("unknown"),
        )
        .when(F.col("is_current"), "current")
        .when(F.col("is_member"), "other_membership")
        .when(has_account, "now_casual")
        .otherwise("deleted")
    )
    return (
        history_summary.join(accounts, "user_id", "full")
        .join(usage, "user_id", "full")
        .select(
            "user_id",
            status.alias("status"),
            F.zeroifnull("versions").alias("versions"),
            F.zeroifnull("rides").alias("rides"),
            F.zeroifnull(F.col("rides") - F.col("covered")).alias("uncovered_rides"),
        )
    )
