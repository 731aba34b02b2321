"""Audits for consistency within and across records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import YES
from spokehouse.functions.clock import (
    truncate_to_day,
    truncate_to_month,
    seconds_between,
)
from spokehouse.functions.measures import total
from spokehouse.operators.joins import flag_matches
from spokehouse.operators.sweeps import count_overlaps


def _ride_rule_violations() -> dict[str, Column]:
    """Return a predicate per rule that is true on violation and null if a required input is null."""
    reported_seconds = F.col("ride_length_mins").cast("decimal(20,0)") * 60
    is_round_trip = F.col("start_station_id") == F.col("end_station_id")
    return {
        "time_order": F.col("ended_at") < F.col("started_at"),
        "length": F.abs(reported_seconds - seconds_between("started_at", "ended_at"))
        > 60,
        "start_hour": F.col("hora_inicio") != F.hour("started_at"),
        "start_date": F.substring("fecha_inicio", 1, 10)
        != truncate_to_day("started_at").cast("string"),
        "round_trip": is_round_trip != (F.lower("es_ida_vuelta") == YES),
    }


def check_ride_consistency(raw_rides: DataFrame) -> DataFrame:
    """Count evaluated rides and violations per load month and rule."""
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(is_violation).alias("checked"),
            F.count_if(is_violation).alias("broken"),
        )
        for rule, is_violation in _ride_rule_violations().items()
    ]
    return (
        raw_rides.groupBy(truncate_to_month("loaded_at").alias("load_month"))
        .agg(F.array(*rule_counts).alias("tallies"))
        .select("load_month", F.inline("tallies"))
    )


def find_membership_mismatches(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find account-membership references that are one-way or inconsistent with the member type."""
    key_cols = ["user_id", "membership_id"]
    member_type = F.col("member_type")
    # Union and aggregate both sides to one row per key pair, avoiding a join and keeping null ids.
    references = (
        users.select(*key_cols, "member_type", F.lit(True).alias("from_account"))
        .unionByName(memberships.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.bool_or(F.isnotnull("from_account")).alias("by_account"),
            F.bool_or(F.isnull("from_account")).alias("by_membership"),
            F.bool_or(member_type == "MEMBER").alias("as_member"),
            F.bool_or(member_type == "CASUAL").alias("as_casual"),
        )
    )
    has_plan = F.col("by_account") & F.isnotnull("membership_id")
    is_bidirectional = has_plan & F.col("by_membership") & F.isnotnull("user_id")
    issue_conditions = {
        "member_without_plan": F.col("as_member") & ~has_plan,
        "casual_with_plan": F.col("as_casual") & has_plan,
        "missing_membership": has_plan & ~F.col("plan_exists"),
        "other_owner": has_plan & F.col("plan_exists") & ~is_bidirectional,
        "unclaimed": F.col("by_membership") & ~is_bidirectional,
    }
    detected_issues = F.array(
        *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    return (
        flag_matches(references, memberships, "membership_id", "plan_exists")
        .select(F.explode(detected_issues).alias("issue"), *key_cols)
        .filter(F.isnotnull("issue"))
    )


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Return rides that overlap in time with another ride on the same account."""
    distinct_rides = (
        rides.select("user_id", "ride_id", "started_at", "ended_at")
        .dropna()
        .filter(F.col("ended_at") > F.col("started_at"))
        .distinct()
    )
    overlap_counts = count_overlaps(
        distinct_rides, ["user_id"], "started_at", "ended_at"
    )
    return overlap_counts.filter(F.col("overlap_count") > 0)


def calendar_gaps(rides: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ride start dates missing from `dates`, with the totals date-based reports omit."""
    return (
        rides.filter(F.isnotnull("start_date"))
        .groupBy(F.col("start_date").alias("date_id"))
        .agg(
            F.count("*").alias("rides"), total("net_price_usd").alias("net_billed_usd")
        )
        .join(dates, "date_id", "left_anti")
    )
