"""Rebuild history tables from the archive of full account exports.

Every function first reduces each export to at most one row per user, so window partitions keyed
by user stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import round_decimal
from spokehouse.functions.clock import timestamp_array, time_literal
from spokehouse.functions.measures import sum_or_zero
from spokehouse.functions.ordering import first_row_aggs, min_aggs
from spokehouse.models import gold, silver
from spokehouse.operators.history import Scd2Spec
from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import literal_table


def get_export_times(exports: DataFrame) -> list[datetime]:
    """Return the distinct export timestamps, oldest first."""
    return sorted(
        row.exported_at for row in exports.select("exported_at").distinct().collect()
    )


def build_user_history(
    user_exports: DataFrame, membership_exports: DataFrame
) -> DataFrame:
    """Rebuild `dim_user` in a single pass, equivalent to running one snapshot per export."""
    snapshots = gold.aggregate_member_snapshots(
        gold.join_exported_memberships(user_exports, membership_exports)
    )
    return gold.USER_SCD2.versions(gold.filter_unambiguous_members(snapshots))


def build_membership_history(membership_exports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each membership's owner, plan, fee and discount.

    A membership duplicated in an export keeps its current version until the duplicate is resolved.
    """
    attributes = ("user_id", *gold.PLAN_COLUMNS)
    snapshots = (
        silver.stg_memberships(membership_exports)
        .groupBy("membership_id", F.col("exported_at").alias("run_at"))
        .agg(*min_aggs(*attributes), F.count("membership_id").alias("rows"))
        .filter(F.col("rows") == 1)
    )
    return Scd2Spec("membership_id", attributes).versions(snapshots.drop("rows"))


def build_change_set(
    user_exports: DataFrame, membership_exports: DataFrame
) -> DataFrame:
    """Classify the outcome for each user in each snapshot.

    The `action` is rejected, absent, inserted, changed, untracked_only or unchanged.
    """
    snapshots = gold.aggregate_member_snapshots(
        gold.join_exported_memberships(user_exports, membership_exports)
    )
    user_window = Window.partitionBy("user_id").orderBy("run_at")

    def last_where(condition: Column, value: Column) -> Column:
        preceding_rows = user_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(condition, value), ignorenulls=True).over(preceding_rows)

    tracked = F.struct(*gold.USER_SCD2.tracked)
    untracked = F.struct(*gold.UNTRACKED_COLUMNS)
    is_accepted = F.col("source_rows") == 1
    is_new_version = is_accepted & ~tracked.eqNullSafe(F.col("open_tracked"))
    action = (
        F.when(~is_accepted, "rejected")
        .when(F.isnull("open_tracked"), "inserted")
        .when(is_new_version, "changed")
        .when(
            ~untracked.eqNullSafe(last_where(is_new_version, untracked)),
            "untracked_only",
        )
        .otherwise("unchanged")
    )
    classified = snapshots.withColumn(
        "open_tracked", last_where(is_accepted, tracked)
    ).withColumns({"action": action, "seen_again": F.lead("run_at").over(user_window)})

    def is_absent(run_time: Column) -> Column:
        has_version = is_accepted | F.isnotnull("open_tracked")
        before_next_record = F.isnull("seen_again") | (run_time < F.col("seen_again"))
        return has_version & (run_time > F.col("run_at")) & before_next_record

    run_times = timestamp_array(get_export_times(user_exports))
    is_present = F.col("run") == F.col("run_at")
    return classified.withColumn(
        "run",
        F.explode(F.array_prepend(F.filter(run_times, is_absent), F.col("run_at"))),
    ).select(
        F.col("run").alias("run_at"),
        "user_id",
        F.when(is_present, F.col("action")).otherwise("absent").alias("action"),
        F.when(is_present, F.col("source_rows")).otherwise(0).alias("source_rows"),
    )


def get_account_states(
    user_exports: DataFrame, membership_exports: DataFrame
) -> DataFrame:
    """Return each account's membership, member type and plan for every export it appears in."""
    accounts = (
        silver.stg_users(user_exports)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id", "exported_at")
        .agg(*min_aggs("membership_id", "member_type"))
    )
    plans = (
        silver.stg_memberships(membership_exports)
        .groupBy("membership_id", "exported_at")
        .agg(*min_aggs("plan_type"))
    )
    return join_dimension(accounts, plans, ["membership_id", "exported_at"])


def build_account_history(
    user_exports: DataFrame, membership_exports: DataFrame
) -> DataFrame:
    """Build validity intervals for each account's membership, member type and plan.

    Unlike `dim_user`, this includes casual users and closes an interval when its account is
    missing from an export.
    """
    states = get_account_states(user_exports, membership_exports)
    attributes = ["membership_id", "member_type", "plan_type"]
    user_window = Window.partitionBy("user_id").orderBy("exported_at")
    # An interval continues if the user had the same state in the immediately preceding export.
    previous_state = F.lag(
        F.struct(F.col("next_export").alias("exported_at"), *attributes)
    )
    continues = F.struct("exported_at", *attributes).eqNullSafe(
        previous_state.over(user_window)
    )
    in_next_export = F.lead("exported_at").over(user_window) == F.col("next_export")
    end_reason = F.when(in_next_export, "changed").when(
        F.isnotnull("next_export"), "gone"
    )
    return (
        with_next_export(states, get_export_times(user_exports))
        .withColumns(
            {"opening": F.when(~continues, F.col("exported_at")), "reason": end_reason}
        )
        .withColumn("valid_from", F.max("opening").over(user_window))
        .groupBy("user_id", "valid_from", *attributes)
        .agg(
            F.max_by("next_export", "exported_at").alias("valid_to"),
            F.max_by("reason", "exported_at").alias("end_reason"),
        )
        .select("user_id", "valid_from", "valid_to", *attributes, "end_reason")
    )


def plan_transitions(membership_exports: DataFrame) -> DataFrame:
    """Count users and sum monthly fees for each plan transition between consecutive exports.

    A null plan means no plan. Users with several memberships are assigned the most expensive one.
    """
    export_times = get_export_times(membership_exports)
    user_plans = (
        membership_exports.select(
            F.upper("user_id").alias("user_id"),
            F.upper("tipo_plan").alias("plan"),
            F.col("precio_mensual_usd").alias("price"),
            "exported_at",
        )
        .dropna(subset=["user_id", "plan"])
        .groupBy("user_id", "exported_at")
        .agg(*first_row_aggs([-F.col("price"), "plan"], ["plan", "price"]))
        .withColumn(
            "holding", F.struct("plan", F.expr(round_decimal("price")).alias("price"))
        )
    )
    # Each row is the "after" state of its own export and the "before" state of the next one.
    is_after = F.col("compared_at") == F.col("exported_at")
    return (
        with_next_export(user_plans, export_times)
        .withColumn("compared_at", F.explode(F.array("exported_at", "next_export")))
        .filter(F.col("compared_at") > time_literal(min(export_times, default=None)))
        .groupBy("user_id", "compared_at")
        .agg(
            F.max(F.when(~is_after, F.col("holding"))).alias("before"),
            F.max(F.when(is_after, F.col("holding"))).alias("after"),
        )
        .groupBy(
            F.col("compared_at").alias("exported_at"),
            F.col("before.plan").alias("from_plan"),
            F.col("after.plan").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("user_count"),
            sum_or_zero("before.price").alias("revenue_before_usd"),
            sum_or_zero("after.price").alias("revenue_after_usd"),
        )
    )


def with_next_export(df: DataFrame, export_times: Sequence[datetime]) -> DataFrame:
    """Add `next_export`, the time after `exported_at` in `export_times`, or null for the last."""
    next_export_lookup = literal_table(
        df.sparkSession,
        pairwise([*export_times, None]),
        "exported_at timestamp_ntz, next_export timestamp_ntz",
    )
    return join_dimension(df, next_export_lookup, "exported_at")
