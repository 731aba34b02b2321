"""Gold star schema: Silver materialized for fast reads, plus two enriched dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.silver import USER_COLUMNS, stg_memberships, stg_users
from spokehouse.operators.history import Scd2Spec
from spokehouse.operators.joins import join_dimension

PLAN_COLUMNS = ("plan_type", "monthly_price_usd", "discount_pct")
MEMBER_ATTRIBUTES = tuple(
    name for name in (*USER_COLUMNS, *PLAN_COLUMNS) if name != "user_id"
)

# These attributes are static or change only with age, so they do not trigger a new version.
UNTRACKED_COLUMNS = (
    "customer_name",
    "customer_age",
    "age_segment",
    "registration_date",
)

USER_SCD2 = Scd2Spec(
    key="user_id",
    tracked=tuple(name for name in MEMBER_ATTRIBUTES if name not in UNTRACKED_COLUMNS),
)


def as_in_silver(silver: DataFrame) -> DataFrame:
    """Pass a Silver relation through unchanged as a dimension or fact table."""
    return silver


def dim_station(stg_stations: DataFrame, stg_zones: DataFrame) -> DataFrame:
    """Denormalize zone attributes onto stations to avoid a join in every report."""
    return join_dimension(stg_stations, stg_zones, "zone_id", "inner")


def join_memberships(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join accounts to their plans. Both inputs must be cleaned and have the snapshot time `run_at`.

    Accounts without a matching membership, including casual ones, are dropped. Duplicate
    memberships do not fan out the join: `plan_rows` holds the membership's row count, and the
    plan columns are null unless it is one.
    """
    is_unique = F.count("*") == 1
    plans = memberships.groupBy("run_at", "membership_id").agg(
        *[F.when(is_unique, F.min(name)).alias(name) for name in PLAN_COLUMNS],
        F.count("*").alias("plan_rows"),
    )
    return join_dimension(users, plans, ["run_at", "membership_id"], "inner")


def join_exported_memberships(
    user_exports: DataFrame, membership_exports: DataFrame, whole_units: bool = False
) -> DataFrame:
    """Clean raw archived exports and apply `join_memberships`, using export time as `run_at`."""
    users = stg_users(user_exports)
    memberships = stg_memberships(membership_exports, whole_units)
    renames = {"exported_at": "run_at"}
    return join_memberships(
        users.withColumnsRenamed(renames), memberships.withColumnsRenamed(renames)
    )


def aggregate_member_snapshots(members: DataFrame) -> DataFrame:
    """Aggregate the output of `join_memberships` to one row per run and user.

    `source_rows` counts the user's account-membership pairs. The attributes are reliable only
    when it is one.
    """
    return (
        members.filter(F.isnotnull("user_id"))
        .groupBy("user_id", "run_at")
        .agg(
            F.min(F.struct(*MEMBER_ATTRIBUTES)).alias("attributes"),
            F.sum("plan_rows").alias("source_rows"),
        )
        .select("user_id", "attributes.*", "run_at", "source_rows")
    )


def filter_unambiguous_members(snapshots: DataFrame) -> DataFrame:
    """Keep snapshot records with exactly one source row. `dim_user` is versioned from these."""
    return snapshots.filter(F.col("source_rows") == 1).drop("source_rows")


def rejected_members(members: DataFrame) -> DataFrame:
    """Return the `join_memberships` rows rejected for a null or duplicate key, with a `reason`."""
    key_counts = members.groupBy("user_id", "run_at").agg(
        F.sum("plan_rows").alias("source_rows")
    )
    duplicate_keys = key_counts.filter(F.col("source_rows") > 1).drop("source_rows")
    null_key_rows = members.filter(F.isnull("user_id"))
    duplicate_rows = join_dimension(
        members, duplicate_keys, ["user_id", "run_at"], "left_semi"
    )
    reason = F.when(F.isnull("user_id"), "null_key").otherwise("repeated_key")
    return null_key_rows.unionByName(duplicate_rows).withColumn("reason", reason)
