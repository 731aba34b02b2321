"""Inspection jobs that run directly on a directory of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import cleaning
from spokehouse.inspection.effects import (
    profile_join_fanout,
    profile_cleaning_rule,
    compare_tables,
)
from spokehouse.models.registry import MODELS, DataFolder
from spokehouse.operators.incremental import filter_above_high_water_mark
from spokehouse.operators.projection import union_all
from spokehouse.plans.layers import run_models
from spokehouse.plans.replays import (
    DEFAULT_CUTOFFS,
    FACTS,
    NEW_YEAR,
    replay_incremental_runs,
)
from spokehouse.plans.warehouse import Warehouse


def upper_cased_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all IDs and labels after upper-casing, with the number of raw variants of each."""
    return profile_cleaning_rule(
        DataFolder(spark, data_dir).read, cleaning.normalize_upper
    )


def lower_cased_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all emails after lower-casing, which reveals duplicates that Bronze checks miss."""
    return profile_cleaning_rule(
        DataFolder(spark, data_dir).read, cleaning.normalize_lower
    )


def decoded_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw values and rows that map to true and false for each yes/no flag."""
    return profile_cleaning_rule(
        DataFolder(spark, data_dir).read, cleaning.flag_to_boolean
    )


def cleaned_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per cleaned promotion code, including rides whose code is null."""
    return profile_cleaning_rule(
        DataFolder(spark, data_dir).read, cleaning.sentinel_to_null
    )


def masked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct card numbers and the accounts for each masked card suffix."""
    return profile_cleaning_rule(DataFolder(spark, data_dir).read, cleaning.mask_card)


def rounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of every price, distance and speed after rounding to two decimals."""
    return profile_cleaning_rule(
        DataFolder(spark, data_dir).read, cleaning.round_decimal
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates parsed from strings, with the number of raw variants of each."""
    return profile_cleaning_rule(DataFolder(spark, data_dir).read, cleaning.cast_date)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each of the build's four inner joins drops, keeps or duplicates."""
    data = DataFolder(spark, data_dir)
    zones = data.read("stg_zones")
    joins = {
        "stg_payments": (data.payments(), data.rides(), "ride_id"),
        "stg_stations": (data.stations(), zones, "zone_name"),
        "dim_station": (data.read("stg_stations"), zones, "zone_id"),
        "dim_user": (
            data.read("stg_users"),
            data.read("stg_memberships"),
            "membership_id",
        ),
    }
    return union_all(
        profile_join_fanout(*join_args).select(F.lit(relation).alias("relation"), "*")
        for relation, join_args in joins.items()
    )


def pending_rides(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Return the rides the next run would append to a Silver table loaded up to `cutoff`."""
    return _get_pending_rows(spark, data_dir, "stg_rides", cutoff)


def pending_payments(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Return the payments the next run would append to a Silver table loaded up to `cutoff`."""
    return _get_pending_rows(spark, data_dir, "stg_payments", cutoff)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally loaded fact tables with a full rebuild, row by row."""
    data = DataFolder(spark, data_dir)
    warehouse = replay_incremental_runs(spark, data_dir, FACTS, DEFAULT_CUTOFFS)
    return union_all(
        compare_tables(warehouse.read(fact), data.read(fact))
        .toDF("matching_rows", "surplus_rows", "missing_rows")
        .select(F.lit(fact).alias("relation"), "*")
        for fact in FACTS
    )


def _get_pending_rows(
    spark: SparkSession, data_dir: str, name: str, cutoff: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    run_models(warehouse, [name], loaded_before=cutoff)
    source_df = DataFolder(spark, data_dir).read(name)
    return filter_above_high_water_mark(
        source_df, warehouse.table(name), MODELS[name].cursor
    )
