"""Audit jobs that run directly against a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.audits import loading, money, records
from spokehouse.models.registry import DataFolder
from spokehouse.plans.replays import DEFAULT_CUTOFFS


def lost_rides_audit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """List the Bronze rides that incremental runs at the cutoffs silently skip, and why."""
    return loading.find_unloaded_rides(DataFolder(spark, data_dir).rides(), cutoffs)


def lost_payments_audit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """List the Bronze payments that incremental runs at the cutoffs never load, and why."""
    data = DataFolder(spark, data_dir)
    return loading.find_unloaded_payments(data.payments(), data.rides(), cutoffs)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag and out-of-order arrivals for Bronze rides and payments."""
    data = DataFolder(spark, data_dir)
    return loading.delivery_lag(
        {
            "rides": (data.rides(), "started_at"),
            "payments": (data.payments(), "payment_date"),
        }
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rides with missing, multiple or incorrect charges, and orphaned payments."""
    data = DataFolder(spark, data_dir)
    return money.reconcile_payments(data.rides(), data.payments())


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose prices are inconsistent with the bike's tariff or their discounts."""
    data = DataFolder(spark, data_dir)
    return money.find_fare_discrepancies(data.read("raw_rides"), data.read("raw_bikes"))


def whole_unit_rounding_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how much the `whole_units` option would distort monthly payment totals."""
    data = DataFolder(spark, data_dir)
    return money.compute_rounding_gap(data.payments(), data.read("raw_rides"))


def ride_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consistency violations in precomputed ride attributes, per load month."""
    return records.check_ride_consistency(DataFolder(spark, data_dir).read("raw_rides"))


def membership_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between accounts and memberships in both directions."""
    data = DataFolder(spark, data_dir)
    return records.find_membership_mismatches(
        data.read("stg_users"), data.read("stg_memberships")
    )


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rides on the same account, a sign of account sharing or dock faults."""
    return records.overlapping_rides(DataFolder(spark, data_dir).rides())


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dates missing from the date dimension, with their ride counts and fare totals."""
    data = DataFolder(spark, data_dir)
    return records.calendar_gaps(data.rides(), data.read("dim_date"))
