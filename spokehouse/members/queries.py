"""Member jobs that run directly on a directory of raw tables and archived exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.members import attribution, exports
from spokehouse.models.gold import USER_SCD2
from spokehouse.models.registry import DataFolder
from spokehouse.reports.billing import aggregate_billed_payments
from spokehouse.sources.scratch import materialize, scratch_dir
from spokehouse.sources.tables import overwrite_table


def _read_exports(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.read("user_exports"), data.read("membership_exports")


def _history(data: DataFolder) -> DataFrame:
    return exports.build_user_history(*_read_exports(data))


def _materialize_history(data: DataFolder, *attributes: str) -> DataFrame:
    """Materialize the history for jobs that read it twice or need its size to plan a join."""
    return materialize(
        _history(data).select("user_id", "valid_from", "valid_to", *attributes)
    )


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which users were inserted, changed, ignored, absent or rejected in each snapshot."""
    return exports.build_change_set(*_read_exports(DataFolder(spark, data_dir)))


def dim_user_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a tracked user attribute with its timestamp, old value and new value."""
    return USER_SCD2.column_changes(_history(DataFolder(spark, data_dir)))


def user_full_history(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Backfill and write the plan history of all accounts, including casual and closed ones."""
    history = exports.build_account_history(*_read_exports(DataFolder(spark, data_dir)))
    return overwrite_table(
        history, output_dir or scratch_dir(spark, "user-full-history")
    )


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version every membership by owner, plan and price, even if no account references it."""
    return exports.build_membership_history(
        DataFolder(spark, data_dir).read("membership_exports")
    )


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups, plan changes and churn between exports, with their recurring revenue."""
    return exports.plan_transitions(
        DataFolder(spark, data_dir).read("membership_exports")
    )


def star_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the user version that was valid when it started."""
    data = DataFolder(spark, data_dir)
    history = _materialize_history(data, *attribution.VERSION_ATTRIBUTES)
    return attribution.rides_with_user_version(data.rides(), history)


def revenue_by_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by plan as of the payment date and by current plan."""
    data = DataFolder(spark, data_dir)
    payments = aggregate_billed_payments(
        data.payments(),
        data.rides(),
        by=["payment_date", "user_id"],
        amounts=["plan_discount_usd", "net_price_usd"],
    )
    return attribution.revenue_by_plan(
        payments, _materialize_history(data, "plan_type")
    )


def membership_break_even(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Compare each plan's monthly fees with the ride discounts its members received."""
    data = DataFolder(spark, data_dir)
    return attribution.compute_break_even(data.rides(), _history(data), year)


def dim_user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find riders missing from the user history and former members it still shows as current."""
    data = DataFolder(spark, data_dir)
    history = _materialize_history(data, "membership_id")
    return attribution.check_history_coverage(
        data.rides(), data.read("stg_users"), history
    )
