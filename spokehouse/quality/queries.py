"""Data quality jobs that run directly on a directory of raw tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.models.registry import CURSOR_COLUMNS, DataFolder
from spokehouse.quality import checks, freshness
from spokehouse.quality.quarantine import quarantine
from spokehouse.quality.recent import filter_loaded_since, recent_quality_report
from spokehouse.quality.suites import BRONZE_CHECKS, SILVER_CHECKS, SUITES, select
from spokehouse.sources.scratch import materialize, scratch_dir
from spokehouse.sources.tables import overwrite_table

DEFAULT_AS_OF = datetime(2023, 2, 5)


def _initial_load_reader(spark: SparkSession, data_dir: str) -> checks.Reader:
    """Return a reader for `data_dir` that materializes the payments-to-rides join once for reuse."""
    folder = DataFolder(spark, data_dir)
    read_payments = cache(lambda: materialize(folder.read("stg_payments")))
    return lambda name: (
        read_payments()
        if name in ("stg_payments", "fct_payments")
        else folder.read(name)
    )


def _publish_quality_report(
    spark: SparkSession, data_dir: str, layer: str
) -> DataFrame:
    report_df = checks.quality_report(
        _initial_load_reader(spark, data_dir), SUITES[layer]
    )
    return overwrite_table(report_df, scratch_dir(spark, f"quality-{layer}"))


def _find_failing_raw_values(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    read = DataFolder(spark, data_dir).read
    violations_df = checks.find_failing_values(read, select(BRONZE_CHECKS, kind=kind))
    return violations_df.select("table_name", "column_name", "value", "occurrences")


def quality_report_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 96 checks on the raw tables and report their status."""
    return _publish_quality_report(spark, data_dir, "bronze")


def quality_report_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 107 checks on the Silver layer that an initial load would produce."""
    return _publish_quality_report(spark, data_dir, "silver")


def quality_report_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 81 checks on the Gold layer that an initial load would produce."""
    return _publish_quality_report(spark, data_dir, "gold")


def quality_report_recent(
    spark: SparkSession, data_dir: str, since: date = date(2023, 1, 1)
) -> DataFrame:
    """Check raw rides and payments loaded on or after `since`, validating keys against all history."""
    read = DataFolder(spark, data_dir).read
    event_checks = [check for check in BRONZE_CHECKS if check.table in CURSOR_COLUMNS]
    return recent_quality_report(
        read, lambda name: filter_loaded_since(read(name), since), event_checks
    )


def quality_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 284 checks in one pass and return each table's status counts and gate outcome."""
    all_checks = [check for suite in SUITES.values() for check in suite]
    report_df = checks.quality_report(_initial_load_reader(spark, data_dir), all_checks)
    status_by_column = {
        "passed": checks.PASS,
        "warned": checks.WARN,
        "errored": checks.ERROR,
    }
    return (
        report_df.groupBy("table_name")
        .agg(
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_column.items()
            ]
        )
        .withColumn("outcome", checks.outcome(F.col("errored"), F.col("warned")))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rides and payments that lack a required value, once per null column."""

    def find_null_records(table: str, id_column: str) -> DataFrame:
        required = [
            check.column for check in select(BRONZE_CHECKS, table, checks.NOT_NULL)
        ]
        return checks.null_rows(
            DataFolder(spark, data_dir).read(table), required
        ).select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col(id_column).alias("record_id"),
            "loaded_at",
        )

    return find_null_records("raw_rides", "ride_id").union(
        find_null_records("raw_payments", "payment_id")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys and emails in the raw tables."""
    return _find_failing_raw_values(spark, data_dir, checks.UNIQUE)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that are not among their column's accepted values, with row counts."""
    return _find_failing_raw_values(spark, data_dir, checks.ACCEPTED_VALUES)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign keys in Silver rides, with their ride counts."""
    relationship_checks = select(SILVER_CHECKS, "stg_rides", checks.RELATIONSHIPS)
    return checks.find_failing_values(
        DataFolder(spark, data_dir).read, relationship_checks
    ).select(
        "column_name", "value", F.col("occurrences").alias("child_rows"), "severity"
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each feed's freshness: a warning after one day, an error after one week."""
    time_columns = {**freshness.EVENT_TIME_COLUMNS, **freshness.EXPORT_TIME_COLUMNS}
    return freshness.check_freshness(
        DataFolder(spark, data_dir).read, time_columns, as_of
    )


def rides_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Split raw rides into clean and quarantine tables, and list each quarantined row's failures."""
    _, quarantined_df = quarantine(
        DataFolder(spark, data_dir).read,
        "raw_rides",
        select(BRONZE_CHECKS, "raw_rides"),
        output_dir or scratch_dir(spark, "rides-quarantine"),
    )
    return quarantined_df.select(
        "ride_id", "loaded_at", "failed_checks", "failure_count"
    )
