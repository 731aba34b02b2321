"""Freshness checks for the source feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import seconds_between, time_literal
from spokehouse.operators.projection import union_all
from spokehouse.quality.checks import ERROR, PASS, WARN, Reader

# The ingestion-time and event-time columns used to measure each feed's freshness.
EVENT_TIME_COLUMNS = {
    "raw_rides": ("loaded_at", "started_at"),
    "raw_payments": ("loaded_at", "fecha_pago"),
}
EXPORT_TIME_COLUMNS = {
    "user_exports": ("exported_at",),
    "membership_exports": ("exported_at",),
}


def check_freshness(
    read: Reader,
    time_columns: Mapping[str, Sequence[str]],
    as_of: datetime,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Check the age of each time column's latest value. An empty or all-null column is an error."""

    def get_latest_timestamps(table: str) -> DataFrame:
        max_exprs = [
            F.max(name).cast("timestamp_ntz").alias(name)
            for name in time_columns[table]
        ]
        summary_df = read(table).agg(F.lit(table).alias("table_name"), *max_exprs)
        return summary_df.unpivot("table_name", None, "column_name", "newest")

    age = seconds_between("newest", time_literal(as_of)).cast("long")
    status = (
        F.when(F.isnull("newest") | (age > error_after.total_seconds()), ERROR)
        .when(age > warn_after.total_seconds(), WARN)
        .otherwise(PASS)
    )
    return union_all(map(get_latest_timestamps, time_columns)).withColumns(
        {"age_seconds": age, "status": status}
    )
