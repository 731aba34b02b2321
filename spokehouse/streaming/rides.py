"""Streaming jobs for raw rides."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_hour, add_interval
from spokehouse.functions.ordering import first_row_aggs
from spokehouse.models.silver import clean_rides, stg_rides
from spokehouse.operators.joins import Lookup, join_dimensions
from spokehouse.operators.upsert import upsert
from spokehouse.quality import checks
from spokehouse.quality.suites import BRONZE_CHECKS, select
from spokehouse.sources.tables import ParquetTable
from spokehouse.streaming.runner import StreamJob, appending


def append_rides(
    raw_rides: DataFrame, table: ParquetTable, whole_units: bool = False
) -> StreamJob:
    """Clean incoming rides and append them to a Silver table, including late and duplicate rows."""
    return appending(stg_rides(raw_rides, whole_units), table)


def first_arrivals(raw_rides: DataFrame, table: ParquetTable) -> StreamJob:
    """Deduplicate rides by ID, appending only the first record delivered for each.

    Loads must arrive complete and in order. Duplicates can arrive arbitrarily late, so every ID
    stays in the state store indefinitely. Each batch looks up only its own IDs in the state store
    and never reads the table.
    """
    value_columns = ["user_id", "started_at", "loaded_at"]
    earliest_aggs = first_row_aggs(
        ["loaded_at", "started_at", "user_id"], value_columns
    )
    # In a streaming query, `current_timestamp` is the batch timestamp and is stable across replays.
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated_df = (
        clean_rides(raw_rides)
        .filter(F.isnotnull("ride_id"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("ride_id")
        .agg(*earliest_aggs, is_new.alias("is_new"))
    )
    return appending(
        deduplicated_df.filter("is_new").drop("is_new"), table, output_mode="update"
    )


def station_demand(
    raw_rides: DataFrame,
    table: ParquetTable,
    late_after: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Upsert hourly departure totals per station, including rides that arrive arbitrarily late."""
    keys = ["start_station_id", "window_start"]
    departures = raw_rides.dropna(subset=["start_station_id", "started_at"]).select(
        "start_station_id",
        truncate_to_hour("started_at").alias("window_start"),
        F.lit(1).alias("rides"),
        F.col("ride_length_mins").alias("total_minutes"),
        (F.col("loaded_at") > add_interval("started_at", late_after))
        .cast("long")
        .alias("late_rides"),
    )
    merge_exprs = {
        name: f"sum({name})" for name in ("rides", "total_minutes", "late_rides")
    }

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        upsert(table, batch_df, keys, merge_exprs, label)

    return StreamJob(departures, table, upsert_batch)


def monitor_ride_quality(
    raw_rides: DataFrame, read_table: checks.Reader, table: ParquetTable
) -> StreamJob:
    """Maintain a data quality report that validates each load of rides before a build reads it.

    Nulls, values outside the accepted set and unknown users are errors; dates missing from the
    calendar are warnings. `read_table` reloads `raw_users` and `raw_dates` for each batch.
    """
    error_columns = ["null_rows", "unlisted_rows", "unknown_user_rows"]
    count_columns = ["row_count", *error_columns, "off_calendar_rows"]
    status_expr = (
        f"CASE WHEN sum({' + '.join(error_columns)}) > 0 THEN '{checks.ERROR}' "
        f"WHEN sum(off_calendar_rows) > 0 THEN '{checks.WARN}' ELSE '{checks.PASS}' END"
    )
    merge_exprs = {
        **{name: f"sum({name})" for name in count_columns},
        "status": status_expr,
    }

    def fails_any_check(check_type: str) -> Column:
        return F.expr(
            " OR ".join(
                c.row_failure for c in select(BRONZE_CHECKS, "raw_rides", check_type)
            )
        )

    def validate_batch(batch_df: DataFrame, label: str) -> None:
        calendar = read_table("raw_dates").select(
            F.substring("fecha", 1, 10).alias("day")
        )
        rides = join_dimensions(
            batch_df.withColumn("day", F.substring("fecha_inicio", 1, 10)),
            [
                Lookup.presence(calendar, "day", "known_day"),
                Lookup.presence(read_table("raw_users"), "user_id", "known_user"),
            ],
        )
        metrics = rides.groupBy("loaded_at").agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_any_check(checks.NOT_NULL)).alias("null_rows"),
            F.count_if(fails_any_check(checks.ACCEPTED_VALUES)).alias("unlisted_rows"),
            F.count_if(F.isnotnull("user_id") & F.isnull("known_user")).alias(
                "unknown_user_rows"
            ),
            F.count_if(F.isnotnull("day") & F.isnull("known_day")).alias(
                "off_calendar_rows"
            ),
        )
        upsert(table, metrics, ["loaded_at"], merge_exprs, label)

    return StreamJob(raw_rides, table, validate_batch)
