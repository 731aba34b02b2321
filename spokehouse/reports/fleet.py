"""Bike and dock capacity reports.

Both reports compute a running balance within time blocks, then offset each block by its opening
balance. This limits each event-level window partition to one `block` of a station or bike type.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day
from spokehouse.functions.ordering import first_row_aggs
from spokehouse.operators.sweeps import DEFAULT_BLOCK, aggregate_block_balances


def station_daily_flow(rides: DataFrame, block: timedelta = DEFAULT_BLOCK) -> DataFrame:
    """Compute departures, arrivals and the required bikes and docks per station and day."""
    events = rides.selectExpr(
        "stack(2, start_station_id, started_at, -1, 1, 0, end_station_id, ended_at, 1, 0, 1) "
        "AS (station_id, at, step, departures, arrivals)"
    ).dropna()
    station_day_window = Window.partitionBy("station_id", "flow_date").orderBy("block")
    opening_balance = F.col("opening")
    return (
        aggregate_block_balances(
            events, ["station_id"], "at", block, ["departures", "arrivals"]
        )
        .withColumn("flow_date", truncate_to_day("block"))
        .withColumn("opening", F.sum("step").over(station_day_window) - F.col("step"))
        .groupBy("station_id", "flow_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.sum("step").alias("net_flow"),
            F.greatest(-F.min(opening_balance + F.col("low")), F.lit(0)).alias(
                "bikes_needed"
            ),
            F.greatest(F.max(opening_balance + F.col("high")), F.lit(0)).alias(
                "docks_needed"
            ),
        )
    )


def peak_concurrency(rides: DataFrame, block: timedelta = DEFAULT_BLOCK) -> DataFrame:
    """Find the peak number of concurrent rides per bike type and day, and its first occurrence."""
    events = rides.filter(F.col("ended_at") > F.col("started_at")).selectExpr(
        "bike_type_id", "stack(2, started_at, 1, ended_at, -1) AS (at, step)"
    )
    window = Window.partitionBy("bike_type_id").orderBy("block")
    blocks = aggregate_block_balances(
        events, ["bike_type_id"], "at", block
    ).withColumns(
        {
            "closing": F.sum("step").over(window),
            "next_event": F.lead("first_at").over(window),
        }
    )
    closing_balance = F.col("closing")
    next_event = F.col("next_event")
    # Rides still active after a block's last event also count at each midnight until the next event.
    days = F.when(
        closing_balance > 0,
        F.sequence(truncate_to_day("block"), truncate_to_day(next_event)),
    ).otherwise(F.array())
    midnights = F.filter(
        days.cast("array<timestamp_ntz>"),
        lambda ts: (ts > F.col("block")) & (ts < next_event),
    )
    block_peak = closing_balance - F.col("step") + F.col("high")
    active_rides = F.when(F.col("peak_at") == F.col("high_at"), block_peak).otherwise(
        closing_balance
    )
    return (
        blocks.withColumn(
            "peak_at", F.explode(F.array_append(midnights, F.col("high_at")))
        )
        .withColumn("peak_rides", active_rides)
        .filter(F.col("peak_rides") > 0)
        .groupBy("bike_type_id", truncate_to_day("peak_at").alias("ride_date"))
        .agg(
            *first_row_aggs(
                [-F.col("peak_rides"), "peak_at"], ["peak_rides", "peak_at"]
            )
        )
    )
