"""Streaming ingestion into the warehouse's ride tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.models.silver import stg_rides
from spokehouse.plans.layers import cluster_by_day
from spokehouse.plans.warehouse import Warehouse
from spokehouse.streaming.runner import StreamJob


def ingest_rides(raw_rides: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append all incoming rides, including late-arriving ones, to Bronze, Silver and Gold.

    Each table tracks its committed batches, so a restarted job performs only the missing appends.
    Streamed rides fall below every high-water mark, so a later scheduled run does not duplicate
    them. Tables support one writer at a time, so let the stream catch up and stop before a
    scheduled run. An externally managed Bronze layer that is read in place is not written to.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        cleaned_df = stg_rides(batch_df, warehouse.whole_units)
        bronze_tables = {} if warehouse.bronze_dir else {"raw_rides": batch_df}
        for name, df in {
            **bronze_tables,
            "stg_rides": cleaned_df,
            "fct_rides": cleaned_df,
        }.items():
            if not warehouse.table(name).has_label(f"feed-{label}"):
                warehouse.append(name, cluster_by_day(name, df), f"feed-{label}")

    return StreamJob(raw_rides, warehouse.table("fct_rides"), write_batch)
