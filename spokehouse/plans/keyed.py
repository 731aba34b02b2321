"""Upserts into keyed tables that hold the current state of every ride and payment.

Unlike the append-only fact tables, these accept late-arriving rows and corrections, and
deduplicate by key. Each precedence rule is a total order, so the result does not depend on batch
boundaries or batch order. Batches are identified by name, and merging the same batch again is a
no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.silver import PENDING, clean_payments
from spokehouse.operators.upsert import newest, upsert, first_row_aggregates
from spokehouse.sources.tables import ParquetTable


def merge_rides(
    table: ParquetTable,
    null_key_table: ParquetTable,
    raw_rides: DataFrame,
    batch_name: str,
) -> None:
    """Upsert raw rides by ride id, counting the rows received for each id in `deliveries`.

    Keeps the most recently loaded row, breaking ties by lowest price, shortest distance, then
    earliest start time. Rows with a null id are appended to `null_key_table`.
    """
    if not null_key_table.has_label(batch_name):
        null_key_table.append(raw_rides.filter(F.isnull("ride_id")), batch_name)
    changes = raw_rides.filter(F.isnotnull("ride_id")).withColumns(
        {"ride_id": F.upper("ride_id"), "deliveries": F.lit(1)}
    )
    order_by = [newest("loaded_at"), "precio_neto_usd", "distancia_km", "started_at"]
    aggregates = first_row_aggregates(order_by, raw_rides.drop("ride_id").columns)
    upsert(
        table,
        changes,
        ["ride_id"],
        {**aggregates, "deliveries": "sum(deliveries)"},
        batch_name,
    )


def merge_payments(
    table: ParquetTable, raw_payments: DataFrame, batch_name: str
) -> None:
    """Upsert the latest status for each payment id, tracking whether it was ever pending.

    Keeps the most recently loaded row, breaking ties by status in alphabetical order, latest
    date, then largest amount. Rows with a null id are dropped.
    """
    changes = (
        clean_payments(raw_payments)
        .filter(F.isnotnull("payment_id"))
        .withColumns(
            {
                "first_loaded_at": F.col("loaded_at"),
                "last_loaded_at": F.col("loaded_at"),
                "deliveries": F.lit(1),
                "was_pending": F.col("payment_status").eqNullSafe(PENDING),
            }
        )
    )
    order_by = [
        newest("last_loaded_at"),
        "payment_status",
        newest("payment_date"),
        "-amount_usd",
    ]
    aggregates = {
        **first_row_aggregates(
            order_by, ["payment_status", "payment_date", "amount_usd"]
        ),
        "first_loaded_at": "min(first_loaded_at)",
        "last_loaded_at": "max(last_loaded_at)",
        "deliveries": "sum(deliveries)",
        "was_pending": "bool_or(was_pending)",
    }
    upsert(table, changes, ["payment_id"], aggregates, batch_name)
