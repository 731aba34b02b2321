"""Prepare the payments fact table for the revenue reports.

The reports accept either the stored `fct_payments` or a pre-aggregated version, in which the
`payments` column counts the fact rows in each group and the prices are already summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.silver import COMPLETED


def aggregate_billed_payments(
    attempts_df: DataFrame,
    rides_df: DataFrame,
    by: Sequence[str],
    amounts: Sequence[str],
    status: str | None = COMPLETED,
) -> DataFrame:
    """Aggregate payments by ride id and `by` without building the row-level fact table.

    The fact table is a many-to-many join of payments and rides on `ride_id`. Here each side is
    pre-aggregated and the totals are multiplied, so a skewed key causes no join fan-out. `by` may name
    columns from either side, `amounts` are ride columns, and `status=None` keeps all payments.
    """
    if status:
        attempts_df = attempts_df.filter(F.col("payment_status") == status)
    attempt_counts_df = attempts_df.groupBy(
        "ride_id", *[c for c in by if c in attempts_df.columns]
    ).agg(F.count("*").alias("attempts"))
    ride_totals_df = rides_df.groupBy(
        "ride_id", *[c for c in by if c not in attempts_df.columns]
    ).agg(
        F.count("*").alias("payments"), *[F.sum(name).alias(name) for name in amounts]
    )
    return attempt_counts_df.join(ride_totals_df, "ride_id").select(
        "ride_id",
        *by,
        F.lit(status).cast("string").alias("payment_status"),
        *[
            (F.col(name) * F.col("attempts")).alias(name)
            for name in ("payments", *amounts)
        ],
    )


def completed(payments_df: DataFrame) -> DataFrame:
    """Filter fact or aggregated rows to completed payments, adding the `payments` count if absent."""
    if "payments" not in payments_df.columns:
        payments_df = payments_df.withColumn("payments", F.lit(1))
    return payments_df.filter(F.col("payment_status") == COMPLETED)
