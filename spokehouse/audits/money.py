"""Audits for fare calculation and payment reconciliation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import round_decimal
from spokehouse.functions.clock import truncate_to_month
from spokehouse.functions.measures import TOTAL_TYPE, sum_or_zero
from spokehouse.functions.ordering import first_row_aggs, descending_time_key, min_aggs
from spokehouse.models.silver import COMPLETED, PRICE_SOURCE_COLUMNS
from spokehouse.operators.joins import join_dimension
from spokehouse.operators.projection import project_rename
from spokehouse.reports.billing import aggregate_billed_payments

# Rule name -> (raw price column, SQL expression for its expected value).
FARE_RULES = {
    "gross": (
        "precio_bruto_usd",
        "precio_desbloqueo_usd + precio_por_minuto_usd * ride_length_mins",
    ),
    "promo": ("descuento_promo_usd", "precio_bruto_usd * descuento_promo_pct * 0.01"),
    "total": ("descuento_total_usd", "descuento_promo_usd + descuento_plan_usd"),
    "net": ("precio_neto_usd", "precio_bruto_usd - descuento_total_usd"),
}


def reconcile_payments(rides: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return ride ids whose completed payments are not a single charge equal to the fare.

    The fare comes from the ride's most recently loaded record, and charges are deduplicated.
    """
    billed = (
        rides.filter(F.isnotnull("ride_id"))
        .withColumnRenamed("net_price_usd", "billed_usd")
        .groupBy("ride_id")
        .agg(
            *first_row_aggs(
                [descending_time_key("loaded_at"), "billed_usd"],
                ["billed_usd", "loaded_at"],
            )
        )
    )
    collected = (
        attempts.filter(F.isnotnull("ride_id"))
        .select(
            "ride_id",
            "payment_id",
            F.expr(round_decimal("amount_usd")).alias("amount"),
            F.col("payment_status").eqNullSafe(COMPLETED).alias("is_charge"),
        )
        .distinct()
        .groupBy("ride_id")
        .agg(
            F.sum(F.when(F.col("is_charge"), F.col("amount"))).alias("amount"),
            F.count_if("is_charge").alias("charges"),
        )
    )
    amount = F.zeroifnull("amount").cast(TOTAL_TYPE)
    issue = (
        F.when(F.isnull("loaded_at"), "no_ride")
        .when(F.isnull("charges"), "no_payment")
        .when(F.col("charges") == 0, "unpaid")
        .when(F.col("charges") > 1, "multiple_charges")
        .when(~amount.eqNullSafe(F.col("billed_usd")), "amount_differs")
    )
    return (
        billed.join(collected, "ride_id", "full")
        .select(
            "ride_id",
            issue.alias("issue"),
            "billed_usd",
            amount.alias("collected_usd"),
            F.zeroifnull("charges").alias("charges"),
        )
        .filter(F.isnotnull("issue"))
    )


def find_fare_discrepancies(
    raw_rides: DataFrame, raw_bikes: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return one row per ride and fare rule where the price is off by more than `tolerance`.

    Reads the raw tables because tariffs have sub-cent precision that is lost in Silver.
    """
    bike_type = F.upper("rideable_type").alias("bike_type_id")
    tariffs = raw_bikes.groupBy(bike_type).agg(
        *min_aggs("precio_desbloqueo_usd", "precio_por_minuto_usd")
    )
    comparisons = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(price_col).alias("stated_usd"),
            F.expr(expected_expr).cast("decimal(38,4)").alias("expected_usd"),
        )
        for rule, (price_col, expected_expr) in FARE_RULES.items()
    ]
    return (
        join_dimension(raw_rides.select("*", bike_type), tariffs, "bike_type_id")
        .select(F.upper("ride_id").alias("ride_id"), F.inline(F.array(*comparisons)))
        .filter(F.abs(F.col("stated_usd") - F.col("expected_usd")) > tolerance)
    )


def compute_rounding_gap(attempts: DataFrame, raw_rides: DataFrame) -> DataFrame:
    """Compare payment totals under cent and whole-dollar rounding, per month and price measure."""
    measures = {
        name.partition("_")[0]: raw_col
        for name, raw_col in PRICE_SOURCE_COLUMNS.items()
    }
    metric_exprs = {}
    for measure, raw_col in measures.items():
        cents_expr = round_decimal(raw_col)
        dollars_expr = round_decimal(raw_col, whole_units=True)
        metric_exprs[f"{measure}_cents"] = cents_expr
        metric_exprs[f"{measure}_whole"] = dollars_expr
        metric_exprs[f"{measure}_zeroed"] = (
            f"IF({dollars_expr} = 0 AND {cents_expr} <> 0, 1, 0)"
        )
    payments = aggregate_billed_payments(
        attempts.withColumn("month", truncate_to_month("payment_date")),
        project_rename(raw_rides, {"ride_id": "upper(ride_id)", **metric_exprs}),
        by=["month"],
        amounts=list(metric_exprs),
        status=None,
    )
    totals = [
        F.struct(
            F.lit(measure).alias("measure"),
            sum_or_zero(f"{measure}_cents").alias("cents_usd"),
            sum_or_zero(f"{measure}_whole").alias("whole_usd"),
            F.sum(f"{measure}_zeroed").alias("zeroed"),
        )
        for measure in measures
    ]
    gap = (F.col("whole_usd") - F.col("cents_usd")).cast(TOTAL_TYPE)
    return (
        payments.groupBy("month")
        .agg(F.array(*totals).alias("totals"))
        .select("month", F.inline("totals"))
        .select(
            "month", "measure", "cents_usd", "whole_usd", gap.alias("gap_usd"), "zeroed"
        )
    )
