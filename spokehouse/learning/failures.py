"""Predict which payment attempts are likely to fail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.ordering import min_aggs
from spokehouse.learning.fitting import (
    FeatureColumns,
    fit_classifier,
    predict,
    report_classifier,
)
from spokehouse.models.silver import COMPLETED, FAILED
from spokehouse.operators.joins import join_dimension
from spokehouse.sources.scratch import materialize

FEATURES = FeatureColumns(
    numbers=("log_amount",), categories=("payment_method", "card_type", "member_type")
)


def add_attempt_features(
    attempts: DataFrame, rides: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the feature columns to each attempt, tolerating missing or duplicate rides and users.

    Other attempts for the same ride are not used, since a retry would leak the label.
    """
    fares = rides.groupBy("ride_id").agg(*min_aggs("user_id", "net_price_usd"))
    payers = users.groupBy("user_id").agg(*min_aggs("card_type", "member_type"))
    with_fare = materialize(join_dimension(attempts, fares, "ride_id"))
    amount = F.greatest(F.coalesce("amount_usd", "net_price_usd"), F.lit(0))
    return join_dimension(with_fare, payers, "user_id").withColumn(
        "log_amount", F.log1p(amount)
    )


def train_and_score(
    attempts: DataFrame,
    rides: DataFrame,
    users: DataFrame,
    held_out_from: date,
    output_dir: str,
) -> DataFrame:
    """Train on completed and failed attempts before `held_out_from` and score the later ones."""
    status = F.col("payment_status")
    finalized = attempts.filter(
        status.isin(COMPLETED, FAILED) & F.isnotnull("payment_date")
    )
    outcomes = finalized.withColumn("failed", status == FAILED).drop(
        "payment_status", "loaded_at"
    )
    examples = add_attempt_features(outcomes, rides, users)
    is_held_out = F.col("payment_date") >= held_out_from
    training = examples.filter(~is_held_out).withColumn(
        "label", F.col("failed").cast("double")
    )
    model = fit_classifier(training, FEATURES, output_dir)
    scored = materialize(
        predict(model, examples.filter(is_held_out), "failure_probability").select(
            "payment_id", "ride_id", "payment_date", "failed", "failure_probability"
        )
    )
    report_classifier(scored, "failed", "failure_probability", output_dir)
    return scored
