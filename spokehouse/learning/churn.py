"""Predict which members will churn by the next account export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import add_interval, timestamp_array, time_literal
from spokehouse.learning.fitting import (
    FeatureColumns,
    fit_classifier,
    predict,
    report_classifier,
)
from spokehouse.members.exports import (
    get_account_states,
    get_export_times,
    with_next_export,
)
from spokehouse.sources.scratch import materialize

LOOKBACK_WINDOW = timedelta(days=90)

FEATURES = FeatureColumns(
    numbers=("log_recent_rides",), categories=("plan_type", "activity")
)


def add_member_features(
    members: DataFrame, rides: DataFrame, export_times: Sequence[datetime]
) -> DataFrame:
    """Add each member's ride activity features for the 90 days before each export.

    `activity` is "unknown" for exports that precede all rides, so that missing history is not
    mistaken for inactivity.
    """
    exported_at = F.col("exported_at")
    started_at = F.col("started_at")
    exports_in_window = F.filter(
        timestamp_array(export_times),
        lambda ts: (ts > started_at)
        & (ts <= add_interval(started_at, LOOKBACK_WINDOW)),
    )
    recent_ride_counts = (
        rides.withColumn("exported_at", F.explode(exports_in_window))
        .groupBy("user_id", "exported_at")
        .agg(F.count("*").alias("recent_rides"))
    )
    first_ride_at = rides.agg(F.min("started_at")).scalar()
    activity = (
        F.when(F.isnotnull("recent_rides"), "riding")
        .when(first_ride_at < exported_at, "idle")
        .otherwise("unknown")
    )
    return members.join(
        recent_ride_counts, ["user_id", "exported_at"], "left"
    ).withColumns(
        {
            "log_recent_rides": F.log1p(F.zeroifnull("recent_rides")),
            "activity": activity,
        }
    )


def train_and_score(
    user_exports: DataFrame,
    membership_exports: DataFrame,
    rides: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Score members in the second-to-last export with a model trained on earlier exports.

    The last export only supplies the holdout labels and does not affect any prediction.
    """
    export_times = get_export_times(user_exports)
    states = get_account_states(user_exports, membership_exports)
    user_window = Window.partitionBy("user_id").orderBy("exported_at")
    next_member_export = F.lead("exported_at").over(user_window)
    members = with_next_export(
        states.filter(F.isnotnull("membership_id")), export_times
    ).withColumn("churned", ~next_member_export.eqNullSafe(F.col("next_export")))
    examples = materialize(
        add_member_features(
            members.filter(F.isnotnull("next_export")), rides, export_times[:-1]
        )
    )
    held_out_at = time_literal(max(export_times[:-1], default=None))
    training = examples.filter(F.col("exported_at") < held_out_at)
    model = fit_classifier(
        training.withColumn("label", F.col("churned").cast("double")),
        FEATURES,
        output_dir,
    )
    held_out = examples.filter(F.col("exported_at") == held_out_at)
    scored = predict(model, held_out, "churn_probability").select(
        "user_id", "exported_at", "churned", "churn_probability"
    )
    report_classifier(scored, "churned", "churn_probability", output_dir)
    return scored
