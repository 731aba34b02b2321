"""Audits for rows skipped by watermark-based incremental loads, and for feed delivery lag.

The loads do not need to be executed. A run always loads the latest row it sees, so the watermark
before any run is the maximum cursor value among the rows eligible in earlier runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day, truncate_to_hour, time_literal
from spokehouse.operators import quantiles
from spokehouse.operators.incremental import HighWaterMark
from spokehouse.operators.joins import flag_matches, join_dimension
from spokehouse.operators.projection import union_all
from spokehouse.operators.sweeps import aggregate_preceding_rows
from spokehouse.sources.scratch import materialize


def find_unloaded_rides(rides: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return rides that are never loaded, given one run per cutoff and a final run with no cutoff.

    `id_in_fact` distinguishes a skipped duplicate or correction from an entirely missing ride.
    """
    ride_arrivals = rides.select(
        "ride_id",
        "started_at",
        "loaded_at",
        _first_eligible_run(cutoffs).alias("run_no"),
    )
    watermarks = _get_watermarks_before_runs(
        ride_arrivals, "run_no", "started_at", len(cutoffs) + 1
    )
    is_loaded = _value_for_run(
        "run_no", [watermark.admits("started_at") for watermark in watermarks]
    )
    skipped = ride_arrivals.filter(~is_loaded).withColumn(
        "mark", _watermark_for_run("run_no", watermarks, "timestamp_ntz")
    )
    skipped_with_reason = skipped.withColumn(
        "reason", _classify_skip_reason("started_at", if_null="no_time")
    )
    return flag_matches(
        skipped_with_reason, ride_arrivals.filter(is_loaded), "ride_id", "id_in_fact"
    )


def find_unloaded_payments(
    attempts: DataFrame, rides: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return payments that are never loaded. A payment is eligible only once its ride arrives."""
    ride_arrivals = rides.groupBy("ride_id").agg(
        F.min(_first_eligible_run(cutoffs)).alias("ride_run")
    )
    columns = ["payment_id", "ride_id", "payment_date", "amount_usd", "run_no"]
    payment_arrivals = attempts.withColumn(
        "run_no", _first_eligible_run(cutoffs)
    ).select(*columns)
    joined = materialize(
        join_dimension(payment_arrivals, ride_arrivals, "ride_id")
    ).withColumn(
        "offer_run", F.when(F.isnotnull("ride_run"), F.greatest("run_no", "ride_run"))
    )
    watermarks = _get_watermarks_before_runs(
        joined, "offer_run", "payment_date", len(cutoffs) + 1
    )
    is_loaded = _value_for_run(
        "offer_run", [watermark.admits("payment_date") for watermark in watermarks]
    )
    reason = (
        F.when(F.isnull("ride_run"), "no_ride")
        .when(F.col("ride_run") > F.col("run_no"), "ride_late")
        .otherwise(_classify_skip_reason("payment_date", if_null="no_date"))
    )
    return (
        joined.filter(F.isnull("offer_run") | ~is_loaded)
        .withColumn("mark", _watermark_for_run("run_no", watermarks, "date"))
        .select(*columns, "mark", reason.alias("reason"))
    )


def delivery_lag(feeds: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Compute lag and count rows at or below the prior watermark, per feed and load date.

    `feeds` maps each feed name to its DataFrame and cursor column.
    """
    events = union_all(
        df.select(
            F.lit(name).alias("feed"),
            "loaded_at",
            F.col(cursor_col).cast("timestamp_ntz").alias("cursor"),
        )
        for name, (df, cursor_col) in feeds.items()
    ).filter(F.isnotnull("cursor"))
    loads = events.groupBy("feed", "loaded_at").agg(F.max("cursor").alias("latest"))
    watermarks = aggregate_preceding_rows(
        loads,
        ["feed"],
        "loaded_at",
        truncate_to_hour("loaded_at"),
        {"mark": (F.max, "latest")},
    )
    is_late_or_tied = F.col("cursor") <= F.col("mark")
    histogram = (
        join_dimension(events, materialize(watermarks), ["feed", "loaded_at"])
        .groupBy(
            "feed",
            truncate_to_day("loaded_at").alias("load_date"),
            F.datediff(truncate_to_day("loaded_at"), truncate_to_day("cursor"))
            .cast("long")
            .alias("lag"),
        )
        .agg(F.count("*").alias("rows"), F.count_if(is_late_or_tied).alias("behind"))
    )
    return (
        quantiles.with_cumulative_weights(
            histogram, ["feed", "load_date"], "lag", "rows"
        )
        .groupBy("feed", "load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("behind").alias("behind_rows"),
            F.max("lag").alias("max_lag_days"),
            quantiles.percentile("lag", 99).alias("p99_lag_days"),
        )
    )


def _first_eligible_run(cutoffs: Sequence[datetime]) -> Column:
    missed_run_flags = [
        (F.col("loaded_at") >= time_literal(cutoff)).cast("long") for cutoff in cutoffs
    ]
    return sum(missed_run_flags, F.lit(1).cast("long"))


def _get_watermarks_before_runs(
    events: DataFrame, run_col: str, cursor_col: str, num_runs: int
) -> list[HighWaterMark]:
    max_by_run = dict(
        events.filter(F.col(run_col) < num_runs)
        .groupBy(run_col)
        .agg(F.max(cursor_col))
        .collect()
    )
    prior_maxima = (
        [max_by_run[run] for run in max_by_run if run < current_run]
        for current_run in range(1, num_runs + 1)
    )
    return [
        HighWaterMark(not maxima, max(filter(None, maxima), default=None))
        for maxima in prior_maxima
    ]


def _value_for_run(run_col: str, values: Sequence[Column]) -> Column:
    return F.element_at(F.array(*values), F.col(run_col).cast("int"))


def _watermark_for_run(
    run_col: str, watermarks: Sequence[HighWaterMark], data_type: str
) -> Column:
    return _value_for_run(
        run_col,
        [time_literal(watermark.latest).cast(data_type) for watermark in watermarks],
    )


def _classify_skip_reason(cursor_col: str, if_null: str) -> Column:
    is_tied = F.col(cursor_col) == F.col("mark")
    return F.when(F.isnull(cursor_col), if_null).when(is_tied, "tied").otherwise("late")
