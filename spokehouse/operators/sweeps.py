"""Skew-resistant running aggregates and sweep-line operators over each key's events.

A window partitioned by `user_id` would sort all rides of a shared account in a single task. These
operators split the sort range into blocks, process each block independently, and shuffle only one
summary row per block to the task that combines them. `block_size` defaults to one hour and does
not affect results. Reduce it if a single key has too many events per hour.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.clock import add_interval, truncate_to_period

DEFAULT_BLOCK = timedelta(hours=1)

Aggregate = tuple[Callable[[str], Column], str]


def _preceding_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_expr: Column,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add running aggregates over each key's preceding rows. The first row of a key gets null.

    `aggregates` maps each output column to a function (`F.sum`, `F.min` or `F.max`) and its input
    column. `order_col` must be non-null, and `block_expr` must be non-decreasing in `order_col`.
    Ties are ordered arbitrarily.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    inputs = {name: F.col(source_col) for name, (_, source_col) in aggregates.items()}
    input_df = df.withColumns({"_block": block_expr, **inputs})
    # Seed each block with a row aggregating all prior blocks. Its null `order_col` sorts first.
    seed_df = (
        input_df.groupBy(*keys, "_block")
        .agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
        )
        .withColumns(aggregate_over(_preceding_rows_window(keys, "_block")))
    )
    return (
        input_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            aggregate_over(_preceding_rows_window([*keys, "_block"], order_col))
        )
        .filter(F.isnotnull(order_col))
        .drop("_block")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
    block_size: timedelta = DEFAULT_BLOCK,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing `sum_cols`.

    Intervals are first merged within their starting block, leaving them more than `max_gap` apart.
    The final pass over a key is therefore bounded by its time range rather than its row count.
    """
    aggregates = [
        F.max(end_col).alias(end_col),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]

    def merge_within(
        intervals_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        merge_cutoff = add_interval(
            F.max(end_col).over(_preceding_rows_window(partition_cols, start_col)),
            max_gap,
        )
        group_start = F.when(F.col(start_col) <= merge_cutoff, None).otherwise(
            F.col(start_col)
        )
        running_window = Window.partitionBy(*partition_cols).orderBy(start_col)
        return (
            intervals_df.withColumn("_opening", group_start)
            .withColumn("_opening", F.max("_opening").over(running_window))
            .groupBy(*partition_cols, F.col("_opening").alias(start_col))
            .agg(*aggregates)
        )

    by_start_df = (
        df.groupBy(*keys, start_col)
        .agg(*aggregates)
        .withColumn("_block", truncate_to_period(start_col, block_size))
    )
    return merge_within(merge_within(by_start_df, [*keys, "_block"]), keys)


def count_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    block_size: timedelta = DEFAULT_BLOCK,
) -> DataFrame:
    """Add `overlap_count`: the number of other overlapping half-open intervals with the same key.

    To avoid a self-join, count the intervals that start before this one ends, then subtract those
    that have ended by its start and the interval itself. Rows must be distinct, with `start_col`
    before `end_col`.
    """
    # At equal timestamps, ends sort before starts so adjacent intervals do not count as overlaps.
    endpoints_df = df.select(
        "*", F.posexplode(F.array(end_col, start_col)).alias("_opens", "_at")
    ).select(
        *df.columns,
        F.struct("_at", "_opens").alias("_edge"),
        F.col("_opens").cast("long").alias("_started"),
        (1 - F.col("_opens")).cast("long").alias("_ended"),
    )
    running_counts = {name: (F.sum, name) for name in ("_started", "_ended")}
    signed_count = F.when(F.col("_edge._opens") == 1, -F.col("_ended")).otherwise(
        F.col("_started")
    )
    return (
        aggregate_preceding_rows(
            endpoints_df,
            keys,
            "_edge",
            truncate_to_period("_edge._at", block_size),
            running_counts,
        )
        .groupBy(*df.columns)
        .agg((F.sum(signed_count) - 1).alias("overlap_count"))
    )


def aggregate_block_balances(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate balance changes (`step`) to one row per key and time block.

    Events with the same timestamp are applied together, and the running balance starts at zero in
    each block. The output has the net change (`step`), the minimum and maximum balance (`low` and
    `high`), the time the maximum was first reached (`high_at`), the time of the first event
    (`first_at`) and the totals of `sum_cols`.
    """
    totals = [F.sum(name).alias(name) for name in ("step", *sum_cols)]
    running_window = Window.partitionBy(*keys, "block").orderBy(time_col)
    balance = F.col("balance")
    is_new_max = ~(
        balance
        <= F.max(balance).over(_preceding_rows_window([*keys, "block"], time_col))
    )
    return (
        events_df.groupBy(*keys, time_col)
        .agg(*totals)
        .withColumn("block", truncate_to_period(time_col, block_size))
        .withColumn("balance", F.sum("step").over(running_window))
        .withColumn("record_at", F.when(is_new_max, F.col(time_col)))
        .groupBy(*keys, "block")
        .agg(
            *totals,
            F.min(balance).alias("low"),
            F.max(balance).alias("high"),
            F.coalesce(F.max("record_at"), F.min(time_col)).alias("high_at"),
            F.min(time_col).alias("first_at"),
        )
    )
