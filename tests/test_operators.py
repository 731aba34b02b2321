"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import quantiles
from spokehouse.operators.joins import Lookup, join_dimension, join_dimensions
from spokehouse.operators.sweeps import (
    aggregate_preceding_rows,
    count_overlaps,
    merge_intervals,
)
from spokehouse.sources.scratch import literal_table
from tests.support import get_physical_plan, setting, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def intervals():
    rng = random.Random(0)
    base_time = datetime(2022, 3, 12, 22)
    start_times = [
        base_time + timedelta(minutes=5 * rng.randrange(600)) for _ in range(300)
    ]
    return [
        (
            rng.choice("aab"),
            index,
            start,
            start + timedelta(minutes=rng.choice([5] * 20 + [200])),
        )
        for index, start in enumerate(start_times)
    ]


INTERVAL = "key string, n long, start timestamp_ntz, end timestamp_ntz"
BLOCK_DURATIONS = [timedelta(hours=1), timedelta(minutes=7)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcast, how):
    rows = [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    dim_df = literal_table(spark, rows, "key long, v string")
    joined_df = join_dimension(skewed, dim_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df) == values(
        skewed.join(dim_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("joins", [1, 5])
def test_hot_keys_stay_distributed_across_partitions(
    spark, skewed, without_broadcast, joins
):
    flag_columns = [f"found_{i}" for i in range(joins)]
    lookups = [
        Lookup.presence(spark.range(3000).toDF("key"), "key", name)
        for name in flag_columns
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = (
            join_dimensions(skewed, lookups)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert list(rows[0].asDict()) == ["id", "key", *flag_columns, "task"]
    assert max(Counter(row.task for row in rows).values()) < 0.3 * 3000


def test_only_small_dimensions_are_broadcast(spark, skewed):
    small_df, large_df = (spark.range(num_rows).toDF("key") for num_rows in (10, 10**9))
    assert "BuildRight" in get_physical_plan(join_dimension(skewed, small_df, "key"))
    assert "Broadcast" not in get_physical_plan(join_dimension(skewed, large_df, "key"))


def test_uniform_keys_are_not_salted(spark, without_broadcast):
    uniform_df = spark.range(5000).toDF("key")
    assert "_salt" not in get_physical_plan(
        join_dimension(uniform_df, uniform_df, "key")
    )


def test_hot_key_threshold_scales_with_partition_size(spark, without_broadcast):
    fact_df = spark.range(100_000).selectExpr("IF(id % 250 = 0, 0, id) AS key")
    assert "_salt" not in get_physical_plan(join_dimension(fact_df, fact_df, "key"))
    with setting(spark, "spark.sql.shuffle.partitions", "1000"):
        assert "_salt" in get_physical_plan(join_dimension(fact_df, fact_df, "key"))


def test_aggregate_preceding_rows_accumulates_across_blocks(spark):
    rows = [
        (key, position, position * 7 % 11)
        for key in ("a", None)
        for position in range(-20, 40, 3)
    ]
    df = literal_table(spark, rows, "key string, at long, x long")
    aggregates = {"total": (F.sum, "x"), "peak": (F.max, "x")}
    result = aggregate_preceding_rows(
        df, ["key"], "at", F.floor(F.col("at") / 10), aggregates
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        preceding = [
            x for key, position, x in rows if key == row.key and position < row.at
        ]
        assert (row.total, row.peak) == (
            (sum(preceding), max(preceding)) if preceding else (None, None)
        )


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_count_overlaps_matches_pairwise_comparison(spark, intervals, block):
    df = literal_table(spark, intervals, INTERVAL)
    overlaps_df = count_overlaps(df, ["key"], "start", "end", block)
    assert values(overlaps_df, "n", "overlap_count") == [
        (n, sum(k == key and s < end and start < e for k, _, s, e in intervals) - 1)
        for key, n, start, end in intervals
    ]


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_merge_intervals_matches_sequential_merge(spark, intervals, block):
    gap, expected = timedelta(minutes=15), []
    for key, n, start, end in sorted(intervals, key=lambda row: (row[0], row[2])):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, previous_end, running_total = expected.pop()
            end, n = max(end, previous_end), n + running_total
        expected.append((key, start, end, n))
    df = literal_table(spark, intervals, INTERVAL)
    assert (
        values(merge_intervals(df, ["key"], "start", "end", gap, ["n"], block))
        == expected
    )


def test_histogram_quantiles_are_exact(spark):
    groups = {"even": [1, 1, 4, 9, None], "odd": [3, 3, 8], "one": [5], "none": [None]}
    df = literal_table(
        spark, [(g, x) for g, xs in groups.items() for x in xs], "g string, x long"
    )
    histogram_df = quantiles.with_cumulative_weights(
        df.groupBy("g", "x").count(), ["g"], "x", "count"
    )
    for group, median, median_low in values(
        histogram_df.groupBy("g").agg(
            quantiles.median("x"), quantiles.percentile("x", 50)
        )
    ):
        xs = [x for x in groups[group] if x is not None]
        assert median == (statistics.median(xs) if xs else None)
        assert median_low == (statistics.median_low(xs) if xs else None)


def test_quantile_scores_count_strictly_smaller_values(spark):
    numbers = [-9000, 0, 0, 0, 0, 0, 0, 1, 4095, 4096, 10**12]
    df = literal_table(spark, [(n,) for n in numbers], "x long")
    assert values(quantiles.with_quantile_scores(df, {"score": F.col("x")}, 5)) == [
        (n, 1 + 5 * sum(other < n for other in numbers) // len(numbers))
        for n in numbers
    ]
