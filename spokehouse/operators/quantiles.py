"""Exact quantiles from a histogram.

Spark's exact `percentile` buffers a group's values in one task's memory. For integer minutes or
days, pre-aggregating counts by value leaves a few hundred rows per group regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.sweeps import aggregate_preceding_rows


def with_cumulative_weights(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative and total weights for `percentile` and `median`, ignoring null values."""
    window = Window.partitionBy(*keys)
    weight_sum = F.sum(F.when(F.isnotnull(value_col), F.col(weight_col)))
    return histogram_df.withColumns(
        {
            "_through": weight_sum.over(window.orderBy(value_col)),
            "_total": weight_sum.over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches `percent`% of the group total."""
    return F.min(
        F.when(F.col("_through") * 100 >= F.col("_total") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.min(
        F.when(F.col("_through") * 2 > F.col("_total"), F.col(value_col))
    )
    return (percentile(value_col, 50).cast("double") + upper_median) / 2


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], tiles: int
) -> DataFrame:
    """Add a quantile score from 1 to `tiles` for each non-null integer measure.

    A row that exceeds k of the n rows scores 1 + floor(tiles * k / n), so ties get the same score.
    Computing each score's lower bound avoids ranking all rows in a single task.
    `df` is scanned several times.
    """
    values = {name: measure.cast("long") for name, measure in measures.items()}
    histogram_df = (
        df.withColumns(values)
        .unpivot([], list(values), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked_df = aggregate_preceding_rows(
        histogram_df,
        ["measure"],
        "value",
        F.shiftright("value", 12),
        {"below": (F.sum, "count")},
    )
    thresholds = (
        ranked_df.groupBy(
            "measure", F.expr(f"below * {tiles} DIV {df.count() or 1} + 1 AS score")
        )
        .agg(F.min("value").alias("value"))
        .dropna()
        .collect()
    )
    scores = dict.fromkeys(values, F.lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = F.when(values[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns({name: score.cast("long") for name, score in scores.items()})
