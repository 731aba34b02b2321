"""Exact and approximate column profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokehouse.operators.projection import union_all
from spokehouse.sources.scratch import literal_table

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports only some types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
    )


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata, unpivoted_dfs = [], []
    for relation, df in tables.items():
        values = ", ".join(f"CAST(`{name}` AS STRING)" for name in df.columns)
        exploded_df = df.selectExpr(f"posexplode(array({values})) AS (position, value)")
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"position + {len(column_metadata)} AS column_no", "value"
            )
        )
        column_metadata += [
            (index, relation, name)
            for index, name in enumerate(df.columns, len(column_metadata))
        ]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    columns_df = literal_table(
        spark, column_metadata, "column_no int, relation string, column_name string"
    )
    return columns_df.join(counts_df, "column_no", "left").drop("column_no").fillna(0)


def approximate_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row, null and approximate distinct counts and max string length per group and column.

    Each task emits one fixed-size sketch per group and column, so no row-level data is shuffled.
    """

    def build_column_stats(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (F.max(F.length(name)) if is_string else F.lit(None))
            .cast("long")
            .alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )

    profiles = F.array(
        *[build_column_stats(name) for name in df.columns if name != group_col]
    )
    return (
        df.groupBy(group_col)
        .agg(profiles.alias("profiles"))
        .select(group_col, F.inline("profiles"))
    )
