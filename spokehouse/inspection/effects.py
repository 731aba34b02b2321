"""Profiling of cleaning rules, join fan-out and differences between tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import sql_string_literal
from spokehouse.models.silver import CLEANED_COLUMNS_BY_SOURCE
from spokehouse.operators.projection import union_all
from spokehouse.quality.checks import Reader
from spokehouse.sources.files import estimate_partition_count
from spokehouse.sources.schemas import BRONZE_SCHEMAS

# On-disk bytes per partition when comparing tables. The rows are many times larger in memory.
ROW_PARTITION_BYTES = 8 << 20


def profile_cleaning_rule(read: Reader, rule: Callable[[str], str]) -> DataFrame:
    """Profile a cleaning rule's output values for every raw column that Silver applies it to.

    `spellings` counts the distinct raw values, including null, that map to each `clean_value`.
    Raw values are not returned, so this is safe to run on card numbers.
    """
    unpivoted_dfs = []
    for table, columns in CLEANED_COLUMNS_BY_SOURCE.items():
        structs = [
            f"({sql_string_literal(name)}, CAST({name} AS STRING), CAST({rule(name)} AS STRING))"
            for name in BRONZE_SCHEMAS[table].names
            if rule(name) in columns.values()
        ]
        if structs:
            unpivot_expr = f"inline(array({', '.join(structs)})) AS (column_name, raw, clean_value)"
            unpivoted_dfs.append(
                read(table).selectExpr(
                    f"{sql_string_literal(table)} AS table_name", unpivot_expr
                )
            )
    group_keys = ["table_name", "column_name", "clean_value"]
    return (
        union_all(unpivoted_dfs)
        .groupBy(*group_keys, "raw")
        .count()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("spellings"), F.sum("count").alias("row_count"))
    )


def profile_join_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the `left` rows an inner join on `key` would drop, keep or duplicate, without joining.

    Returns one row per number of `matches`, with its input and output row counts.
    """
    combined = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    is_match = ~F.col("is_left") & F.isnotnull(key)
    return (
        combined.groupBy(key)
        .agg(F.count_if("is_left").alias("rows"), F.count_if(is_match).alias("matches"))
        .filter(F.col("rows") > 0)
        .groupBy("matches")
        .agg(F.sum("rows").alias("input_rows"))
        .withColumn("output_rows", F.col("matches") * F.col("input_rows"))
    )


def compare_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compare two tables as multisets.

    Returns one row with the counts `in_both`, `only_first` and `only_second`.
    """
    combined = first.withColumn("_first", F.lit(True)).unionByName(
        second.withColumn("_first", F.lit(False))
    )
    # Duplicate rows are rare, so partial aggregation before the shuffle would only waste memory.
    shuffle_partitions = int(
        first.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        estimate_partition_count(first, ROW_PARTITION_BYTES), shuffle_partitions
    )
    combined = combined.repartition(num_partitions, *first.columns)
    counts = combined.groupBy(*first.columns).agg(
        F.count_if("_first").alias("_left"),
        F.count_if(~F.col("_first")).alias("_right"),
    )
    matched_count = F.least("_left", "_right")
    metrics = {
        "in_both": matched_count,
        "only_first": F.col("_left") - matched_count,
        "only_second": F.col("_right") - matched_count,
    }
    return counts.agg(
        *[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    )
