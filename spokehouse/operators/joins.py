"""Fact-to-dimension joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that join,
which is not the case when the dimension was just aggregated by the join key. Handle skew here:

1. Broadcast the dimension if it is within the session's broadcast threshold.
2. Otherwise, scan the fact's key columns once for hot keys: those that alone would fill more
   than a quarter of an average shuffle partition.
3. Salt each hot key's fact rows according to its size, and replicate only that key's dimension
   rows across the salts. If there are no hot keys, use a regular join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.files import estimate_size_bytes

# Salted keys are hash-partitioned, so an even load requires several salts per partition.
SALTS_PER_PARTITION = 4

# Maximum number of keys that Spark's frequent-items sketch can track.
SKETCH_LIMIT = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """An equi-join on the shared key columns `on`, with an optional extra `condition`.

    `how` is inner, left, left_semi or left_anti.
    """

    dimension: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    condition: Column | None = None

    @classmethod
    def presence(cls, lookup_df: DataFrame, key: str, flag_col: str) -> Lookup:
        """Build a lookup adding `flag_col`: true if the fact's key is in `lookup_df`, else null."""
        return cls(
            lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True)), key
        )


def join_dimensions(fact_df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Apply `lookups` in order. All join keys must be columns of `fact_df`."""
    joined_df = fact_df
    for lookup in lookups:
        dim_df, keys = lookup.dimension, (
            [lookup.on] if isinstance(lookup.on, str) else lookup.on
        )
        if fits_broadcast(dim_df):
            dim_df = F.broadcast(dim_df)
        elif (salt_count := _estimate_salt_counts(fact_df, keys)) is not None:
            joined_df, dim_df = _add_salt(joined_df, dim_df, salt_count)
            keys = [*keys, "_salt"]
        key_aliases = {key: f"_dimension_{key}" for key in keys}
        conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
        if lookup.condition is not None:
            conditions.append(lookup.condition)
        joined_df = joined_df.join(
            dim_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), lookup.how
        )
        joined_df = joined_df.drop("_salt", *key_aliases.values())
    return joined_df.drop("_origin")


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a single dimension using `join_dimensions`."""
    return join_dimensions(fact_df, [Lookup(dim_df, on, how)])


def flag_matches(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each fact's key exists in `lookup_df`."""
    flagged_df = join_dimensions(fact_df, [Lookup.presence(lookup_df, key, flag_col)])
    return flagged_df.withColumn(flag_col, F.isnotnull(flag_col))


def valid_at(as_of: Column) -> Column:
    """Return a predicate for SCD2 versions valid at `as_of`. `valid_to` is exclusive."""
    return (F.col("valid_from") <= as_of) & (
        F.isnull("valid_to") | (as_of < F.col("valid_to"))
    )


def join_as_of(
    fact_df: DataFrame, history_df: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Left join each fact to the SCD2 version of its key valid at `as_of` (point-in-time join)."""
    return join_dimensions(fact_df, [Lookup(history_df, key, "left", valid_at(as_of))])


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df`, sized from the files it reads, is within `autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_hot_keys(df: DataFrame, *keys: str) -> bool:
    """Return whether `df` is too large to broadcast and is skewed on `keys`."""
    return not fits_broadcast(df) and _estimate_salt_counts(df, keys) is not None


def hot_key_salt(df: DataFrame, *keys: str) -> Column:
    """Return a salt column that splits each hot key of `df` and is 0 for all other keys."""
    salt_count = _estimate_salt_counts(df, keys)
    return F.lit(0) if salt_count is None else F.spark_partition_id() % salt_count


def _estimate_salt_counts(fact_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts each key needs, or None if no key is hot.

    One scan of the key columns builds sketches, which 32 tasks merge. Sketch size, hot key count
    and total salt count scale with the number of shuffle partitions rather than the data volume.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(SALTS_PER_PARTITION * num_partitions, SKETCH_LIMIT)
    max_tracked = min(max(8 * num_buckets, 1500), SKETCH_LIMIT)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sketches = (
        fact_df.selectExpr(f"{hash_expr} AS key", "spark_partition_id() % 32 AS share")
        .groupBy("share")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(key, {num_buckets}, {max_tracked}) AS top"),
        )
        .collect()
    )
    key_counts = Counter()
    for sketch in sketches:
        key_counts.update(dict(sketch.top))
    rows_per_salt = max(sum(sketch.rows for sketch in sketches) / num_buckets, 1)
    hot_keys = defaultdict(list)
    for key_hash, row_count in key_counts.items():
        if row_count > rows_per_salt:
            hot_keys[2 ** math.ceil(math.log2(row_count / rows_per_salt))].append(
                f"{key_hash}L"
            )
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hot_keys[salt_count])}) THEN {salt_count}"
        for salt_count in hot_keys
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _add_salt(
    fact_df: DataFrame, dim_df: DataFrame, salt_count: Column
) -> tuple[DataFrame, DataFrame]:
    # Derive the salt from the source partition ID rather than a random value: a retried task must
    # partition its rows the same way, and duplicate rows must also be spread across salts.
    if "_origin" not in fact_df.columns:
        fact_df = fact_df.withColumn("_origin", F.spark_partition_id())
    salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return fact_df.withColumn(
        "_salt", F.col("_origin") % salt_count
    ), dim_df.withColumn("_salt", salts)
