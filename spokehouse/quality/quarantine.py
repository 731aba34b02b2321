"""Split a table into clean and quarantined rows based on its quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import Lookup, join_dimensions
from spokehouse.quality.checks import UNIQUE, Check, Reader
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import overwrite_table


def label_failures(read: Reader, table: str, checks: Sequence[Check]) -> DataFrame:
    """Add `failed_checks`, such as `ride_id:unique`, and `failure_count` to every row of `table`."""
    df, lookups = read(table), []
    conditions: dict[str, Column] = {}
    for index, check in enumerate(checks):
        match_column = f"_matched_{index}"
        if check.row_failure:
            failure_condition = F.expr(check.row_failure)
        elif check.kind == UNIQUE:
            # Duplicates are usually few. Materialize them so their size is known and they can be broadcast.
            duplicates_df = df.groupBy(check.column).count().filter(F.col("count") > 1)
            lookups.append(
                Lookup.presence(materialize(duplicates_df), check.column, match_column)
            )
            failure_condition = F.isnotnull(match_column)
        else:
            parent_table, parent_key = check.parent
            parent_keys_df = read(parent_table).select(
                F.col(parent_key).alias(check.column)
            )
            lookups.append(Lookup.presence(parent_keys_df, check.column, match_column))
            failure_condition = F.isnotnull(check.column) & F.isnull(match_column)
        conditions[f"{check.column}:{check.kind}"] = failure_condition
    failed_checks = F.concat_ws(
        ",", *[F.when(conditions[label], label) for label in sorted(conditions)]
    )
    return (
        join_dimensions(df, lookups)
        .select(*df.columns, failed_checks.alias("failed_checks"))
        .withColumn(
            "failure_count", F.regexp_count("failed_checks", F.lit(":")).cast("long")
        )
    )


def quarantine(
    read: Reader, table: str, checks: Sequence[Check], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the `clean` and `quarantine` tables under `output_dir` and return them.

    Every input row goes to exactly one of the two. All rows with a duplicate key are quarantined,
    since there is no way to tell which one is correct.
    """
    labelled_df = label_failures(read, table, checks)
    is_valid = F.col("failed_checks") == ""
    outputs = {
        "clean": labelled_df.filter(is_valid).drop("failed_checks", "failure_count"),
        "quarantine": labelled_df.filter(~is_valid),
    }
    clean_df, quarantined_df = run_concurrently(
        labelled_df.sparkSession,
        lambda name: overwrite_table(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )
    return clean_df, quarantined_df
