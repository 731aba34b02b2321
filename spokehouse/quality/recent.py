"""Incremental quality checks on recently loaded rows of the event tables.

Stored events are immutable, so frequent builds do not need to revalidate the full history. Keys are
still checked against all of it: a recent row fails if its id duplicates any other, and its parent
may come from any load. Only those key columns are read from the history, and they are not shuffled
as long as the recent keys are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.registry import CURSOR_COLUMNS
from spokehouse.operators.joins import join_dimension
from spokehouse.quality.checks import UNIQUE, Check, Reader, quality_report
from spokehouse.sources.scratch import materialize


def filter_loaded_since(raw_events_df: DataFrame, since: date) -> DataFrame:
    """Return the rows loaded into Bronze on or after `since`."""
    return raw_events_df.filter(
        F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    )


def recent_quality_report(
    read: Reader, read_recent: Reader, checks: Sequence[Check]
) -> DataFrame:
    """Run `quality_report` on the event table rows returned by `read_recent`.

    Other tables are checked in full.
    """
    read, read_recent_cached = cache(read), cache(read_recent)

    def find_matching_keys(check: Check, table: str, key: str) -> DataFrame:
        """Return the `table.key` values in the full history that match the check's recent rows."""
        recent_keys_df = (
            read_recent_cached(check.table)
            .select(F.col(check.column).alias(key))
            .distinct()
        )
        return join_dimension(
            read(table).select(key), materialize(recent_keys_df), key, "left_semi"
        )

    subsets: dict[str, DataFrame] = {}

    def register_subset(table: str, suffix: str, df: DataFrame) -> str:
        subsets[f"{table}#{suffix}"] = df
        return f"{table}#{suffix}"

    def scope_to_recent(check: Check) -> Check:
        """Rewrite the check to use subsets containing only the rows needed to evaluate it."""
        table, parent = check.table, check.parent
        if table not in CURSOR_COLUMNS:
            return check
        if check.kind == UNIQUE:
            matching_keys_df = find_matching_keys(check, table, check.column)
            return replace(
                check, table=register_subset(table, check.name, matching_keys_df)
            )
        if parent and parent[0] in CURSOR_COLUMNS:
            parent = (
                register_subset(
                    parent[0], check.name, find_matching_keys(check, *parent)
                ),
                parent[1],
            )
        return replace(
            check,
            table=register_subset(table, "recent", read_recent_cached(table)),
            parent=parent,
        )

    report_df = quality_report(
        lambda name: subsets[name] if name in subsets else read(name),
        [scope_to_recent(check) for check in checks],
    )
    return report_df.withColumn("table_name", F.substring_index("table_name", "#", 1))
