"""Append-only incremental loading based on a high-water mark.

The target table is the only state: each load appends rows whose cursor is strictly greater than
the stored maximum. This makes reruns idempotent, but skips rows that arrive late or equal the mark.
`find_skipped_rows` recovers them within a lookback window, and a full refresh recovers them all.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import time_literal
from spokehouse.sources.tables import EMPTY, ParquetTable


@dataclass(frozen=True)
class HighWaterMark:
    """A table's maximum loaded cursor value. `latest` is None if no row has a non-null cursor."""

    is_empty: bool = True
    latest: date | None = None

    def admits(self, cursor_col: str) -> Column:
        """Return a predicate that selects the rows to load."""
        if self.is_empty:
            return F.lit(True)
        if self.latest is None:
            return F.isnotnull(cursor_col)
        return F.isnotnull(cursor_col) & (F.col(cursor_col) > time_literal(self.latest))

    def covers(self, cursor_col: str, look_back: timedelta) -> Column:
        """Return a predicate for the inclusive `look_back` window ending at the high-water mark."""
        if self.latest is None:
            return F.lit(False)
        return F.col(cursor_col).between(
            *map(time_literal, (self.latest - look_back, self.latest))
        )


def get_high_water_mark(table: ParquetTable, cursor_col: str) -> HighWaterMark:
    """Return the high-water mark across all batches, regardless of writer or append order.

    The value is read from the commit markers. Only batches written without a cursor are scanned.
    """
    batches = table.batches()
    with_stats = [
        batch for batch in batches if batch.reach and table.cursor == cursor_col
    ]
    if without_stats := set(batches).difference(with_stats):
        with_stats.append(table.measured(list(without_stats), cursor_col))
    latest = max((batch.latest for batch in with_stats if batch.latest), default=None)
    return HighWaterMark(
        is_empty=all(batch.reach == EMPTY for batch in with_stats), latest=latest
    )


def filter_above_high_water_mark(
    source_df: DataFrame, target: ParquetTable, cursor_col: str
) -> DataFrame:
    """Return source rows above the high-water mark, or all rows if `target` is missing or empty."""
    return source_df.filter(get_high_water_mark(target, cursor_col).admits(cursor_col))


def find_skipped_rows(
    source_df: DataFrame, target_df: DataFrame, in_window: Column
) -> DataFrame:
    """Return source rows in the lookback window that are missing from the target.

    There is no key, so entire rows are compared and duplicate counts are respected. Only rows
    in the window are shuffled.
    """
    return source_df.filter(in_window).exceptAll(target_df.filter(in_window))
