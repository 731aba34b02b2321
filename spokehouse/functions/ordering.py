"""Aggregate expressions for selecting one row per group.

Unlike a ranking window, an aggregate reduces a hot key on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.clock import EPOCH, time_literal


def first_row_aggs(
    order_by: Sequence[Column | str], columns: Sequence[str]
) -> list[Column]:
    """Build aggregates for `columns` of each group's first row by `order_by`, ascending.

    Nulls sort last. Ties are broken by `columns`, so the result never depends on input row order.
    """
    sort_key = F.struct(*[field for key in order_by for field in (F.isnull(key), key)])
    first_row = F.min(F.struct(sort_key.alias("_rank"), *columns))
    return [first_row[name].alias(name) for name in columns]


def descending_time_key(time_col: str) -> Column:
    """Build a sort key that orders dates or timestamps from latest to earliest."""
    return time_literal(EPOCH) - F.col(time_col).cast("timestamp_ntz")


def min_aggs(*columns: str) -> list[Column]:
    """Aggregate each column to its non-null minimum, which reports use to deduplicate a key."""
    return [F.min(name).alias(name) for name in columns]
