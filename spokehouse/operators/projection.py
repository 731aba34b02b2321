"""Projections and derived lookup tables, declared as mappings of column name to SQL expression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

Columns = Mapping[str, str]


def _alias_expressions(columns: Columns) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def project_rename(df: DataFrame, columns: Columns) -> DataFrame:
    """Compute, alias and order all output columns in one projection."""
    return df.selectExpr(*_alias_expressions(columns))


def projection_query(source: str, columns: Columns) -> str:
    """Return the SQL equivalent of `project_rename`, for use in a view."""
    return f"SELECT {', '.join(_alias_expressions(columns))} FROM {source}"


def distinct_catalog_query(source: str, columns: Columns, where: str = "TRUE") -> str:
    """Return SQL that deduplicates `columns` after cleaning, so formatting variants are merged."""
    return f"SELECT DISTINCT {', '.join(_alias_expressions(columns))} FROM {source} WHERE {where}"


def surrogate_key(order_by: Sequence[str]) -> str:
    """Return SQL for a consecutive ID starting at 1, ordered by `order_by` with nulls last.

    The window runs in a single task, so use this for deduplicated lookup tables, not fact tables.
    """
    order_clause = ", ".join(f"{name} NULLS LAST" for name in order_by)
    return f"CAST(row_number() OVER (ORDER BY {order_clause}) AS BIGINT)"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
