"""Merge-on-read upserts, with a write cost proportional to batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokehouse.operators.projection import Columns, projection_query
from spokehouse.sources.tables import ParquetTable


def upsert(
    table: ParquetTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    aggregates: Columns,
    label: str,
    compact_every: int = 500,
) -> None:
    """Insert new keys and update existing keys from `changes_df`. Idempotent per `label`.

    `changes_df` may have multiple rows per key. `aggregates` maps each non-key column to the SQL
    aggregate that reduces a key's rows to one, which must give the same result if applied in
    stages. Partial aggregation collapses hot keys before the shuffle.

    Only the aggregated changes are written, and they are merged with existing rows on read. The
    table is compacted once it has more than `compact_every` batches.
    """
    if table.has_label(label):
        return
    columns = {key: key for key in keys} | dict(aggregates)
    merge_sql = f"{projection_query('{stored}', columns)} GROUP BY {', '.join(keys)}"
    table.merge(
        changes_df.sparkSession.sql(merge_sql, stored=changes_df), merge_sql, label
    )
    if len(table.batches()) > compact_every:
        table.compact()


def first_row_aggregates(order_by: Sequence[str], columns: Sequence[str]) -> Columns:
    """Return aggregates for `columns` of each key's first row by `order_by` (ASC NULLS LAST)."""
    sort_keys = ", ".join(f"{key} IS NULL, {key}" for key in order_by)
    first_row = f"min(struct(struct({sort_keys}) AS _rank, {', '.join(columns)}))"
    return {name: f"{first_row}.{name}" for name in columns}


def newest(time_col: str) -> str:
    """Return a sort key for `first_row_aggregates` that orders dates or timestamps descending."""
    return f"(TIMESTAMP_NTZ '1970-01-01' - CAST({time_col} AS TIMESTAMP_NTZ))"
