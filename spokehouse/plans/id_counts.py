"""Count event table ids incrementally to avoid shuffling the full history on every build.

Committed batches are immutable, so an id's counts change only if it appears in a later batch.
Counts for duplicate and orphaned ids are therefore persisted, labelled with the last batch
processed from each table. The next run recounts the ids in newer batches across all rows and
reuses the other counts. An overwrite, such as a full refresh or compaction, forces a full recount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.operators.sieve import build_bloom_filter, apply_bloom_filter
from spokehouse.plans.warehouse import Warehouse
from spokehouse.quality.checks import IdCount, Reader
from spokehouse.sources.tables import EMPTY, MERGE, BatchMetadata, ParquetTable


def running_counts(warehouse: Warehouse, folder: str, ids: IdCount) -> DataFrame:
    """Compute `ids.over(warehouse.read)` incrementally from the counts persisted in `folder`."""
    batches_by_table = {
        t: warehouse.table(t).batches() for t in ids.tables if warehouse.stores(t)
    }
    if len(batches_by_table) < len(ids.tables) or any(
        batches[-1].mode == MERGE for batches in batches_by_table.values()
    ):
        return ids.over(warehouse.read)

    def make_reader(selected_batches: dict[str, list[BatchMetadata]]) -> Reader:
        def read(name: str) -> DataFrame:
            df = warehouse.table(name).read_batch(
                *selected_batches[name] or batches_by_table[name][-1:]
            )
            return df if selected_batches[name] else df.limit(0)

        return read

    counts_table = ParquetTable(warehouse.spark, f"{folder}/{ids.name}")
    id_values = ids.values(make_reader(batches_by_table))
    new_batches = _find_uncounted_batches(counts_table, batches_by_table)
    if new_batches is None:
        counts = ids.suspects(id_values)
    elif not any(new_batches.values()):
        return counts_table.read()
    else:
        bloom_filter = build_bloom_filter(ids.values(make_reader(new_batches)), "value")
        unchanged_counts = apply_bloom_filter(
            counts_table.read(), "value", bloom_filter, passing=False
        )
        counts = ids.suspects(
            apply_bloom_filter(id_values, "value", bloom_filter)
        ).unionByName(unchanged_counts)
    label = "_".join(batches[-1].folder for batches in batches_by_table.values())
    return counts_table.read_batch(
        counts_table.replace(counts.hint("rebalance"), label)
    )


def _find_uncounted_batches(
    counts_table: ParquetTable, batches_by_table: dict[str, list[BatchMetadata]]
) -> dict[str, list[BatchMetadata]] | None:
    """Return each table's uncounted non-empty batches, or None if a full recount is needed."""
    if not counts_table.exists():
        return None
    new_batches = {}
    for name, last_counted in zip(
        batches_by_table, counts_table.history()[-1].label.split("_"), strict=True
    ):
        folders = [batch.folder for batch in batches_by_table[name]]
        if last_counted not in folders:
            return None
        new_batches[name] = [
            b
            for b in batches_by_table[name][folders.index(last_counted) + 1 :]
            if b.reach != EMPTY
        ]
    return new_batches
