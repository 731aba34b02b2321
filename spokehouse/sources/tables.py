"""Parquet tables with atomic writes.

A plain Parquet append that fails midway leaves partial output, which could advance a high-water
mark past rows that were never written. A plain overwrite deletes the old rows before the new ones
exist. Each write therefore goes to a new directory and is committed by creating an empty marker
file of the same name. For event tables, the marker also records the batch's maximum cursor value:

    fct_payments/_commits/00000001.replace.5f0c9a1e@2022-06-30
    fct_payments/_commits/00000002.append.b2d47c03@2022-07-01
    fct_payments/00000001.replace.5f0c9a1e/part-*.parquet
    fct_payments/00000002.append.b2d47c03/part-*.parquet

Nothing is renamed or deleted, so writes are also atomic on object stores, and a DataFrame remains
a snapshot of the table at the time it was read. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.sources import files

APPEND = "append"
REPLACE = "replace"
MERGE = "merge"

# Sentinel `reach` values for an empty batch and for a batch whose cursor values are all null.
EMPTY, UNTIMED = "empty", "untimed"

# A full marker directory is immutable, so a write only needs to list the last one.
MARKERS_PER_FOLDER = 256

DEFAULT_FILE_BYTES = 256 << 20

# Row groups are the unit of data skipping and file splitting, so each file should contain many.
ROW_GROUP_BYTES = 16 << 20


class TableNotFoundError(LookupError):
    """The table has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while this one was writing."""


@dataclass(frozen=True)
class BatchMetadata:
    """Metadata for one write. `label` is an idempotency key for skipping work after a restart.

    `reach` is the maximum cursor value as a string, `EMPTY`, `UNTIMED`, or blank if not recorded.
    """

    number: int
    mode: str
    token: str
    label: str = ""
    reach: str = ""

    @classmethod
    def from_marker(cls, marker: str) -> BatchMetadata:
        name, _, high_water_mark = marker.partition("@")
        number, *rest = name.split(".", 3)
        return cls(int(number), *map(unquote, rest), reach=unquote(high_water_mark))

    @property
    def folder(self) -> str:
        return f"{self.number:08d}.{self.mode}.{self.token}"

    @property
    def marker(self) -> str:
        label, high_water_mark = (
            quote(text, safe="") for text in (self.label, self.reach)
        )
        return (
            self.folder
            + (label and f".{label}")
            + (high_water_mark and f"@{high_water_mark}")
        )

    @property
    def latest(self) -> date | None:
        if self.reach in ("", EMPTY, UNTIMED):
            return None
        return (datetime if "T" in self.reach else date).fromisoformat(self.reach)


class ParquetTable:
    """A table that supports full overwrites, with either appends or merges in between.

    `on_commit` is called after every commit. `cursor` names a date or timestamp column whose
    maximum value is recorded with every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        on_commit: Callable[[], None] | None = None,
        cursor: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cursor = cursor
        self._declared_schema = schema
        self._written_schemas: dict[str, StructType] = {}
        self._on_commit = on_commit
        self._settled: list[BatchMetadata] = []

    def history(self) -> list[BatchMetadata]:
        """Return all committed batches, oldest first."""
        history = self._settled
        while True:
            markers = files.find(
                self.spark, self._marker_folder(len(history) + 1), "[0-9]*"
            )
            history = history + [
                BatchMetadata.from_marker(marker) for marker in markers
            ]
            if len(markers) < MARKERS_PER_FOLDER:
                return history
            self._settled = history

    def batches(self) -> list[BatchMetadata]:
        """Return the active batches: the latest overwrite and all batches after it."""
        history = self.history()
        overwrite_indices = [
            i for i, batch in enumerate(history) if batch.mode == REPLACE
        ]
        return history[max(overwrite_indices, default=0) :]

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return bool(self.history())

    def has_label(self, label: str) -> bool:
        """Return whether any batch, including a superseded one, was committed with `label`."""
        return any(batch.label == label for batch in self.history())

    def location(self, batch: BatchMetadata) -> str:
        return f"{self.path}/{batch.folder}"

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch directories, which may be deleted between runs."""
        active_folders = {batch.folder for batch in self.batches()}
        all_folders = files.find(
            self.spark, self.path, "[0-9]*.{append,replace,merge}.*"
        )
        return [
            f"{self.path}/{name}" for name in all_folders if name not in active_folders
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        batches = self.batches()
        stored_df = self.read_batch(*batches)
        merge_sql = self.rule_of(batches[-1])
        return self.spark.sql(merge_sql, stored=stored_df) if merge_sql else stored_df

    def read_batch(self, *batches: BatchMetadata) -> DataFrame:
        """Read the given batches as written, without applying the merge query."""
        if not batches:
            raise TableNotFoundError(f"Nothing has been written to {self.path}.")
        # Passing a known schema avoids a schema inference job.
        schema = self._declared_schema or self._written_schemas.get(batches[-1].folder)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self.location, batches))

    def read_after(self, cutoff: date) -> DataFrame:
        """Read the batches that may have cursor values after `cutoff`, skipping all other files."""
        batches = self.batches()
        candidates = [
            b for b in batches if not b.reach or (b.latest and b.latest > cutoff)
        ]
        return (
            self.read_batch(*candidates)
            if candidates
            else self.read_batch(*batches[-1:]).limit(0)
        )

    def written_since(self, start_date: date) -> DataFrame:
        """Return the rows written on or after `start_date`, regardless of event time."""
        return self.read().filter(
            F.col("_metadata.file_modification_time") >= F.lit(start_date)
        )

    def rule_of(self, batch: BatchMetadata) -> str | None:
        """Return a batch's merge query over the `{stored}` rows, or None if it is not a merge."""
        if batch.mode != MERGE:
            return None
        return files.read_text(self.spark, f"{self.location(batch)}/_rule.sql")

    def append(self, df: DataFrame, label: str = "") -> BatchMetadata:
        return self.commit(self.stage(df, APPEND, label))

    def replace(self, df: DataFrame, label: str = "") -> BatchMetadata:
        """Atomically overwrite the table. `df` may be derived from the table itself."""
        return self.commit(self.stage(df, REPLACE, label))

    def merge(
        self, changes: DataFrame, merge_sql: str, label: str = ""
    ) -> BatchMetadata:
        """Write changes as a merge-on-read batch, without rewriting existing rows.

        Readers apply `merge_sql` to all `{stored}` rows until `compact` materializes the
        merged result.
        """
        batch = self.stage(changes, MERGE, label)
        files.create(self.spark, f"{self.location(batch)}/_rule.sql", merge_sql)
        return self.commit(batch)

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact the active batches into one with fewer files, preserving all rows and columns.

        Files are copied sequentially without a shuffle, so tasks do not buffer rows and sorted
        data stays clustered.
        """
        batches = self.batches()
        if len(batches) < 2:
            return
        stored_df = self.spark.read.parquet(
            *map(self.location, batches), mergeSchema=True
        )
        n_files = min(
            math.ceil(files.estimate_size_bytes(stored_df) / file_bytes),
            len(stored_df.inputFiles()),
        )
        self.replace(
            (self.read() if batches[-1].mode == MERGE else stored_df).coalesce(n_files)
        )

    def stage(self, df: DataFrame, mode: str, label: str = "") -> BatchMetadata:
        """Write a batch that stays invisible to readers until it is committed."""
        history = self.history()
        if mode == APPEND and history and history[-1].mode == MERGE:
            raise ValueError(
                f"{self.path} is merged into, and cannot also be appended to."
            )
        batch = BatchMetadata(len(history) + 1, mode, uuid.uuid4().hex[:8], label)
        self._written_schemas = {batch.folder: df.schema}
        df.write.options(**self._write_options()).parquet(self.location(batch))
        return self.measured([batch], self.cursor) if self.cursor else batch

    def commit(self, batch: BatchMetadata) -> BatchMetadata:
        """Commit a staged batch, failing if the table has changed since staging began."""
        if batch.number != len(self.history()) + 1:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write; run the job again."
            )
        files.create(self.spark, f"{self._marker_folder(batch.number)}/{batch.marker}")
        if self._on_commit:
            self._on_commit()
        return batch

    def measured(self, batches: Sequence[BatchMetadata], cursor: str) -> BatchMetadata:
        """Scan `cursor` across `batches` and return the last one with `reach` set to the maximum."""
        row_count, max_cursor = (
            self.read_batch(*batches).agg(F.count("*"), F.max(cursor)).first()
        )
        high_water_mark = (
            max_cursor.isoformat() if max_cursor else UNTIMED if row_count else EMPTY
        )
        return replace(batches[-1], reach=high_water_mark)

    def _write_options(self) -> dict[str, str | int]:
        return {
            "parquet.block.size": ROW_GROUP_BYTES,
            # IDs make up most of an event table and compress poorly with Spark's default codec.
            "compression": self.spark.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            ),
            "parquet.compression.codec.zstd.level": 1,
        }

    def _marker_folder(self, batch_number: int) -> str:
        return f"{self.path}/_commits{(batch_number - 1) // MARKERS_PER_FOLDER or ''}"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = ParquetTable(df.sparkSession, path)
    return table.read_batch(table.replace(df))
