"""Ingest source files into Bronze without transforming values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spokehouse.functions.clock import time_literal
from spokehouse.operators.joins import join_dimension
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.csv_files import parse_lines, read_csv_folder
from spokehouse.sources.schemas import BRONZE_SCHEMAS, RIDE_RECORD, SCHEMAS
from spokehouse.sources.scratch import cached, materialize
from spokehouse.sources.tables import REPLACE, BatchMetadata, ParquetTable

REJECTED_LINES_TABLE = "rejected_ride_lines"

# Rides loaded from CSV have four lineage columns that the Bronze schema does not expose.
_FILE_VERSION_COLUMNS = ["file_hash", "file_lines"]
_LINEAGE_FIELDS = [
    *SCHEMAS["ride_csv_lines"][:2],
    *(StructField(name, LongType()) for name in _FILE_VERSION_COLUMNS),
]
_RIDES_WITH_LINEAGE_SCHEMA = StructType(
    _LINEAGE_FIELDS + BRONZE_SCHEMAS["raw_rides"].fields
)

# Lines are hashed in blocks, so comparing a file with an earlier version rereads only one block.
LINES_PER_BLOCK = 4096
_LINES_HASH = "bit_xor(xxhash64(line_no, line_text))"


def land_sources(
    warehouse: Warehouse, source_dir: str, tables: Sequence[str] = tuple(BRONZE_SCHEMAS)
) -> None:
    """Overwrite each Bronze table from the CSV folder of the same name under `source_dir`.

    All tables are staged before any is committed, so an invalid header or value changes nothing.
    """

    def stage_table(name: str) -> BatchMetadata:
        df = read_csv_folder(
            warehouse.spark, f"{source_dir}/{name}", BRONZE_SCHEMAS[name]
        )
        return warehouse.table(name).stage(df, REPLACE)

    for name, batch in zip(
        tables, run_concurrently(warehouse.spark, stage_table, tables), strict=True
    ):
        warehouse.table(name).commit(batch)


def load_ride_lines(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime
) -> None:
    """Append valid ride file lines to Bronze and quarantine malformed ones.

    The load is idempotent, even if an earlier run failed between the two writes: Bronze and the
    quarantine table each track their source files and skip lines already loaded. A file is
    identified by its name and content hash. If it has only been appended to, just the new lines
    are loaded; if its name is reused for different content, the whole file is loaded.
    """
    block_hashes = materialize(
        lines.groupBy("file_name", _line_block("line_no")).agg(
            F.expr(_LINES_HASH).alias("block_hash"), F.max("line_no").alias("last")
        )
    )
    file_versions = block_hashes.groupBy("file_name").agg(
        F.bit_xor("block_hash").alias("file_hash"), F.max("last").alias("file_lines")
    )

    def filter_new_lines(table_name: str, df: DataFrame) -> DataFrame:
        lineage_table = ParquetTable(
            warehouse.spark,
            warehouse.table(table_name).path,
            StructType(_LINEAGE_FIELDS),
        )
        if not lineage_table.exists():
            return df
        joined = join_dimension(
            df,
            _count_loaded_lines(lines, block_hashes, lineage_table.read()),
            "file_name",
        )
        return joined.filter("known_lines IS NULL OR line_no > known_lines").drop(
            "known_lines"
        )

    versioned_lines = join_dimension(lines, file_versions, "file_name")
    with cached(
        parse_lines(filter_new_lines("raw_rides", versioned_lines), RIDE_RECORD)
    ) as parsed:
        rejected = parsed.filter(F.isnotnull("reason")).select(
            *versioned_lines.columns, "reason"
        )
        warehouse.append(
            REJECTED_LINES_TABLE, filter_new_lines(REJECTED_LINES_TABLE, rejected)
        )
        rides = parsed.filter(F.isnull("reason")).withColumn(
            "loaded_at", time_literal(loaded_at)
        )
        warehouse.append("raw_rides", rides.select(*_RIDES_WITH_LINEAGE_SCHEMA.names))


def read_rides_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read the Bronze rides loaded by `load_ride_lines`, with their source file and line number."""
    return (
        _rides_table_with_lineage(warehouse)
        .read()
        .filter(F.isnotnull("file_name"))
        .drop(*_FILE_VERSION_COLUMNS)
    )


def _rides_table_with_lineage(warehouse: Warehouse) -> ParquetTable:
    return ParquetTable(
        warehouse.spark, warehouse.table("raw_rides").path, _RIDES_WITH_LINEAGE_SCHEMA
    )


def _line_block(line_number_col: str) -> Column:
    return F.expr(f"{line_number_col} DIV {LINES_PER_BLOCK}").alias("block")


def _count_loaded_lines(
    lines: DataFrame, block_hashes: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return `known_lines` per file: the length of the longest loaded version that is its prefix.

    A version stored without a line count matches only if it equals the whole file.
    """
    line_counts = block_hashes.groupBy("file_name").agg(F.max("last").alias("length"))
    loaded_versions = materialize(
        lineage.select("file_name", *_FILE_VERSION_COLUMNS)
        .distinct()
        .join(line_counts, "file_name")
        .withColumn("file_lines", F.coalesce("file_lines", "length"))
        .select("file_name", *_FILE_VERSION_COLUMNS, _line_block("file_lines"))
    )
    cumulative_hash = F.bit_xor("block_hash").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    prefix_hashes = block_hashes.withColumn(
        "before", cumulative_hash.bitwiseXOR(F.col("block_hash"))
    )
    join_keys = ["file_name", "block"]
    return materialize(
        join_dimension(
            lines.select("*", _line_block("line_no")),
            loaded_versions,
            join_keys,
            "inner",
        )
        .filter("line_no <= file_lines")
        .groupBy(*join_keys, *_FILE_VERSION_COLUMNS)
        .agg(F.expr(_LINES_HASH).alias("within"))
        .join(prefix_hashes, join_keys)
        .filter("(before ^ within) = file_hash")
        .groupBy("file_name")
        .agg(F.max("file_lines").alias("known_lines"))
    )
