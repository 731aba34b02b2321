"""Register Parquet directories as tables and views in the Spark catalog.

All tables are external, so redefining or dropping one never modifies its data files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.functions.cleaning import sql_string_literal
from spokehouse.sources.tables import REPLACE, ParquetTable


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(folder)}"
    )


def define_table(
    spark: SparkSession, name: str, schema: StructType, folder: str
) -> None:
    """Create or update an external table at `folder`, dropping it only if its schema changed."""
    location = f"LOCATION {sql_string_literal(folder)}"
    if spark.catalog.tableExists(name):
        if _schema_to_ddl(spark.table(name).schema) == _schema_to_ddl(schema):
            spark.sql(f"ALTER TABLE {name} SET {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_schema_to_ddl(schema)}) USING parquet {location}"
    )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or atomically update an existing one."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE VIEW {name} AS {query}")


def sync_catalog_entry(
    table: ParquetTable, database: str, name: str, last_synced: int = 0
) -> int:
    """Sync a table's catalog entry with its committed files.

    An incrementally written table is exposed as a view with the same columns, backed by a table
    named `_<name>_<first batch>` with one partition per batch. Returns the number of commits those
    partitions cover; pass it back as `last_synced` to skip partitions that are already registered.
    """
    history = table.history()
    batches = table.batches()
    if history and last_synced == len(history):
        return last_synced
    spark = table.spark
    public_name = f"`{database}`.`{name}`"
    schema = table.read_batch(*batches[-1:]).schema
    if not table.cursor and all(batch.mode == REPLACE for batch in history):
        define_table(spark, public_name, schema, table.location(batches[-1]))
        return 0

    def backing_table(first_batch: int) -> str:
        return f"`{database}`.`_{name}_{first_batch}`"

    first_batch = batches[0].number
    merge_sql = table.rule_of(batches[-1])
    if first_batch > last_synced:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table(first_batch)} ({_schema_to_ddl(schema)}) USING parquet "
            f"PARTITIONED BY (_batch INT) LOCATION {sql_string_literal(table.path)}"
        )
    partitions = [
        f"PARTITION (_batch = {batch.number}) LOCATION {sql_string_literal(table.location(batch))}"
        for batch in batches
        if batch.number > last_synced
    ]
    spark.sql(
        f"ALTER TABLE {backing_table(first_batch)} ADD IF NOT EXISTS {' '.join(partitions)}"
    )
    if first_batch > last_synced or merge_sql != table.rule_of(
        history[last_synced - 1]
    ):
        subquery = f"(SELECT * EXCEPT (_batch) FROM {backing_table(first_batch)})"
        define_view(
            spark, public_name, (merge_sql or "{stored}").format(stored=subquery)
        )
    if first_batch > max(last_synced, 1):
        prior_overwrites = [
            batch.number
            for batch in history[: first_batch - 1]
            if batch.mode == REPLACE
        ]
        spark.sql(
            f"DROP TABLE IF EXISTS {backing_table(max(prior_overwrites, default=1))}"
        )
    return len(history)


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
