"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.jobs import discover_jobs
from spokehouse.session import build_session
from spokehouse.sources.schemas import SCHEMAS
from tests.samples import make_dirty_tables

_PARSERS_BY_TYPE = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}


def start_spark(folder: Path) -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of generated bike-share tables for a scale factor, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_data_folders(root: Path) -> dict[str, str]:
    return {
        "typical": get_sample_data_dir("sf0.001"),
        "awkward": write_data_folder(root / "awkward", **make_dirty_tables()),
        "empty": write_data_folder(root / "empty"),
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` using the named raw table's schema.

    Missing columns are null. Timestamps, dates and decimals may be passed as strings.
    """
    schema = SCHEMAS[table_name]

    def coerce_value(name: str, value: object) -> object:
        parse = _PARSERS_BY_TYPE.get(type(schema[name].dataType))
        return parse(value) if parse and isinstance(value, str) else value

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def raw(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `df` as sorted tuples, or as scalars if one column is given. Nulls sort first."""
    rows = _sort_rows(tuple(row) for row in df.select(*columns or "*").collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def query(folder: str, sql: str):
    """Return a DuckDB relation for `sql` over the Parquet tables in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql)


def expected_sql(job_name: str) -> str:
    """Return a job's DuckDB reference query from the `expected_sql` module in its package."""
    package = discover_jobs()[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.expected_sql"), job_name.upper())


def assert_matches_sql(result: pa.Table, folder: str, sql: str) -> None:
    expected = query(folder, sql)
    assert result.column_names == expected.columns
    assert duckdb.connect().from_arrow(result).types == expected.types
    actual_rows = _sort_rows(zip(*(column.to_pylist() for column in result.columns)))
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_rows(expected.fetchall())
    ]
    assert actual_rows == expected_rows


def get_physical_plan(df: DataFrame) -> str:
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows Spark read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for every stage it triggers."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)
