"""Initial loads from a directory of raw tables.

Each function builds its target in an empty scratch warehouse, using the directory as Bronze, and
returns the stored result. Use them to preview a batch before loading it into a real environment.
"""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.models.registry import (
    MART_MODELS,
    RELATION_KINDS,
    SILVER_MODELS,
    with_upstream,
)
from spokehouse.operators.profiling import exact_profile
from spokehouse.plans import bronze
from spokehouse.plans.build import build, read_check_results
from spokehouse.plans.layers import run_marts, run_models, run_silver
from spokehouse.plans.warehouse import Destination, Warehouse, get_layer
from spokehouse.quality.checks import WARN
from spokehouse.quality.suites import SUITES
from spokehouse.session import run_concurrently
from spokehouse.sources.schemas import read_source
from spokehouse.sources.scratch import literal_table

DEFAULT_RUN_AT = datetime(2023, 2, 1)

# Severity overrides for the quality gates, from strictest to non-blocking.
GATE_POLICIES = {
    "declared": {},
    "bronze_warn": {"raw_*": WARN},
    "all_warn": {"*": WARN},
}

# Example routing: separate destinations for personal, geographic and financial relations.
EXAMPLE_ROUTES = {
    "dim_user": Destination("dev_GOLD_DB", "marts"),
    "stg_users": Destination(schema=" private"),
    "stg_zones": Destination(schema="Geo"),
    "stg_payments": Destination(database="dev_finance_db "),
    "fct_payments": Destination("Dev_Finance_DB", "ledger"),
}


def run_initial_load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a model and its upstream dependencies, and return the model's rows."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    run_models(warehouse, with_upstream(name))
    return warehouse.read(name)


def stg_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rides into the Silver ride table."""
    return run_initial_load(spark, data_dir, "stg_rides")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver payment table, enriching each payment with its ride's user and prices."""
    return run_initial_load(spark, data_dir, "stg_payments")


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver user table, cleaning accounts and masking card numbers."""
    return run_initial_load(spark, data_dir, "stg_users")


def stg_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean memberships into the Silver table that the user snapshot reads."""
    return run_initial_load(spark, data_dir, "stg_memberships")


def stg_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of bike types and tariffs."""
    return run_initial_load(spark, data_dir, "stg_bikes")


def stg_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of the calendar."""
    return run_initial_load(spark, data_dir, "stg_dates")


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of weather conditions."""
    return run_initial_load(spark, data_dir, "stg_weather")


def stg_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of promotions derived from rides."""
    return run_initial_load(spark, data_dir, "stg_promotions")


def stg_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of zones derived from stations, with their surrogate keys."""
    return run_initial_load(spark, data_dir, "stg_zones")


def stg_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver view of stations, with zone names replaced by zone keys."""
    return run_initial_load(spark, data_dir, "stg_stations")


def dim_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bike types through Silver into their Gold dimension."""
    return run_initial_load(spark, data_dir, "dim_bike")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar through Silver into its Gold dimension."""
    return run_initial_load(spark, data_dir, "dim_date")


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather conditions through Silver into their Gold dimension."""
    return run_initial_load(spark, data_dir, "dim_weather")


def dim_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the promotion catalog from all rides and store it as a Gold dimension."""
    return run_initial_load(spark, data_dir, "dim_promotion")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold station dimension with denormalized zone attributes."""
    return run_initial_load(spark, data_dir, "dim_station")


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed ride CSV lines into Bronze, quarantining malformed records."""
    warehouse = Warehouse.scratch(spark)
    lines = read_source(spark, data_dir, "ride_csv_lines")
    bronze.load_ride_lines(warehouse, lines, loaded_at=datetime.now())
    return bronze.read_rides_with_lineage(warehouse).drop("loaded_at")


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the Silver layer, and profile every column."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    run_silver(warehouse)
    return exact_profile({name: warehouse.read(name) for name in SILVER_MODELS})


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts from an already published Silver layer, and profile every column."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    run_models(
        warehouse,
        [name for name in with_upstream(*MART_MODELS) if name in SILVER_MODELS],
    )
    run_marts(warehouse)
    return exact_profile({name: warehouse.read(name) for name in MART_MODELS})


def warehouse_full_build(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Build all 18 relations and count their rows, recording check failures without stopping."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    build(warehouse, as_of, stop_on_error=False)
    return summarize_relations(warehouse)


def warehouse_model_routing(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Build with database and schema overrides, and report each relation's destination."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir, routes=EXAMPLE_ROUTES)
    build(warehouse, as_of, stop_on_error=False)
    failed_checks = read_check_results(warehouse).filter("failures > 0")
    failed_counts = dict(failed_checks.groupBy("table_name").count().collect())
    destinations = literal_table(
        spark,
        [
            (*astuple(warehouse.destination(r)), r, failed_counts.get(r, 0))
            for r in RELATION_KINDS
        ],
        "database_name string, schema_name string, relation string, failed_checks long",
    )
    return destinations.join(summarize_relations(warehouse), "relation").select(
        "database_name",
        "schema_name",
        "relation",
        "row_count",
        "key_count",
        "failed_checks",
    )


def warehouse_gated_build(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Report each layer's quality gate outcome under each severity policy."""

    def run_policy(policy: str) -> list[tuple]:
        warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
        gates = build(warehouse, as_of, severities=GATE_POLICIES[policy]).gates
        results = {
            layer: (gate.outcome, *astuple(gate)) for layer, gate in gates.items()
        }
        return [
            (policy, layer, *results.get(layer, ("skipped", 0, 0, 0)))
            for layer in SUITES
        ]

    return literal_table(
        spark,
        [
            row
            for rows in run_concurrently(spark, run_policy, GATE_POLICIES)
            for row in rows
        ],
        "policy string, layer string, outcome string, passed long, warned long, errored long",
    )


def summarize_relations(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct key count of every Silver and Gold relation."""
    relations = {name: warehouse.read(name) for name in RELATION_KINDS}
    key_stats = exact_profile(
        {name: df.select(df.columns[0]) for name, df in relations.items()}
    )
    metadata = literal_table(
        warehouse.spark,
        [(get_layer(name), name, kind) for name, kind in RELATION_KINDS.items()],
        "layer string, relation string, kind string",
    )
    return key_stats.join(metadata, "relation").select(
        *metadata.columns, "row_count", F.col("distinct_count").alias("key_count")
    )
