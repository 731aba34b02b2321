"""Tests for reports over the materialized Gold layer and their physical plans."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from spokehouse.jobs import discover_jobs
from spokehouse.models.registry import MODELS, with_upstream
from spokehouse.plans.layers import run_models
from spokehouse.plans.warehouse import Warehouse
from spokehouse.quality import checks
from tests.samples import make_clean_tables, payment, ride
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    setting,
    values,
    write_data_folder,
)


@pytest.mark.parametrize("fact", ["fct_rides", "fct_payments"])
def test_fact_files_are_sorted_and_clustered_by_day(spark, folders, fact):
    warehouse = Warehouse.scratch(spark, bronze_dir=folders["typical"])
    cursor_column = MODELS[fact].cursor
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        run_models(warehouse, with_upstream(fact))
    timestamps_per_file = [
        pq.read_table(file)[cursor_column].drop_null().to_pylist()
        for file in warehouse.read(fact).inputFiles()
    ]
    days_per_file = [
        {f"{ts:%F}" for ts in timestamps} for timestamps in timestamps_per_file
    ]
    assert len(timestamps_per_file) > 1
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)
    assert sum(map(len, days_per_file)) == len(set().union(*days_per_file))


def test_star_revenue_scans_shuffles_and_joins_each_fact_once(
    spark, folders, without_broadcast
):
    plan = get_physical_plan(discover_jobs()["star_revenue"](spark, folders["typical"]))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\].*raw_rides", plan)
    expected_columns = (
        "ride_id,rideable_type,start_station_id,fecha_inicio,precio_neto_usd"
    )
    assert re.sub(r"#\w+", "", scanned_columns) == expected_columns
    assert len(re.findall(r"Join \[ride_id", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(ride_id", plan)) == 2


def test_star_revenue_preaggregates_skewed_ride_id_before_shuffle(
    spark, tmp_path, without_broadcast
):
    tables = make_clean_tables() | {
        "raw_rides": [ride()] * 30,
        "raw_payments": [payment()] * 2,
    }
    report_df = discover_jobs()["star_revenue"](
        spark, write_data_folder(tmp_path, **tables)
    )
    assert "REPARTITION" not in get_physical_plan(report_df)
    assert values(report_df) == [
        (2022, 6, "CENTRO", "CITY", 2 * 30 * 30, 2 * 30 * 30 * 2.5)
    ]


@pytest.mark.parametrize("job", ["quality_report_gold", "quality_by_table"])
def test_initial_load_quality_checks_do_not_rejoin_facts(
    spark, folders, monkeypatch, job
):
    plans = []
    original_quality_report = checks.quality_report

    def capture_plan(*args):
        plans.append(get_physical_plan(original_quality_report(*args)))
        return original_quality_report(*args)

    monkeypatch.setattr(checks, "quality_report", capture_plan)
    discover_jobs()[job](spark, folders["awkward"])
    assert len(plans) == 1 and not re.search(r"Join \[ride_id", plans[0])


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_rides",
        "payment_reconciliation",
        "peak_concurrent_rides",
        "promotion_results",
        "ride_chains",
        "rider_value",
        "station_daily_flow",
        "weather_demand",
    ],
)
def test_plan_has_no_single_partition_exchange_cross_join_or_python_udf(
    spark, folders, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, folders["typical"]))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
