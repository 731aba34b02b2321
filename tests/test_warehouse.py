"""Integration tests for builds, incremental loads and restarts, writing to real tables."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from urllib.parse import urlparse

import pytest

from spokehouse.models.registry import (
    MART_MODELS,
    RELATION_KINDS,
    select_relations,
    with_downstream,
    with_upstream,
)
from spokehouse.plans.build import (
    build,
    build_selection,
    read_check_results,
    run_checks,
)
from spokehouse.plans.keyed import merge_rides
from spokehouse.plans.layers import (
    recover_late_events,
    run_marts,
    run_models,
    run_silver,
)
from spokehouse.plans.maintenance import PII_COLUMNS, compact_tables, erase_accounts
from spokehouse.plans.warehouse import Destination, Warehouse
from spokehouse.quality.checks import GateResult
from spokehouse.quality.suites import SILVER_CHECKS
from spokehouse.sources.tables import ParquetTable
from tests.samples import make_clean_tables, membership, payment, ride, station, user
from tests.support import raw, count_scanned_rows, values

FIRST_RUN = datetime(2023, 2, 1)
SECOND_RUN = datetime(2023, 2, 2)
EVENT_RELATIONS = with_upstream("fct_rides", "fct_payments")


def append_raw_tables(warehouse, **tables):
    for name, rows in tables.items():
        warehouse.append(name, raw(warehouse.spark, name, *rows))


def append_paid_ride(warehouse, ride_id, day):
    append_raw_tables(
        warehouse, raw_rides=[ride(ride_id, day)], raw_payments=[payment(ride_id, day)]
    )


def load_rides(warehouse, *rides, **options):
    append_raw_tables(warehouse, raw_rides=rides)
    run_models(warehouse, with_upstream("fct_rides"), **options)
    return values(warehouse.read("fct_rides"), "ride_id")


def count_commits(warehouse):
    return {name: len(warehouse.table(name).history()) for name in RELATION_KINDS}


def reopen_warehouse(warehouse):
    """Simulate a process restart by opening the same storage with no catalog entries."""
    prefix = f"{warehouse.catalog_prefix}again_"
    return Warehouse(
        warehouse.spark, warehouse.environment, warehouse.root, catalog_prefix=prefix
    )


def test_rides_outside_calendar_range_load_with_warning(warehouse):
    append_raw_tables(warehouse, **make_clean_tables())
    result = build(warehouse, FIRST_RUN)
    assert list(result.gates.values()) == [
        GateResult(96, 0, 0),
        GateResult(107, 0, 0),
        GateResult(81, 0, 0),
    ]
    user_history = values(warehouse.read("dim_user"))
    initial_files = warehouse.read("fct_rides").inputFiles()

    append_paid_ride(warehouse, "r2", "2023-01-02")
    assert build(warehouse, SECOND_RUN).succeeded
    failed_checks_df = read_check_results(warehouse).filter("failures > 0")
    assert values(
        failed_checks_df, "run_at", "table_name", "column_name", "status"
    ) == [
        (SECOND_RUN, "fct_rides", "start_date", "warn"),
        (SECOND_RUN, "stg_rides", "start_date", "warn"),
    ]
    assert read_check_results(warehouse).count() == 2 * 284
    assert values(warehouse.read("fct_payments"), "ride_id") == ["R1", "R2"]
    assert values(warehouse.read("dim_user")) == user_history
    assert set(initial_files) < set(warehouse.read("fct_rides").inputFiles())

    for instance in (warehouse, reopen_warehouse(warehouse)):
        for name in RELATION_KINDS:
            catalog_df = instance.spark.sql(f"SELECT * FROM {instance.sql_name(name)}")
            assert catalog_df.dtypes == warehouse.read(name).dtypes
            assert values(catalog_df) == values(warehouse.read(name))


def test_quality_gate_error_skips_downstream_layers(warehouse):
    append_raw_tables(
        warehouse, **make_clean_tables() | {"raw_rides": [ride(weather_id=99)]}
    )
    result = build(warehouse, FIRST_RUN)
    assert not result.succeeded
    assert [gate.outcome for gate in result.gates.values()] == ["pass", "error"]
    written_tables = {name for name in RELATION_KINDS if warehouse.table(name).exists()}
    assert written_tables == {
        "stg_users",
        "stg_memberships",
        "stg_rides",
        "stg_payments",
    }


def test_incremental_checks_skip_old_rows_but_check_uniqueness_across_history(
    warehouse,
):
    old_rides = [ride("faulty", weather_id=None), ride("reused")]
    old_payments = [payment("faulty"), payment("reused")]
    append_raw_tables(
        warehouse,
        **make_clean_tables() | {"raw_rides": old_rides, "raw_payments": old_payments},
    )
    run_silver(warehouse)
    for name in ("stg_rides", "stg_payments"):
        for file in warehouse.read(name).inputFiles():
            os.utime(urlparse(file).path, (0, 0))

    append_raw_tables(
        warehouse, raw_rides=[ride("reused", "2022-06-01 09:00", ended_at=None)]
    )
    recover_late_events(warehouse, timedelta(days=7))
    run_checks(warehouse, "silver", SILVER_CHECKS, FIRST_RUN, since=date(2023, 1, 1))
    results_df = read_check_results(warehouse)
    assert results_df.count() == 107
    assert values(
        results_df.filter("failures > 0"), "table_name", "column_name", "kind"
    ) == [
        ("stg_payments", "payment_id", "unique"),
        ("stg_rides", "ended_at", "not_null"),
        ("stg_rides", "ride_id", "unique"),
    ]


def test_selective_build_stops_at_failed_gate_and_leaves_other_tables_unchanged(
    warehouse,
):
    append_raw_tables(warehouse, **make_clean_tables())
    assert build_selection(
        warehouse, select_relations("silver", "gold"), FIRST_RUN
    ).succeeded
    commits_before = count_commits(warehouse)
    append_raw_tables(warehouse, raw_rides=[ride("unpaid", "2022-06-01 11:00")])
    result = build_selection(
        warehouse, select_relations("stg_rides", downstream=True), SECOND_RUN
    )
    assert (result.gates, result.skipped) == (
        {"stg_rides": GateResult(27, 0, 1)},
        ["fct_rides"],
    )
    assert not result.succeeded
    assert count_commits(warehouse) == commits_before | {"stg_rides": 2}


def test_unknown_severity_override_or_model_raises_before_any_write(warehouse):
    append_raw_tables(warehouse, **make_clean_tables())
    with pytest.raises(ValueError, match="rwa_"):
        build(warehouse, FIRST_RUN, stop_on_error=False, severities={"rwa_*": "warn"})
    with pytest.raises(ValueError, match="stg_ride"):
        run_models(warehouse, ["stg_users", "stg_ride"])
    assert not warehouse.table("stg_users").exists()


def test_silver_and_mart_layers_run_independently(warehouse):
    append_raw_tables(warehouse, **make_clean_tables())
    run_silver(warehouse)
    commits_after_silver = count_commits(warehouse)
    run_marts(reopen_warehouse(warehouse))
    changed_tables = {
        name
        for name, count in count_commits(warehouse).items()
        if count > commits_after_silver[name]
    }
    assert all(
        name.startswith("stg_") for name, count in commits_after_silver.items() if count
    )
    assert changed_tables == set(MART_MODELS)


def test_rides_with_late_tied_or_null_timestamps_are_skipped_until_full_refresh(
    warehouse,
):
    assert load_rides(warehouse, ride("a", "2022-06-01 10:00"), ride("b", None)) == [
        "A",
        "B",
    ]
    skipped_rides = [
        ride("late", "2022-06-01 09:00"),
        ride("tied", "2022-06-01 10:00"),
        ride("x", None),
    ]
    newer_ride = ride("c", "2022-06-01 10:00:00.000001")
    assert load_rides(warehouse, *skipped_rides, newer_ride, newer_ride) == [
        "A",
        "B",
        "C",
        "C",
    ]
    assert load_rides(warehouse) == ["A", "B", "C", "C"]
    assert load_rides(warehouse, full_refresh=True) == [
        "A",
        "B",
        "C",
        "C",
        "LATE",
        "TIED",
        "X",
    ]
    assert len(load_rides(warehouse, ride("d", "2022-06-02"))) == 8
    assert warehouse.spark.table(warehouse.sql_name("fct_rides")).count() == 8


def test_load_without_watermark_accepts_null_timestamps_only_when_target_is_empty(
    warehouse,
):
    assert load_rides(warehouse) == []
    assert load_rides(warehouse, ride("a", None)) == ["A"]
    assert load_rides(warehouse, ride("b", None), ride("c")) == ["A", "C"]


def test_recovery_backfills_lookback_window_idempotently_and_preserves_watermark(
    warehouse,
):
    append_paid_ride(warehouse, "a", "2022-06-10")
    run_models(warehouse, EVENT_RELATIONS)
    append_raw_tables(
        warehouse,
        raw_rides=[
            ride("old", "2022-06-02"),
            ride("b", "2022-06-03"),
            ride("b", "2022-06-03"),
        ],
        raw_payments=[payment("a", "2022-06-10")],
    )
    for _ in range(2):
        recover_late_events(warehouse, timedelta(days=7))
        run_models(warehouse, EVENT_RELATIONS)
        assert values(warehouse.read("fct_rides"), "ride_id") == ["A", "B", "B"]
        assert values(warehouse.read("fct_payments"), "ride_id") == ["A", "A"]


def test_incremental_load_scans_only_new_rows(spark, warehouse):
    def run_load():
        run_models(warehouse, with_upstream("fct_rides"))

    append_raw_tables(warehouse, raw_rides=[ride(f"old{i}") for i in range(500)])
    assert count_scanned_rows(spark, run_load) >= 1000
    assert count_scanned_rows(spark, run_load) == 0
    append_raw_tables(warehouse, raw_rides=[ride("new", "2022-06-01 10:01")])
    assert count_scanned_rows(spark, run_load) <= 4
    assert warehouse.read("fct_rides").count() == 501


def test_external_bronze_read_prunes_date_partitions(spark, tmp_path):
    rides = [*(ride(f"old{i}", "2022-05-01") for i in range(500)), ride("newest")]
    rides_df = raw(spark, "raw_rides", *rides).selectExpr(
        "*", "date(started_at) AS started_on"
    )
    rides_df.write.parquet(
        str(tmp_path / "raw_rides.parquet"), partitionBy="started_on"
    )
    warehouse = Warehouse.scratch(spark, bronze_dir=str(tmp_path))
    run_models(warehouse, ["stg_rides", "stg_promotions"])
    assert count_scanned_rows(spark, lambda: run_models(warehouse, ["stg_rides"])) == 1
    assert warehouse.read("stg_rides").count() == 501
    assert spark.table(warehouse.sql_name("raw_rides")).count() == 501


@pytest.mark.parametrize("stopped_at", ["stg_payments", "fct_rides"])
def test_interrupted_build_succeeds_on_rerun(warehouse, monkeypatch, stopped_at):
    append_raw_tables(warehouse, **make_clean_tables())
    run_models(warehouse, EVENT_RELATIONS)
    append_paid_ride(warehouse, "r2", "2022-06-02")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.table(stopped_at), "commit", lambda batch: 1 / 0)
        build(warehouse, FIRST_RUN)
    assert warehouse.table(stopped_at).unused_folders()

    restarted = reopen_warehouse(warehouse)
    assert build(restarted, FIRST_RUN).succeeded
    for name in EVENT_RELATIONS:
        assert values(restarted.read(name), "ride_id") == ["R1", "R2"]
    assert restarted.read("dim_user").count() == 1


def test_catalog_stays_in_sync_across_overwrites_and_appends(spark, warehouse):
    write_methods = ["replace", "replace", "append", "append", "replace", "append"]
    for i, method in enumerate(write_methods):
        getattr(warehouse, method)("notes", spark.range(i, i + 1))
        assert values(spark.table(warehouse.sql_name("notes"))) == values(
            warehouse.read("notes")
        )


def test_environments_are_isolated(spark, tmp_path):
    dev = Warehouse(spark, " dev", str(tmp_path), catalog_prefix="twin_")
    prod = Warehouse(spark, "Pro", str(tmp_path), catalog_prefix="twin_")
    assert load_rides(dev, ride("a")) == ["A"]
    assert load_rides(prod, ride("b")) == ["B"]
    assert values(spark.table("twin_dev_gold_db__marts.fct_rides"), "ride_id") == ["A"]
    assert ParquetTable(spark, f"{tmp_path}/pro_silver_db/staging/stg_rides").exists()
    assert dev.destination("raw_rides") == Destination("DEV_BRONZE_DB", "RAW")
    assert prod.destination("notes") == Destination("PRO_OPS_DB", "PUBLIC")
    custom = Warehouse(
        spark, "dev", str(tmp_path), default=Destination(" sandbox", "mine ")
    )
    assert custom.destination("notes") == Destination("SANDBOX", "MINE")


@pytest.mark.parametrize("environment", ["", " ", "../pro", "a;b"])
def test_invalid_environment_name_raises(spark, tmp_path, environment):
    with pytest.raises(ValueError):
        Warehouse(spark, environment, str(tmp_path))


def test_view_reflects_new_files_in_external_bronze(spark, tmp_path):
    def append_bronze_ride(promo_code):
        ride_df = raw(spark, "raw_rides", ride(codigo_promo=promo_code))
        ride_df.write.parquet(str(tmp_path / "raw_rides.parquet"), mode="append")

    warehouse = Warehouse.scratch(spark, bronze_dir=str(tmp_path))
    append_bronze_ride("a")
    run_models(warehouse, with_upstream("dim_promotion"))
    append_bronze_ride("b")
    assert values(warehouse.read("stg_promotions"), "promo_code") == ["A", "B"]
    assert values(warehouse.read("dim_promotion"), "promo_code") == ["A"]


def test_external_bronze_is_read_only(spark, folders):
    with pytest.raises(ValueError, match="cannot be written"):
        append_raw_tables(
            Warehouse.scratch(spark, bronze_dir=folders["empty"]), raw_rides=[ride()]
        )


@pytest.mark.parametrize(
    ("whole_units", "expected"),
    [(False, ("2.50", "2.01", "0.15")), (True, ("2", "2", "0"))],
)
def test_amounts_keep_two_decimals_unless_whole_units_is_enabled(
    spark, whole_units, expected
):
    warehouse = Warehouse.scratch(spark, whole_units=whole_units)
    append_raw_tables(warehouse, **make_clean_tables())
    run_silver(warehouse)
    amount_columns = {
        "stg_payments": "net_price_usd",
        "stg_rides": "distance_km",
        "stg_bikes": "price_per_min_usd",
    }
    actual = [
        warehouse.read(name).first()[column] for name, column in amount_columns.items()
    ]
    assert actual == list(map(Decimal, expected))


def test_merge_rides_handles_out_of_order_and_replayed_batches(spark, warehouse):
    original_df = raw(spark, "raw_rides", ride("a"), ride("a"), ride(None))
    correction_df = raw(
        spark, "raw_rides", ride("A", loaded_at="2022-09-01", precio_neto_usd=None)
    )
    current_table, null_key_table = map(
        warehouse.table, ("current_rides", "rides_without_id")
    )
    for batch_id, batch_df in [
        ("correction", correction_df),
        ("original", original_df),
        ("original", original_df),
    ]:
        merge_rides(current_table, null_key_table, batch_df, batch_id)
    catalog_df = spark.table(warehouse.sql_name("current_rides"))
    assert values(catalog_df, "ride_id", "precio_neto_usd", "deliveries") == [
        ("A", None, 3)
    ]
    assert null_key_table.read().count() == 1


def test_routed_relation_is_registered_only_at_its_destination(spark):
    routes = {
        "stg_zones": Destination(schema=" geo"),
        "dim_station": Destination("maps"),
    }
    warehouse = Warehouse.scratch(spark, routes=routes)
    append_raw_tables(warehouse, raw_stations=[station()])
    run_models(warehouse, with_upstream("dim_station"))
    prefix = warehouse.catalog_prefix
    catalog_tables = {
        (database.name.removeprefix(prefix), table.name)
        for database in spark.catalog.listDatabases(f"{prefix}*")
        for table in spark.catalog.listTables(database.name, "stg*|dim*")
    }
    assert catalog_tables == {
        ("dev_silver_db__geo", "stg_zones"),
        ("dev_silver_db__staging", "stg_stations"),
        ("maps__marts", "dim_station"),
    }
    assert values(warehouse.read("dim_station"), "zone_name") == ["CENTRO"]


def test_zone_ids_stay_stable_after_sort_order_change_and_restart(spark, warehouse):
    def rebuild_zone_ids(instance, zone_names, **options):
        instance.replace(
            "raw_stations",
            raw(spark, "raw_stations", *(station(1, name) for name in zone_names)),
        )
        run_models(instance, with_upstream("dim_station"), **options)
        return dict(values(instance.read("dim_station"), "zone_name", "zone_id"))

    assert rebuild_zone_ids(warehouse, "zm", stable_zone_keys=True) == {"M": 1, "Z": 2}
    assert rebuild_zone_ids(warehouse, "az", stable_zone_keys=True) == {"A": 3, "Z": 2}
    assert rebuild_zone_ids(reopen_warehouse(warehouse), "amz") == {
        "A": 3,
        "M": 1,
        "Z": 2,
    }


def test_compaction_merges_files_atomically(warehouse, monkeypatch):
    load_rides(warehouse, ride("a"), ride("b", None))
    load_rides(warehouse, ride("c", "2022-06-02"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.table("fct_rides"), "commit", lambda batch: 1 / 0)
        compact_tables(warehouse, ["fct_rides"])
    assert len(warehouse.read("fct_rides").inputFiles()) == 2
    assert len(compact_tables(warehouse, ["fct_rides"])) == 3
    assert len(warehouse.read("fct_rides").inputFiles()) == 1
    assert load_rides(warehouse, ride("late"), ride("d", "2022-06-03")) == [
        "A",
        "B",
        "C",
        "D",
    ]
    assert warehouse.spark.table(warehouse.sql_name("fct_rides")).count() == 4


def test_erasure_nulls_pii_in_every_table_and_preserves_other_columns(spark, warehouse):
    user_ids = ("gone", "twice", "twice", "stays")
    append_raw_tables(
        warehouse,
        raw_users=map(user, user_ids),
        raw_memberships=map(membership, set(user_ids)),
    )
    build_selection(
        warehouse,
        select_relations("dim_user", upstream=True),
        FIRST_RUN,
        stop_on_error=False,
    )
    tables = {
        name: columns for name, columns in PII_COLUMNS.items() if name != "user_exports"
    }
    non_pii_before = {
        name: values(warehouse.read(name).drop(*tables[name])) for name in tables
    }
    for _ in range(2):
        superseded_folders = erase_accounts(
            warehouse, raw(spark, "raw_users", user("Gone"), user("twice"))
        )
        for name, pii_columns in tables.items():
            df = warehouse.read(name)
            assert values(df.drop(*pii_columns)) == non_pii_before[name]
            ids_with_pii = values(df.dropna("all", subset=pii_columns), "user_id")
            assert [user_id.lower() for user_id in ids_with_pii] == ["stays"] * (
                name != "rejected_members"
            )
            assert any(f"/{name}/00000001." in folder for folder in superseded_folders)


def test_selects_models_by_lineage():
    assert with_upstream("dim_station") == ["stg_zones", "stg_stations", "dim_station"]
    assert with_downstream("raw_payments") == ["stg_payments", "fct_payments"]
