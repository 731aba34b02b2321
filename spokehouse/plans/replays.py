"""Replay the ingestion history of a data directory.

Rides and payments record their Bronze ingestion time, so a schedule of runs can be simulated
retroactively: each run reads the rows loaded before its cutoff, and the final run reads all rows.
These functions run the replays in a scratch warehouse and report the resulting table state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import round_decimal
from spokehouse.functions.clock import truncate_to_month, time_literal
from spokehouse.functions.measures import total
from spokehouse.members.exports import get_export_times
from spokehouse.models.registry import (
    MODELS,
    DataFolder,
    select_relations,
    with_upstream,
)
from spokehouse.models.silver import ZONE_COLUMNS, clean_stations
from spokehouse.operators.projection import surrogate_key, union_all
from spokehouse.plans import maintenance
from spokehouse.plans.bronze import load_ride_lines
from spokehouse.plans.build import build, build_selection, read_check_results
from spokehouse.plans.keyed import merge_rides
from spokehouse.plans.layers import (
    filter_by_arrival_time,
    recover_late_events,
    run_models,
)
from spokehouse.plans.queries import DEFAULT_RUN_AT
from spokehouse.plans.snapshot import run_snapshot, snapshot_exports
from spokehouse.plans.warehouse import ZONE_KEYS_TABLE, Warehouse
from spokehouse.quality.checks import RELATIONSHIPS, WARN
from spokehouse.session import run_concurrently
from spokehouse.sources.schemas import BRONZE_SCHEMAS
from spokehouse.sources.scratch import literal_table, materialize

MIDYEAR = datetime(2022, 7, 1)
NEW_YEAR = datetime(2023, 1, 1)
DEFAULT_CUTOFFS = (MIDYEAR, NEW_YEAR)

FEEDS = ("rides", "payments")
RAW_EVENTS = tuple(f"raw_{feed}" for feed in FEEDS)
SILVER_EVENTS = tuple(f"stg_{feed}" for feed in FEEDS)
FACTS = tuple(f"fct_{feed}" for feed in FEEDS)
FEED_MEASURES = {
    "rides": ("ride_id", "distance_km"),
    "payments": ("payment_id", "net_price_usd"),
}


def replay_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    facts: Sequence[str],
    cutoffs: Sequence[datetime],
) -> Warehouse:
    """Return a scratch warehouse after one incremental run per cutoff and a final unbounded run."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    for cutoff in (*cutoffs, None):
        run_models(warehouse, with_upstream(*facts), loaded_before=cutoff)
    return warehouse


def fct_rides(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Load the ride fact incrementally, appending only rides that start after the watermark."""
    return replay_incremental_runs(spark, data_dir, ["fct_rides"], cutoffs).read(
        "fct_rides"
    )


def fct_payments(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Load the payment fact incrementally, appending only payments after the watermark date."""
    return replay_incremental_runs(spark, data_dir, ["fct_payments"], cutoffs).read(
        "fct_payments"
    )


def gold_catch_up(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
    missed_run: int = 2,
) -> DataFrame:
    """Report how Gold lags Silver after a missed run and catches up in the next run."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    run_stats = []
    for run_no, cutoff in enumerate((*cutoffs, None), start=1):
        run_models(warehouse, SILVER_EVENTS, loaded_before=cutoff)
        if run_no != missed_run:
            run_models(warehouse, FACTS)
        table_stats = _get_table_stats(warehouse, (*SILVER_EVENTS, *FACTS))
        for feed in FEEDS:
            silver = table_stats[f"stg_{feed}"]
            gold = table_stats[f"fct_{feed}"]
            run_stats.append(
                (run_no, feed, silver.rows, gold.rows, silver.mark, gold.mark)
            )
    return literal_table(
        spark,
        run_stats,
        "run_no long, feed string, silver_rows long, gold_rows long, "
        "silver_mark timestamp_ntz, gold_mark timestamp_ntz",
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return monthly counts of skipped events recovered by a full refresh."""
    warehouse = replay_incremental_runs(spark, data_dir, FACTS, cutoffs)
    before_df = _read_fact_months(warehouse)
    run_models(warehouse, with_upstream(*FACTS), full_refresh=True)
    return _count_recovered_rows(before_df, _read_fact_months(warehouse))


def late_event_recovery(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
    look_back: timedelta = timedelta(days=120),
) -> DataFrame:
    """Return monthly counts of late-arriving events recovered by an append-only look-back."""
    warehouse = replay_incremental_runs(spark, data_dir, FACTS, cutoffs)
    before_df = _read_fact_months(warehouse)
    recover_late_events(warehouse, look_back)
    return _count_recovered_rows(before_df, _read_fact_months(warehouse))


def warehouse_incremental_build(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Build up to the cutoff, ingest the remaining events, and build twice more, a day apart."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = (*SILVER_EVENTS, *FACTS, "dim_user")
    _load_bronze(data, warehouse, BRONZE_SCHEMAS, before=cutoff)
    run_stats = []
    prev_counts = dict.fromkeys(tables, 0)
    for run_no in (1, 2, 3):
        if run_no == 2:
            _load_bronze(data, warehouse, RAW_EVENTS, since=cutoff)
        run_at = DEFAULT_RUN_AT + timedelta(days=run_no - 1)
        build(warehouse, run_at, stop_on_error=False)
        warnings = _count_calendar_warnings(warehouse, run_at)
        for name, (count, watermark) in _get_table_stats(warehouse, tables).items():
            run_stats.append(
                (
                    run_no,
                    name,
                    count - prev_counts[name],
                    count,
                    watermark,
                    warnings.get(name),
                )
            )
            prev_counts[name] = count
    return literal_table(
        spark,
        run_stats,
        "run_no long, relation string, rows_added long, row_count long, mark timestamp_ntz, "
        "calendar_warnings long",
    )


def warehouse_selected_build(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Run a full build, ingest later events, then run three selective builds with quality gates."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _load_bronze(data, warehouse, BRONZE_SCHEMAS, before=cutoff)
    build(warehouse, DEFAULT_RUN_AT, stop_on_error=False)
    _load_bronze(data, warehouse, RAW_EVENTS, since=cutoff)
    runs = [
        (select_relations("stg_rides", downstream=True), {}),
        (select_relations("silver", "gold"), {}),
        (select_relations("fct_rides", upstream=True), {"*": WARN}),
    ]
    run_stats = []
    for run_no, (relations, severities) in enumerate(runs, start=1):
        run_at = DEFAULT_RUN_AT + timedelta(days=run_no)
        gates = build_selection(
            warehouse, relations, run_at, severities=severities
        ).gates
        results = {name: (gate.outcome, *astuple(gate)) for name, gate in gates.items()}
        counts = run_concurrently(
            spark, lambda name: warehouse.read(name).count(), relations
        )
        for name, count in zip(relations, counts, strict=True):
            run_stats.append(
                (run_no, name, *results.get(name, ("skipped", 0, 0, 0)), count)
            )
    return literal_table(
        spark,
        run_stats,
        "run_no long, relation string, outcome string, passed long, warned long, errored long, "
        "row_count long",
    )


def warehouse_compaction(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compact the event tables before the last run, and show that only the file layout changes."""
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    tables = (*SILVER_EVENTS, *FACTS)

    def summarize_table(name: str, stage: str) -> DataFrame:
        df, (key_col, measure_col) = (
            warehouse.read(name),
            FEED_MEASURES[name.partition("_")[2]],
        )
        return df.agg(
            F.lit(name).alias("relation"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("key_count"),
            F.max(MODELS[name].cursor).cast("timestamp_ntz").alias("mark"),
            total(measure_col).alias("total"),
            F.lit(len(df.inputFiles())).cast("long").alias("data_files"),
        )

    for cutoff in cutoffs:
        run_models(warehouse, tables, loaded_before=cutoff)
    summaries = [summarize_table(name, "before") for name in tables]
    maintenance.compact_tables(warehouse, tables)
    summaries += [summarize_table(name, "after") for name in tables]
    run_models(warehouse, tables)
    return union_all([*summaries, *(summarize_table(name, "final") for name in tables)])


def stable_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stations for each export, comparing stable zone ids with recomputed surrogate keys."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    exports = data.read("station_exports")
    key_table = warehouse.table(ZONE_KEYS_TABLE)
    export_times = map(time_literal, get_export_times(exports))
    snapshots = [exports.filter(F.col("exported_at") == ts) for ts in export_times]
    zone = F.struct(*ZONE_COLUMNS).alias("zone")
    builds = []
    for build_no, stations in enumerate(
        [*snapshots, data.read("raw_stations")], start=1
    ):
        warehouse.replace("raw_stations", stations.drop("exported_at"))
        run_models(warehouse, with_upstream("dim_station"), stable_zone_keys=True)
        stable_keys = union_all(
            key_table.read_batch(batch).selectExpr(
                "*", f"{batch.number}L AS first_build_no"
            )
            for batch in key_table.batches()
        ).selectExpr(f"{build_no}L AS build_no", "*")
        active_zones = (
            clean_stations(stations)
            .groupBy(*ZONE_COLUMNS)
            .agg(F.count("*").alias("station_rows"))
            .select(
                zone,
                "station_rows",
                F.expr(surrogate_key(list(ZONE_COLUMNS))).alias("plain_zone_id"),
            )
        )
        builds.append(
            stable_keys.select("*", zone)
            .join(active_zones, "zone", "left")
            .drop("zone")
        )
    return union_all(builds).fillna({"station_rows": 0})


def environment_publish(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDYEAR
) -> DataFrame:
    """Build DEV from events loaded before the cutoff and PRO from all events, under one root."""
    data = DataFolder(spark, data_dir)
    dev = Warehouse.scratch(spark, " dev")
    pro = Warehouse(spark, "Pro", dev.root, catalog_prefix=dev.catalog_prefix)
    cutoffs = {dev: cutoff, pro: None}

    def build_environment(warehouse: Warehouse) -> None:
        _load_bronze(data, warehouse, RAW_EVENTS, before=cutoffs[warehouse])
        run_models(warehouse, with_upstream(*FACTS))

    run_concurrently(spark, build_environment, cutoffs)
    return literal_table(
        spark,
        [
            (*astuple(warehouse.destination(name)), name, stats.rows)
            for warehouse in cutoffs
            for name, stats in _get_table_stats(
                warehouse, (*RAW_EVENTS, *SILVER_EVENTS, *FACTS)
            ).items()
        ],
        "database_name string, schema_name string, relation string, row_count long",
    )


def view_and_table_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDYEAR
) -> DataFrame:
    """Show that the promotion view reflects Bronze immediately, while the table needs a rebuild."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    relations = with_upstream("dim_promotion")

    def snapshot_relations(stage: str) -> DataFrame:
        labelled_dfs = (
            warehouse.read(name).select(
                F.lit(stage).alias("stage"), F.lit(name).alias("relation"), "*"
            )
            for name in relations
        )
        return materialize(union_all(labelled_dfs))

    _load_bronze(data, warehouse, ["raw_rides"], before=cutoff)
    run_models(warehouse, relations)
    after_publish_df = snapshot_relations("published")
    _load_bronze(data, warehouse, ["raw_rides"], since=cutoff)
    after_ingest_df = snapshot_relations("arrived")
    run_models(warehouse, ["dim_promotion"])
    return union_all([after_publish_df, after_ingest_df, snapshot_relations("rebuilt")])


def csv_to_gold_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly landed ride CSV lines through Bronze and Silver into an existing ride fact."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _load_bronze(data, warehouse, ["raw_rides"])
    run_models(warehouse, with_upstream("fct_rides"))
    load_ride_lines(warehouse, data.read("ride_csv_lines"), loaded_at=datetime.now())
    run_models(warehouse, with_upstream("fct_rides"))
    fact_table = warehouse.table("fct_rides")
    rides = union_all(
        fact_table.read_batch(batch).withColumn("is_new", F.lit(batch.number > 1))
        for batch in fact_table.batches()
    )
    return rides.groupBy("start_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_new").alias("rows_added"),
        F.sum("ride_length_mins").alias("total_minutes"),
        total("distance_km").alias("total_km"),
    )


def rides_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Upsert each batch of rides into a table with one row per ride."""
    raw_rides = DataFolder(spark, data_dir).read("raw_rides")
    target, quarantine = map(
        Warehouse.scratch(spark).table, ("current_rides", "rides_without_id")
    )
    for batch_no, (since, before) in enumerate(
        pairwise((None, *cutoffs, None)), start=1
    ):
        merge_rides(
            target,
            quarantine,
            filter_by_arrival_time(raw_rides, since, before),
            f"delivery-{batch_no}",
        )
    return target.read().selectExpr(
        "ride_id",
        "started_at",
        "loaded_at",
        f"{round_decimal('distancia_km')} AS distance_km",
        f"{round_decimal('precio_neto_usd')} AS net_price_usd",
        "deliveries",
    )


def dim_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every archived account export, oldest first, into the stored user history."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    users = data.read("user_exports")
    memberships = data.read("membership_exports")
    export_times = get_export_times(users) or [DEFAULT_RUN_AT]
    snapshot_exports(warehouse, users, memberships, export_times, commit_each=True)
    return warehouse.read("dim_user")


def dim_user(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Backfill the user history from exports before `as_of`, then snapshot the current accounts."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, bronze_dir=data_dir)
    users = data.read("user_exports")
    memberships = data.read("membership_exports")
    if backfill_times := [ts for ts in get_export_times(users) if ts < as_of]:
        snapshot_exports(warehouse, users, memberships, backfill_times)
    run_models(warehouse, ["stg_users", "stg_memberships"])
    run_snapshot(warehouse, as_of)
    return warehouse.read("dim_user")


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts' PII from the user history and exports, and report remaining PII."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    users = data.read("user_exports")
    memberships = data.read("membership_exports")
    warehouse.replace("user_exports", users)
    snapshot_exports(
        warehouse, users, memberships, get_export_times(users) or [DEFAULT_RUN_AT]
    )
    closed_accounts = materialize(
        maintenance.find_closed_accounts(users, data.read("raw_users"))
    )
    maintenance.erase_accounts(warehouse, closed_accounts)

    def audit_pii(name: str, recorded_at_expr: str, valid_to_expr: str) -> DataFrame:
        pii_cols = ", ".join(maintenance.PII_COLUMNS[name])
        return maintenance.flag_erased(
            warehouse.read(name), closed_accounts
        ).selectExpr(
            f"'{name}' AS relation",
            "upper(user_id) AS user_id",
            f"{recorded_at_expr} AS recorded_at",
            f"{valid_to_expr} AS valid_to",
            "is_erased",
            f"bigint(size(array_compact(array({pii_cols})))) AS personal_values",
        )

    history_audit = audit_pii("dim_user", "valid_from", "valid_to")
    return history_audit.union(audit_pii("user_exports", "exported_at", "NULL"))


def _load_bronze(
    data: DataFolder,
    warehouse: Warehouse,
    tables: Iterable[str],
    **period: datetime | None,
) -> None:
    """Append raw tables to Bronze, filtering event feeds to the rows loaded in `period`."""

    def load_table(name: str) -> None:
        df = data.read(name)
        warehouse.append(
            name, filter_by_arrival_time(df, **period) if name in RAW_EVENTS else df
        )

    run_concurrently(warehouse.spark, load_table, tables)


def _get_table_stats(warehouse: Warehouse, names: Sequence[str]) -> dict[str, Row]:
    """Return each table's row count (`rows`) and, if incremental, its watermark (`mark`)."""

    def compute_stats(name: str) -> Row:
        watermark = F.max(MODELS[name].cursor) if name in MODELS else F.lit(None)
        agg_exprs = F.count("*").alias("rows"), watermark.cast("timestamp_ntz").alias(
            "mark"
        )
        return warehouse.read(name).agg(*agg_exprs).first()

    return dict(
        zip(names, run_concurrently(warehouse.spark, compute_stats, names), strict=True)
    )


def _read_fact_months(warehouse: Warehouse) -> DataFrame:
    """Return the `relation` and `month` of every row currently in the fact tables."""
    return union_all(
        warehouse.read(fact).select(
            F.lit(fact).alias("relation"),
            truncate_to_month(MODELS[fact].cursor).alias("month"),
        )
        for fact in FACTS
    )


def _count_recovered_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return (
        before_df.withColumn("is_after", F.lit(False))
        .unionByName(after_df.withColumn("is_after", F.lit(True)))
        .groupBy("relation", "month")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )
        .withColumn("rows_recovered", F.col("rows_after") - F.col("rows_before"))
    )


def _count_calendar_warnings(warehouse: Warehouse, run_at: datetime) -> dict[str, int]:
    results = read_check_results(warehouse).filter(
        (F.col("run_at") == time_literal(run_at))
        & (F.col("column_name") == "start_date")
        & (F.col("kind") == RELATIONSHIPS)
    )
    return dict(results.select("table_name", "failures").collect())
