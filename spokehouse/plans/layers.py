"""Model execution: publish views, overwrite tables and append new events."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import truncate_to_day, time_literal
from spokehouse.models.registry import (
    INCREMENTAL,
    MART_MODELS,
    MODELS,
    SILVER_MODELS,
    VIEW,
)
from spokehouse.models.silver import new_zone_keys_query, zones_view
from spokehouse.operators.incremental import get_high_water_mark, find_skipped_rows
from spokehouse.operators.joins import fits_broadcast
from spokehouse.operators.sieve import build_bloom_filter, apply_bloom_filter
from spokehouse.plans.warehouse import ZONE_KEYS_TABLE, Warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize


def filter_by_arrival_time(
    df: DataFrame,
    since: datetime | None = None,
    before: datetime | None = None,
    timestamp_col: str = "loaded_at",
) -> DataFrame:
    """Return rows that arrived between `since` (inclusive) and `before` (exclusive)."""
    if since:
        df = df.filter(F.col(timestamp_col) >= time_literal(since))
    return df.filter(F.col(timestamp_col) < time_literal(before)) if before else df


def run_models(
    warehouse: Warehouse,
    names: Collection[str],
    *,
    full_refresh: bool = False,
    loaded_before: datetime | None = None,
    stable_zone_keys: bool = False,
) -> None:
    """Run the named models, Silver before Gold. Unselected models are read but not rebuilt.

    Args:
        full_refresh: Rebuild incremental tables from all their input instead of appending.
        loaded_before: Ignore rides and payments loaded into Bronze at or after this time, so
            that both feeds are read as of the same point in time while ingestion continues.
        stable_zone_keys: Preserve zone ids in this and later runs instead of renumbering by name.
    """
    if unknown := set(names) - set(MODELS):
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")

    def write_model(name: str) -> None:
        if MODELS[name].kind == INCREMENTAL and not full_refresh:
            high_water_mark = get_high_water_mark(
                warehouse.table(name), MODELS[name].cursor
            )
            cursor_filter = None if high_water_mark.is_empty else high_water_mark.admits
            new_rows = _get_candidate_rows(
                warehouse, name, loaded_before, high_water_mark.latest, cursor_filter
            )
            warehouse.append(name, cluster_by_day(name, new_rows))
        else:
            warehouse.replace(
                name,
                cluster_by_day(
                    name, _get_candidate_rows(warehouse, name, loaded_before)
                ),
            )

    if "stg_zones" in names and (stable_zone_keys or warehouse.stores(ZONE_KEYS_TABLE)):
        _assign_zone_keys(warehouse)
    for layer in (SILVER_MODELS, MART_MODELS):
        selected = [name for name in layer if name in names]
        for name in selected:
            if MODELS[name].kind == VIEW:
                warehouse.publish_view(name)
        # Materialized models in a layer never depend on each other, so they can run concurrently.
        run_concurrently(
            warehouse.spark,
            write_model,
            [n for n in selected if MODELS[n].kind != VIEW],
        )


def run_silver(warehouse: Warehouse, **options) -> None:
    """Build the ten Silver relations from Bronze. `options` are passed to `run_models`."""
    run_models(warehouse, SILVER_MODELS, **options)


def run_marts(warehouse: Warehouse, **options) -> None:
    """Build five dimension tables and two fact tables from Silver. Excludes `dim_user`."""
    run_models(warehouse, MART_MODELS, **options)


def recover_late_events(warehouse: Warehouse, look_back: timedelta) -> None:
    """Backfill skipped late or tied events within `look_back` of each table's high-water mark.

    The cost scales with the data in the lookback window; a full refresh rewrites all history.
    """

    def backfill_model(name: str) -> None:
        high_water_mark = get_high_water_mark(
            warehouse.table(name), MODELS[name].cursor
        )
        lookback_filter = partial(high_water_mark.covers, look_back=look_back)
        after = (
            high_water_mark.latest
            and high_water_mark.latest - look_back - timedelta(days=1)
        )
        candidate_rows = _get_candidate_rows(
            warehouse, name, after=after, wanted=lookback_filter
        )
        existing_rows = (
            candidate_rows if high_water_mark.is_empty else warehouse.read(name, after)
        )
        skipped_rows = find_skipped_rows(
            candidate_rows, existing_rows, lookback_filter(MODELS[name].cursor)
        )
        warehouse.append(name, cluster_by_day(name, skipped_rows))

    for layer in (SILVER_MODELS, MART_MODELS):
        run_concurrently(
            warehouse.spark,
            backfill_model,
            [n for n in layer if layer[n].kind == INCREMENTAL],
        )


def cluster_by_day(name: str, df: DataFrame) -> DataFrame:
    """Cluster a Gold fact table by day so that date range queries can skip row groups.

    Unlike a repartition, a rebalance splits skewed partitions and coalesces small ones, producing
    evenly sized files.
    """
    cursor = MART_MODELS[name].cursor if name in MART_MODELS else None
    if cursor is None:
        return df
    rebalanced = (
        df.withColumn("_day", truncate_to_day(cursor))
        .hint("rebalance", "_day")
        .drop("_day")
    )
    return rebalanced.sortWithinPartitions(cursor)


def _get_candidate_rows(
    warehouse: Warehouse,
    name: str,
    loaded_before: datetime | None = None,
    after: date | None = None,
    wanted: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Compute a model's rows, optionally filtered by the cursor predicate `wanted`.

    `after` prunes the input, so `wanted` must only match cursor values later than `after`.
    """
    model = MODELS[name]
    feed, *other_inputs = (
        (
            filter_by_arrival_time(df, before=loaded_before)
            if "loaded_at" in df.columns
            else df
        )
        for df in (
            warehouse.read(model.inputs[0], after),
            *map(warehouse.read, model.inputs[1:]),
        )
    )
    if wanted and model.feed_cursor:
        # Spark estimates a filtered scan at the full table size. Materializing the filtered rows
        # lets it tell whether they can be broadcast, which avoids shuffling the other join side.
        feed = materialize(feed.filter(wanted(model.feed_cursor)))
        if model.join_key and not fits_broadcast(feed):
            join_key = F.expr(model.join_key)
            other_inputs = [
                apply_bloom_filter(other, join_key, build_bloom_filter(feed, join_key))
                for other in other_inputs
            ]
    result = model.definition(warehouse.whole_units)(feed, *other_inputs)
    return result.filter(wanted(model.cursor)) if wanted else result


def _assign_zone_keys(warehouse: Warehouse) -> None:
    tables = {"stations": warehouse.read("raw_stations")}
    query = zones_view("{stations}")
    if warehouse.stores(ZONE_KEYS_TABLE):
        tables["keys"] = warehouse.read(ZONE_KEYS_TABLE)
        query = new_zone_keys_query("{stations}", "{keys}")
    warehouse.append(ZONE_KEYS_TABLE, warehouse.spark.sql(query, **tables))
