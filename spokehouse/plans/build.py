"""Build orchestration: validate Bronze, then write and validate Silver and Gold in turn.

Each layer is fully written before validation because its foreign keys are circular: users and
memberships reference each other, as do rides and payments.

Every step commits independently and is idempotent, so an interrupted build can be rerun.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import time_literal
from spokehouse.models.registry import LINEAGE, MODELS
from spokehouse.operators.projection import union_all
from spokehouse.plans.id_counts import running_counts
from spokehouse.plans.layers import run_marts, run_models, run_silver
from spokehouse.plans.snapshot import is_snapshot_due, run_snapshot
from spokehouse.plans.warehouse import Warehouse, get_layer
from spokehouse.quality.checks import (
    ERROR,
    Check,
    GateResult,
    evaluate_quality_gate,
    quality_report,
)
from spokehouse.quality.recent import filter_loaded_since, recent_quality_report
from spokehouse.quality.suites import SUITES, get_suites_with_severities
from spokehouse.session import background, run_concurrently
from spokehouse.sources.tables import TableNotFoundError


@dataclass(frozen=True)
class BuildResult:
    """Quality gate results for each layer or relation checked, plus the `skipped` relations."""

    gates: Mapping[str, GateResult]
    skipped: Collection[str] = ()

    @property
    def succeeded(self) -> bool:
        """True if no error-severity check failed."""
        return all(gate.outcome != ERROR for gate in self.gates.values())


def build(
    warehouse: Warehouse,
    run_at: datetime,
    *,
    stop_on_error: bool = True,
    severities: Mapping[str, str] | None = None,
    check_since: date | None = None,
    **options,
) -> BuildResult:
    """Update all 18 relations from Bronze and record the result of every check.

    Args:
        run_at: Timestamp of the user snapshot. Reuse it when retrying an interrupted build.
        stop_on_error: Skip downstream layers when an error-severity check fails.
        severities: Severity overrides by check name pattern, such as `{"raw_*": "warn"}`.
        check_since: Check only the rides and payments loaded on or after this date.
        options: Passed to `run_models`. A full refresh never rebuilds the user history.
    """
    suites = get_suites_with_severities(severities or {})
    gate_futures = {}
    jobs_by_layer = {
        "bronze": [],
        "silver": [lambda: run_silver(warehouse, **options)],
        "gold": [lambda: run_marts(warehouse, **options)],
    }
    if is_snapshot_due(warehouse, run_at):
        jobs_by_layer["gold"].append(lambda: run_snapshot(warehouse, run_at))
    # Unless stop_on_error is set, a layer's checks run while the next layer is being written.
    with background(warehouse.spark) as submit:
        for layer, jobs in jobs_by_layer.items():
            run_concurrently(warehouse.spark, lambda job: job(), jobs)
            gate_futures[layer] = submit(
                run_checks, warehouse, layer, suites[layer], run_at, check_since
            )
            if stop_on_error and gate_futures[layer].result().outcome == ERROR:
                break
    return BuildResult(
        {layer: future.result() for layer, future in gate_futures.items()}
    )


def build_selection(
    warehouse: Warehouse,
    relations: Collection[str],
    run_at: datetime,
    *,
    stop_on_error: bool = True,
    severities: Mapping[str, str] | None = None,
    check_since: date | None = None,
    **options,
) -> BuildResult:
    """Build and validate only the given relations, such as those from `select_relations`.

    Each relation has its own quality gate. Relations downstream of a failed or skipped one are
    skipped and, like unselected relations, left unchanged. Bronze is not validated, and any
    unselected table referenced by a foreign key must already exist. Options are as for `build`.
    """
    if unknown := set(relations) - set(LINEAGE):
        raise ValueError(f"Unknown relations: {', '.join(sorted(unknown))}")
    suites = get_suites_with_severities(severities or {})
    checks_by_relation = {
        r: [c for c in suites[get_layer(r)] if c.table == r] for r in relations
    }
    parent_tables = {
        r: {c.parent[0] for c in checks_by_relation[r] if c.parent} for r in relations
    }
    should_snapshot = "dim_user" in relations and is_snapshot_due(warehouse, run_at)
    unwritten, unchecked, skipped, gates = set(relations), set(), set(), {}
    while unwritten or unchecked:
        failed = {
            name
            for name, gate in gates.items()
            if stop_on_error and gate.outcome == ERROR
        }
        candidates = {
            name
            for name in unwritten
            if (unwritten | unchecked).isdisjoint(LINEAGE[name])
        }
        runnable = {
            name for name in candidates if (failed | skipped).isdisjoint(LINEAGE[name])
        }
        run_models(warehouse, runnable & MODELS.keys(), **options)
        if should_snapshot and "dim_user" in runnable:
            run_snapshot(warehouse, run_at)
        unwritten, unchecked, skipped = (
            unwritten - candidates,
            unchecked | runnable,
            skipped | candidates - runnable,
        )
        # Defer foreign key checks until the referenced table has no pending write in this run.
        ready_to_check = {
            name for name in unchecked if unwritten.isdisjoint(parent_tables[name])
        }
        for layer in suites:
            names = [name for name in ready_to_check if get_layer(name) == layer]
            checks = [check for name in names for check in checks_by_relation[name]]
            results = (
                checks
                and _run_and_record_checks(
                    warehouse, layer, checks, run_at, check_since
                ).collect()
            )
            gates |= {
                n: GateResult.of(r.status for r in results if r.table_name == n)
                for n in names
            }
        unchecked -= ready_to_check
    return BuildResult(
        {name: gates[name] for name in LINEAGE if name in gates}, sorted(skipped)
    )


def run_checks(
    warehouse: Warehouse,
    layer: str,
    checks: Sequence[Check],
    run_at: datetime,
    since: date | None = None,
) -> GateResult:
    """Run and record a layer's checks, optionally only for events loaded on or after `since`."""
    return evaluate_quality_gate(
        _run_and_record_checks(warehouse, layer, checks, run_at, since)
    )


def read_check_results(warehouse: Warehouse) -> DataFrame:
    """Read all recorded check results, including their `run_at` and `layer`."""
    tables = [warehouse.table(_results_table_name(layer)) for layer in SUITES]
    layer_results = [table.read() for table in tables if table.exists()]
    if not layer_results:
        raise TableNotFoundError(
            f"No check has been run in {warehouse.environment} yet."
        )
    return union_all(layer_results)


def _run_and_record_checks(
    warehouse: Warehouse,
    layer: str,
    checks: Sequence[Check],
    run_at: datetime,
    since: date | None,
) -> DataFrame:
    def read_recent(name: str) -> DataFrame:
        if get_layer(name) == "bronze":
            return filter_loaded_since(warehouse.read(name), since)
        return warehouse.table(name).written_since(since)

    results_table = warehouse.table(_results_table_name(layer))
    if since:
        report = recent_quality_report(warehouse.read, read_recent, checks)
    else:
        count_ids = partial(
            running_counts, warehouse, f"{results_table.path}/_id_counts"
        )
        report = quality_report(warehouse.read, checks, count_ids)
    results = report.select(
        time_literal(run_at).alias("run_at"),
        F.lit(layer).alias("layer"),
        "*",
        F.lit(since).cast("date").alias("events_since"),
    )
    return results_table.read_batch(results_table.append(results))


def _results_table_name(layer: str) -> str:
    return f"{layer}_check_results"
