"""Load, check and query the warehouse. The exit status is 1 if an error check failed."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from spokehouse.jobs import discover_jobs, get_job_options, parse_options
from spokehouse.models import registry
from spokehouse.plans import bronze, layers, maintenance
from spokehouse.plans.build import BuildResult, build, build_selection, run_checks
from spokehouse.plans.snapshot import run_snapshot
from spokehouse.plans.warehouse import Destination, Warehouse
from spokehouse.quality.checks import WARN, evaluate_quality_gate
from spokehouse.quality.freshness import EVENT_TIME_COLUMNS, check_freshness
from spokehouse.quality.suites import SUITES, get_suites_with_severities
from spokehouse.reports.gold import GOLD_REPORTS, publish_reports
from spokehouse.session import build_session
from spokehouse.sources.csv_files import read_lines
from spokehouse.sources.schemas import BRONZE_SCHEMAS
from spokehouse.sources.tables import DEFAULT_FILE_BYTES, ParquetTable
from spokehouse.streaming import accounts, payments, rides
from spokehouse.streaming.runner import StreamJob, read_arrivals, read_arrived
from spokehouse.streaming.warehouse import ingest_rides

CHECKED_TABLES = sorted({check.table for suite in SUITES.values() for check in suite})
STREAMS = (
    "stg_rides",
    "fct_rides",
    "first_arrivals",
    "station_demand",
    "load_quality",
    "stg_matched_payments",
    "payment_statuses",
    "dim_user",
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _create_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        args.environment,
        args.root,
        bronze_dir=args.bronze_dir,
        whole_units=args.whole_units,
        routes=dict(args.route),
    )


def _route(text: str) -> tuple[str, Destination]:
    relation, place = text.split("=")
    return relation, Destination(*place.split("."))


def _get_load_options(args: Namespace) -> dict[str, object]:
    return {
        key: vars(args)[key]
        for key in ("full_refresh", "loaded_before", "stable_zone_keys")
    }


def _resolve_selection(args: Namespace, choices: Sequence[str]) -> list[str]:
    return registry.select_relations(
        *choices, upstream=args.upstream, downstream=args.downstream
    )


def _report_result(result: BuildResult) -> int:
    for layer, gate in result.gates.items():
        counts = f"{gate.passed} passed, {gate.warned} warned, {gate.errored} errored"
        print(f"{layer}: {gate.outcome} ({counts})")
    for name in result.skipped:
        print(f"{name}: skipped")
    return 0 if result.succeeded else 1


def _land(args: Namespace) -> None:
    """Replace Bronze tables with folders of CSV files."""
    bronze.land_sources(_create_warehouse(args), args.folder, args.tables)


def _load_rides(args: Namespace) -> None:
    """Append new ride CSV files to Bronze, setting unreadable lines aside."""
    warehouse = _create_warehouse(args)
    bronze.load_ride_lines(
        warehouse, read_lines(warehouse.spark, args.folder), args.run_at
    )


def _build(args: Namespace) -> int:
    """Build and check every layer, or only selected relations, and snapshot the users."""
    options = {
        "stop_on_error": not args.keep_going,
        "severities": dict.fromkeys(args.warn, WARN),
        "check_since": args.check_since,
        **_get_load_options(args),
    }
    if args.select:
        relations = _resolve_selection(args, args.select)
        return _report_result(
            build_selection(_create_warehouse(args), relations, args.run_at, **options)
        )
    return _report_result(build(_create_warehouse(args), args.run_at, **options))


def _run(args: Namespace) -> None:
    """Run chosen models, without checks."""
    models = registry.MODELS.keys() & _resolve_selection(args, args.models)
    layers.run_models(_create_warehouse(args), models, **_get_load_options(args))


def _recover(args: Namespace) -> None:
    """Append the late and tied events that recent runs skipped."""
    layers.recover_late_events(_create_warehouse(args), timedelta(days=args.days))


def _snapshot(args: Namespace) -> None:
    """Merge the Silver users and memberships into dim_user."""
    run_snapshot(_create_warehouse(args), args.run_at)


def _check(args: Namespace) -> int:
    """Run and record the checks of chosen layers or tables."""
    chosen = {
        *args.targets,
        *(registry.with_downstream(*args.targets) if args.downstream else []),
    }
    warehouse, gates = _create_warehouse(args), {}
    for layer, suite in get_suites_with_severities(
        dict.fromkeys(args.warn, WARN)
    ).items():
        if checks := [check for check in suite if chosen & {layer, check.table}]:
            gates[layer] = run_checks(
                warehouse, layer, checks, args.run_at, args.check_since
            )
    return _report_result(BuildResult(gates))


def _freshness(args: Namespace) -> int:
    """Grade and record how stale the ride and payment feeds are."""
    warehouse = _create_warehouse(args)
    warehouse.replace(
        "freshness", check_freshness(warehouse.read, EVENT_TIME_COLUMNS, args.run_at)
    )
    warehouse.read("freshness").show(truncate=False)
    return _report_result(
        BuildResult({"freshness": evaluate_quality_gate(warehouse.read("freshness"))})
    )


def _report(args: Namespace) -> None:
    """Store reports on the built star as the Gold tables rpt_<name>."""
    publish_reports(_create_warehouse(args), args.only)


def _compact(args: Namespace) -> None:
    """Merge the batches of tables into few files, and list the folders that can be removed."""
    print(
        "\n".join(
            maintenance.compact_tables(
                _create_warehouse(args), args.tables, args.file_mb << 20
            )
        )
    )


def _erase(args: Namespace) -> None:
    """Erase the names, emails and cards of accounts, and list the folders that must be removed."""
    warehouse = _create_warehouse(args)
    erased = warehouse.spark.read.parquet(args.accounts)
    print("\n".join(maintenance.erase_accounts(warehouse, erased)))


def _stream(args: Namespace) -> None:
    """Maintain a table from the Parquet files arriving in FOLDER/<raw table>."""
    job = _create_stream_job(args.table, _create_warehouse(args), args.folder)
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _create_stream_job(name: str, warehouse: Warehouse, folder: str) -> StreamJob:
    def arrivals(table: str) -> DataFrame:
        return read_arrivals(warehouse.spark, f"{folder}/{table}", table)

    def memberships() -> DataFrame:
        return read_arrived(
            warehouse.spark, f"{folder}/membership_exports", "membership_exports"
        )

    target = warehouse.table(name)
    match name:
        case "stg_rides":
            return rides.append_rides(
                arrivals("raw_rides"), target, warehouse.whole_units
            )
        case "fct_rides":
            return ingest_rides(arrivals("raw_rides"), warehouse)
        case "first_arrivals":
            return rides.first_arrivals(arrivals("raw_rides"), target)
        case "station_demand":
            return rides.station_demand(arrivals("raw_rides"), target)
        case "load_quality":
            return rides.monitor_ride_quality(
                arrivals("raw_rides"), warehouse.read, target
            )
        case "stg_matched_payments":
            return payments.match_payments(
                arrivals("raw_payments"), arrivals("raw_rides"), target
            )
        case "payment_statuses":
            return payments.payment_statuses(arrivals("raw_payments"), target)
        case _:
            return accounts.user_snapshots(
                arrivals("user_exports"), memberships, warehouse
            )


def _query(args: Namespace) -> None:
    """Run a report, audit or other job over a folder of raw tables."""
    job = discover_jobs()[args.job]
    options = parse_options(job, args.set)
    spark = build_session()
    result = job(spark, args.folder, **options)
    if args.output:
        table = ParquetTable(spark, args.output)
        print(table.location(table.replace(result)))
    else:
        result.show(truncate=False)


def _jobs(_args: Namespace) -> None:
    """List the jobs that `query` can run."""
    lines = []
    for name, job in discover_jobs().items():
        options = (
            f" Options: {', '.join(get_job_options(job))}."
            if get_job_options(job)
            else ""
        )
        lines.append(f"{name:<29}{job.__doc__}{options}")
    print("\n".join(lines))


def _build_parser() -> ArgumentParser:
    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    switch = {"action": "store_true"}

    place = ArgumentParser(add_help=False)
    place.add_argument("--environment", required=True, help="for example dev or pro")
    place.add_argument(
        "--root", required=True, help="the folder that holds all environments"
    )
    place.add_argument(
        "--bronze-dir", help="use this folder of raw tables as Bronze, in place"
    )
    place.add_argument("--whole-units", **switch, help="round amounts to whole numbers")
    place.add_argument(
        "--route",
        type=_route,
        action="append",
        default=[],
        metavar="RELATION=DATABASE.SCHEMA",
        help="keep a relation apart from its layer; either name may be empty; may be repeated",
    )
    clock = ArgumentParser(add_help=False)
    clock.add_argument("--run-at", **time, default=datetime.now(), help="default: now")
    loading = ArgumentParser(add_help=False)
    loading.add_argument("--full-refresh", **switch, help="rebuild incremental tables")
    loading.add_argument("--loaded-before", **time, help="ignore later deliveries")
    loading.add_argument(
        "--stable-zone-keys", **switch, help="never renumber zones from now on"
    )
    loading.add_argument(
        "--upstream", **switch, help="add the models that the chosen ones read"
    )
    loading.add_argument(
        "--downstream", **switch, help="add the models that read the chosen ones"
    )
    grading = ArgumentParser(add_help=False)
    grading.add_argument(
        "--warn",
        action="append",
        default=[],
        metavar="PATTERN",
        help="lower the checks named like table.column.kind to warnings; may be repeated",
    )
    grading.add_argument(
        "--check-since",
        type=date.fromisoformat,
        metavar="DAY",
        help="skip events loaded earlier",
    )

    parser = ArgumentParser(prog="spokehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=options
        )
        sub.set_defaults(command=command)
        return sub

    sub = add(_land, place)
    sub.add_argument("folder", help="holds one CSV folder per table, named like it")
    sub.add_argument(
        "--tables", nargs="+", choices=BRONZE_SCHEMAS, default=list(BRONZE_SCHEMAS)
    )
    add(_load_rides, place, clock).add_argument(
        "folder", help="holds the ride CSV files"
    )
    sub = add(_build, place, clock, loading, grading)
    sub.add_argument(
        "--keep-going", **switch, help="write later layers even if a check errors"
    )
    sub.add_argument(
        "--select", nargs="+", choices=["silver", "marts", "gold", *registry.LINEAGE]
    )
    sub = add(_run, place, loading)
    sub.add_argument("models", nargs="+", choices=["silver", "marts", *registry.MODELS])
    add(_recover, place).add_argument(
        "--days", type=int, default=60, help="how far to look back"
    )
    add(_snapshot, place, clock)
    sub = add(_check, place, clock, grading)
    sub.add_argument("targets", nargs="+", choices=[*SUITES, *CHECKED_TABLES])
    sub.add_argument(
        "--downstream", **switch, help="also check the models that read them"
    )
    add(_freshness, place, clock)
    sub = add(_report, place)
    sub.add_argument(
        "--only", nargs="+", choices=GOLD_REPORTS, default=list(GOLD_REPORTS)
    )
    sub = add(_compact, place)
    sub.add_argument("tables", nargs="+")
    sub.add_argument(
        "--file-mb", type=int, default=DEFAULT_FILE_BYTES >> 20, help="size of a file"
    )
    add(_erase, place).add_argument(
        "accounts", help="a Parquet table with the column user_id"
    )
    sub = add(_stream, place)
    sub.add_argument("table", choices=STREAMS)
    sub.add_argument("folder")
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )
    sub = add(_query)
    sub.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    sub.add_argument(
        "folder", help="holds <table>.parquet for each raw table the job reads"
    )
    sub.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="may be repeated",
    )
    add(_jobs)
    return parser
