"""Discovery and option parsing for jobs that run on a directory of raw tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "plans.queries",
    "plans.replays",
    "quality.queries",
    "inspection.queries",
    "audits.queries",
    "members.queries",
    "reports.queries",
    "graph.queries",
    "learning.queries",
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that require only `spark` and `data_dir`."""
    return {
        name: obj
        for module in JOB_MODULES
        for name, obj in vars(import_module(f"spokehouse.{module}")).items()
        if not name.startswith("_") and _is_job(obj)
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def parse_options(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse `name=value` strings into job options.

    Dates and timestamps use ISO format, durations are in days, and lists are comma-separated.
    """
    defaults, options = get_job_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}, only {list(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], raw_value)
    return options


def _parse_option_value(default: object, raw_value: str) -> object:
    match default:
        case tuple():
            return tuple(
                _parse_option_value(default[0], item) for item in raw_value.split(",")
            )
        case date():
            return default.fromisoformat(raw_value)
        case timedelta():
            return timedelta(days=float(raw_value))
        case _:
            return type(default)(raw_value)


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj):
        return False
    parameters = inspect.signature(obj).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
