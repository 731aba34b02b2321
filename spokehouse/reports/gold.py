"""Reports that depend only on the Gold layer and are published as Gold tables for dashboards."""

from __future__ import annotations

from collections.abc import Iterable

from spokehouse.members import attribution
from spokehouse.plans.warehouse import Warehouse
from spokehouse.reports import demand, fleet, revenue, riders, star
from spokehouse.session import run_concurrently

# Maps each report name to its function and input relations.
GOLD_REPORTS = {
    "star_revenue": (
        star.revenue,
        ("fct_payments", "fct_rides", "dim_date", "dim_station", "dim_bike"),
    ),
    "star_rides": (
        star.traffic,
        ("fct_rides", "dim_station", "dim_weather", "dim_promotion"),
    ),
    "revenue_rollup": (revenue.rollup, ("fct_payments",)),
    "daily_revenue_trend": (revenue.daily_trend, ("fct_payments",)),
    "revenue_by_plan_as_of": (
        attribution.revenue_by_plan,
        ("fct_payments", "dim_user"),
    ),
    "rider_value": (riders.value_scores, ("fct_payments",)),
    "ride_chains": (riders.journeys, ("fct_rides",)),
    "weather_demand": (demand.by_weather, ("fct_rides", "dim_weather")),
    "station_daily_flow": (fleet.station_daily_flow, ("fct_rides",)),
    "peak_concurrent_rides": (fleet.peak_concurrency, ("fct_rides",)),
}


def publish_reports(
    warehouse: Warehouse, names: Iterable[str] = tuple(GOLD_REPORTS)
) -> None:
    """Compute reports from the stored star schema and overwrite each `rpt_<name>` Gold table."""

    def publish_report(name: str) -> None:
        report_fn, relations = GOLD_REPORTS[name]
        warehouse.replace(f"rpt_{name}", report_fn(*map(warehouse.read, relations)))

    run_concurrently(warehouse.spark, publish_report, set(names))
