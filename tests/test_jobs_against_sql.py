"""Test every job on data folders containing typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from spokehouse.jobs import discover_jobs
from spokehouse.session import background
from tests.support import assert_matches_sql, expected_sql

JOBS = discover_jobs()

# Approximate aggregations, iterative algorithms and ML models have dedicated tests.
APPROXIMATE_JOBS = {
    "approx_active_riders",
    "approx_column_profile",
    "approx_ride_quantiles",
    "member_churn_model",
    "payment_failure_model",
    "ride_anomaly_scores",
    "ride_duration_model",
    "rider_segments",
    "station_communities",
    "station_demand_forecast",
    "station_rank",
}

# Storage metadata columns, which the reference SQL cannot derive from the rows.
STORAGE_COLUMNS = {"warehouse_compaction": ["data_files"]}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since each is too small to saturate the cores."""

    def run_job(job: str, tables: str):
        return (
            JOBS[job](spark, folders[tables])
            .drop(*STORAGE_COLUMNS.get(job, ()))
            .toArrow()
        )

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    cases = [(spec.params["job"], spec.params["tables"]) for spec in callspecs]
    with background(spark) as submit:
        yield {case: submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if name not in APPROXIMATE_JOBS])
def test_rows_match_sql(results, folders, job, tables):
    assert_matches_sql(
        results[job, tables].result(), folders[tables], expected_sql(job)
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("job", sorted(APPROXIMATE_JOBS))
def test_approximate_job_output_is_empty_only_for_empty_input(results, job, tables):
    assert (results[job, tables].result().num_rows == 0) == (tables == "empty")
