from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from spokehouse.cli import STREAMS, main
from spokehouse.jobs import discover_jobs, parse_options
from spokehouse.plans.build import read_check_results
from spokehouse.plans.warehouse import Warehouse
from tests.samples import make_clean_tables, make_ride_csv_line, membership, ride, user
from tests.support import make_arrow_table, values, write_data_folder


@pytest.fixture
def site(spark, tmp_path):
    return Warehouse(spark, f"e{uuid.uuid4().hex}", str(tmp_path / "root"))


def run(warehouse, *args):
    return main(
        [
            *map(str, args),
            "--environment",
            warehouse.environment,
            "--root",
            warehouse.root,
        ]
    )


def test_exit_code_reflects_quality_gate_results(site, tmp_path, capsys):
    tables = make_clean_tables() | {"raw_rides": [ride(), ride()]}
    bronze_args = ["--bronze-dir", write_data_folder(tmp_path, **tables)]
    assert run(site, "build", *bronze_args) == 1
    assert capsys.readouterr().out == "bronze: error (95 passed, 0 warned, 1 errored)\n"
    assert run(site, "build", *bronze_args, "--warn", "*.unique") == 0
    capsys.readouterr()
    assert run(site, "build", *bronze_args, "--select", "fct_rides", "--upstream") == 1
    assert capsys.readouterr().out.splitlines() == [
        "stg_rides: error (27 passed, 0 warned, 1 errored)",
        "fct_rides: skipped",
    ]
    assert (
        run(
            site,
            "check",
            "stg_bikes",
            "--downstream",
            *bronze_args,
            "--run-at",
            "2001-01-01",
        )
        == 0
    )
    check_results_df = read_check_results(site).filter("year(run_at) = 2001")
    assert set(values(check_results_df, "table_name")) == {"stg_bikes", "dim_bike"}
    assert run(site, "freshness", *bronze_args, "--run-at", "2022-06-03") == 0
    assert run(site, "freshness", *bronze_args, "--run-at", "2022-07-03") == 1


def test_ride_files_load_into_gold_exactly_once(site, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        f"header\n{make_ride_csv_line()}\n", encoding="utf-8"
    )
    for _ in range(2):
        assert run(site, "load-rides", tmp_path / "csv") == 0
        assert run(site, "run", "fct_rides", "--upstream") == 0
        assert site.read("raw_rides").count() == site.read("fct_rides").count() == 1
    assert run(site, "report", "--only", "ride_chains") == 0
    assert values(site.read("rpt_ride_chains"), "legs") == [1]


def test_warehouse_maintenance_commands_end_to_end(site, tmp_path, capsys):
    def land_tables(folder, **tables):
        for name, rows in tables.items():
            (folder / name).mkdir(parents=True)
            pyarrow.csv.write_csv(
                make_arrow_table(name, rows), folder / name / "part.csv"
            )
        assert run(site, "land", folder, "--tables", *tables) == 0

    land_tables(tmp_path / "first", **make_clean_tables())
    assert run(site, "run", "silver", "marts") == 0
    assert run(site, "snapshot", "--run-at", "2022-06-02") == 0
    assert values(site.read("dim_user"), "valid_from") == [datetime(2022, 6, 2)]

    land_tables(tmp_path / "second", raw_rides=[ride(), ride("late", "2022-05-30")])
    assert run(site, "recover", "--days", "7") == 0
    assert run(site, "compact", "fct_rides") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert values(site.read("fct_rides"), "ride_id") == ["LATE", "R1"]

    assert run(site, "run", "dim_bike", "--route", "dim_bike=.fleet") == 0
    assert list(tmp_path.glob("root/*_gold_db/fleet/dim_bike"))
    pq.write_table(make_arrow_table("raw_users", [user()]), tmp_path / "closed.parquet")
    assert run(site, "erase", tmp_path / "closed.parquet") == 0
    assert values(site.read("dim_user"), "user_id", "customer_email") == [("U1", None)]


@pytest.mark.parametrize("table", STREAMS)
def test_each_stream_writes_to_its_warehouse_table(site, tmp_path, table):
    exports = {
        "user_exports": [user(exported_at="2022-01-01")],
        "membership_exports": [membership(exported_at="2022-01-01")],
    }
    for name, rows in (make_clean_tables() | exports).items():
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(name, rows), tmp_path / name / "part.parquet")
    bronze_dir = write_data_folder(tmp_path / "bronze")
    assert run(site, "stream", table, tmp_path, "--bronze-dir", bronze_dir) == 0
    assert site.read(table).count() == 1


def test_query_writes_result_as_plain_parquet(spark, tmp_path, capsys):
    folder = write_data_folder(tmp_path, **make_clean_tables())
    assert (
        main(["query", "star_revenue", folder, "--output", str(tmp_path / "out")]) == 0
    )
    assert values(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (2022, 6, "CENTRO", "CITY", 1, 2.5)
    ]


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_job_options_are_parsed_to_their_types():
    job = discover_jobs()["late_event_recovery"]
    assert parse_options(
        job, ["cutoffs=2024-01-01,2024-02-01T06:00", "look_back=7"]
    ) == {
        "cutoffs": (datetime(2024, 1, 1), datetime(2024, 2, 1, 6)),
        "look_back": timedelta(days=7),
    }
    with pytest.raises(ValueError, match="no option 'days'"):
        parse_options(job, ["days=7"])
