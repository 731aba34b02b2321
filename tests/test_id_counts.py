"""Test quality checks on large event tables, whose ID counts are maintained incrementally."""

from __future__ import annotations

from datetime import datetime

import pytest

from spokehouse.models.registry import DataFolder
from spokehouse.operators import sieve
from spokehouse.plans.build import read_check_results, run_checks
from spokehouse.plans.warehouse import Warehouse
from spokehouse.quality.checks import RELATIONSHIPS, UNIQUE, Check, find_failing_values
from spokehouse.quality.suites import SILVER_CHECKS
from tests.samples import payment, ride
from tests.support import raw, count_shuffled_rows, setting, values

CHECKS = [
    Check("raw_rides", "ride_id", UNIQUE),
    Check("raw_payments", "ride_id", RELATIONSHIPS, parent=("raw_rides", "ride_id")),
]


def append_rides_and_payments(warehouse, ride_ids, paid_ride_ids):
    warehouse.append(
        "raw_rides", raw(warehouse.spark, "raw_rides", *map(ride, ride_ids))
    )
    warehouse.append(
        "raw_payments",
        raw(warehouse.spark, "raw_payments", *map(payment, paid_ride_ids)),
    )


def count_duplicates_and_orphans(warehouse, day):
    reopened = Warehouse(
        warehouse.spark, "dev", warehouse.root, catalog_prefix=warehouse.catalog_prefix
    )
    run_checks(reopened, "bronze", CHECKS, datetime(2023, 2, day))
    failure_counts = dict(
        values(
            read_check_results(reopened).filter(f"day(run_at) = {day}"),
            "kind",
            "failures",
        )
    )
    return failure_counts[UNIQUE], failure_counts[RELATIONSHIPS]


def test_incremental_check_does_not_shuffle_historical_rows(
    spark, warehouse, without_broadcast
):
    old_ids = [f"r{i}" for i in range(1000)]
    append_rides_and_payments(warehouse, old_ids, old_ids)
    assert count_duplicates_and_orphans(warehouse, 1) == (0, 0)
    append_rides_and_payments(warehouse, ["r1", "new"], ["r2", "unknown"])
    failure_counts = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: failure_counts.extend(count_duplicates_and_orphans(warehouse, 2)),
        )
        < 100
    )
    assert failure_counts == [1, 1]


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_counts_update_after_append_and_replace(
    warehouse, without_broadcast, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    old_ids, new_ids = (
        [f"{prefix}{i}" for i in range(40)] for prefix in ("old", "new")
    )
    append_rides_and_payments(
        warehouse, [*"aab", None, *old_ids, *old_ids], [*"axxyz", None]
    )
    assert count_duplicates_and_orphans(warehouse, 1) == (41, 4)
    append_rides_and_payments(warehouse, [*"abx", None, *new_ids], "y")
    assert count_duplicates_and_orphans(warehouse, 2) == (42, 3)
    append_rides_and_payments(warehouse, "", "")
    assert count_duplicates_and_orphans(warehouse, 3) == (42, 3)
    warehouse.replace("raw_rides", raw(warehouse.spark, "raw_rides", ride("z")))
    assert count_duplicates_and_orphans(warehouse, 4) == (0, 5)


def test_large_and_small_table_checks_find_same_failing_values(spark, folders):
    read = DataFolder(spark, folders["awkward"]).read
    small_table_failures = values(find_failing_values(read, SILVER_CHECKS))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            values(find_failing_values(read, SILVER_CHECKS))
            == small_table_failures
            != []
        )
