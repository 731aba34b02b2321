from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from spokehouse.models.registry import DataFolder
from spokehouse.quality.checks import (
    Check,
    GateResult,
    evaluate_quality_gate,
    quality_report,
    with_severities,
)
from spokehouse.quality.freshness import check_freshness
from spokehouse.quality.quarantine import quarantine
from spokehouse.quality.suites import BRONZE_CHECKS, SUITES, select, build_table_checks
from spokehouse.sources.scratch import literal_table
from tests.support import values

CHECKS = build_table_checks(
    "child",
    ["x"],
    unique=["x"],
    accepted={"x": ("a", "b")},
    parents={"x": ("parent", "key")},
)


@pytest.fixture
def read(spark):
    return {
        "child": literal_table(
            spark, [(x,) for x in [*"aaabxx", None, None, None]], "x string"
        ),
        "parent": literal_table(spark, [("a",), ("a",), ("b",), (None,)], "key string"),
    }.__getitem__


def test_quality_report_counts_failures_per_check_kind(read):
    assert dict(values(quality_report(read, CHECKS), "kind", "failures")) == {
        "not_null": 3,
        "unique": 2,
        "accepted_values": 1,
        "relationships": 2,
    }


def test_quality_gate_fails_only_on_error_severity(read):
    lenient_checks = with_severities(CHECKS, {"*": "warn"})
    strict_checks = with_severities(CHECKS, {"*": "warn", "child.x.unique": "error"})
    assert evaluate_quality_gate(quality_report(read, lenient_checks)).outcome == "warn"
    assert evaluate_quality_gate(quality_report(read, strict_checks)) == GateResult(
        passed=0, warned=3, errored=1
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"kind": "positive"},
        {"kind": "unique", "severity": "fatal"},
        {"kind": "relationships"},
        {"kind": "accepted_values"},
    ],
)
def test_rejects_invalid_check_definitions(fields):
    with pytest.raises(ValueError):
        Check("t", "c", **fields)


def test_suites_have_expected_check_counts():
    kinds = ("not_null", "unique", "accepted_values", "relationships")
    counts = {
        layer: Counter(check.kind for check in suite) for layer, suite in SUITES.items()
    }
    assert {
        layer: [count[kind] for kind in kinds] for layer, count in counts.items()
    } == {
        "bronze": [72, 9, 10, 5],
        "silver": [78, 11, 5, 13],
        "gold": [61, 7, 3, 10],
    }


def test_quarantine_separates_invalid_rows_without_data_loss(spark, folders, tmp_path):
    read = DataFolder(spark, folders["typical"]).read
    checks = select(BRONZE_CHECKS, "raw_rides")
    valid_df, quarantined_df = quarantine(read, "raw_rides", checks, str(tmp_path))
    assert values(valid_df.union(quarantined_df.select(valid_df.columns))) == values(
        read("raw_rides")
    )
    assert valid_df.count() > quarantined_df.count() > 0
    report_df = quality_report(
        lambda name: valid_df if name == "raw_rides" else read(name), checks
    )
    assert evaluate_quality_gate(report_df) == GateResult(
        passed=26, warned=0, errored=0
    )


@pytest.mark.parametrize(
    ("age", "status"),
    [(-5, "pass"), (86400.9, "pass"), (86401, "warn"), (604801, "error")],
)
def test_freshness_thresholds(spark, age, status):
    now = datetime(2022, 3, 14)
    source_df = literal_table(
        spark, [(now - timedelta(seconds=age),)], "at timestamp_ntz"
    )
    freshness_df = check_freshness(lambda _: source_df, {"feed": ["at"]}, now)
    assert values(freshness_df, "age_seconds", "status") == [(int(age), status)]
