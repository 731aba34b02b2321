"""Tests comparing sketch-based approximate reports with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from spokehouse.reports import expected_sql, queries
from spokehouse.sources.schemas import SCHEMAS, STRING
from tests.support import get_sample_data_dir, query


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, folders):
    return folders.get(request.param) or get_sample_data_dir(request.param)


def index_by_key(rows, num_key_columns):
    return {tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows}


def test_approx_active_riders_within_tolerance(spark, folder):
    actual = index_by_key(queries.approx_active_riders(spark, folder).collect(), 2)
    exact = index_by_key(query(folder, expected_sql.EXACT_ACTIVE_RIDERS).fetchall(), 2)
    assert actual == {
        key: (rides, pytest.approx(n, rel=0.04)) for key, (rides, n) in exact.items()
    }
    assert (
        mean(abs(actual[key][1] / riders - 1) for key, (_, riders) in exact.items())
        < 0.01
    )


def test_approx_ride_quantiles_within_rank_error(spark, folder):
    actual = index_by_key(queries.approx_ride_quantiles(spark, folder).collect(), 3)
    exact = index_by_key(query(folder, expected_sql.SORTED_RIDE_MEASURES).fetchall(), 3)
    assert actual.keys() == exact.keys()
    for key, (sorted_values,) in exact.items():
        count, *estimates = actual[key]
        assert count == len(sorted_values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            left = bisect_left(sorted_values, estimate)
            right = bisect_right(sorted_values, estimate)
            ranks = range(left + 1, right + 1)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_approx_column_profile_within_tolerance(spark, folder):
    exact = {}
    for table in ("raw_rides", "raw_payments"):
        for field in SCHEMAS[table][:-1]:
            max_length_expr = (
                f"max(length({field.name}))" if field.dataType == STRING else "NULL"
            )
            profile_sql = f"""
                SELECT '{table}', date_trunc('month', loaded_at)::DATE, '{field.name}', count(*),
                    count(*) - count({field.name}), {max_length_expr}, count(DISTINCT {field.name})
                FROM {table} GROUP BY 2"""
            exact |= index_by_key(query(folder, profile_sql).fetchall(), 3)
    assert index_by_key(queries.approx_column_profile(spark, folder).collect(), 3) == {
        key: (*counts, pytest.approx(distinct_count, rel=0.04))
        for key, (*counts, distinct_count) in exact.items()
    }
