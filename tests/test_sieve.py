from __future__ import annotations

from spokehouse.operators.sieve import build_bloom_filter, apply_bloom_filter
from spokehouse.plans.layers import run_models
from tests.samples import payment, ride
from tests.support import raw, count_shuffled_rows, values


def test_bloom_filter_splits_rows_without_false_negatives_or_data_loss(spark):
    df = spark.range(2000)
    bloom_filter = build_bloom_filter(spark.range(0, 2000, 2), "id")
    matched_ids, unmatched_ids = (
        values(apply_bloom_filter(df, "id", bloom_filter, keep_matches), "id")
        for keep_matches in (True, False)
    )
    assert set(matched_ids) >= set(range(0, 2000, 2)) and len(unmatched_ids) > 900
    assert sorted(matched_ids + unmatched_ids) == list(range(2000))


def test_large_payment_increment_shuffles_only_matching_rides(
    spark, warehouse, without_broadcast
):
    warehouse.append(
        "raw_rides", raw(spark, "raw_rides", *(ride(f"r{n}") for n in range(1000)))
    )
    warehouse.append(
        "raw_payments", raw(spark, "raw_payments", payment("r0", "2022-06-01"))
    )
    run_models(warehouse, ["stg_payments"])
    new_payments = (
        payment(ride_id, "2022-06-02")
        for ride_id in ("R1", "r2", "r2", "unknown", None)
    )
    warehouse.append("raw_payments", raw(spark, "raw_payments", *new_payments))
    assert (
        count_shuffled_rows(spark, lambda: run_models(warehouse, ["stg_payments"]))
        < 100
    )
    assert values(warehouse.read("stg_payments"), "ride_id") == ["R0", "R1", "R2", "R2"]
