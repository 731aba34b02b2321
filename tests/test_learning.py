"""Test model accuracy on holdout data and check for data leakage."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spokehouse.learning import churn, duration, failures, forecast, queries, segments
from spokehouse.learning.expected_sql import ACTUALS_AND_BASELINE
from spokehouse.learning.fitting import predict
from spokehouse.models.registry import DataFolder
from spokehouse.sources.tables import ParquetTable
from tests.samples import make_clean_tables, ride, station
from tests.support import (
    assert_matches_sql,
    get_sample_data_dir,
    query,
    values,
    write_data_folder,
)

NOVEMBER = datetime(2022, 11, 1)
DECEMBER = date(2022, 12, 1)


@pytest.fixture
def large():
    return get_sample_data_dir("sf0.1")


@pytest.fixture
def awkward(spark, folders):
    return DataFolder(spark, folders["awkward"])


def read_output_table(spark, output_dir, table_name):
    return ParquetTable(spark, f"{output_dir}/{table_name}").read()


def roc_area(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def assert_unaffected(run_job, original_df, modified_df, column, tmp_path):
    expected = values(run_job(original_df, str(tmp_path / "first")), column)
    assert expected and np.isfinite(expected).all() and min(expected) >= 0
    assert values(
        run_job(modified_df, str(tmp_path / "second")), column
    ) == pytest.approx(expected)


def test_duration_model_beats_median_baseline_and_can_be_reloaded(
    spark, large, tmp_path
):
    scored_pdf = queries.ride_duration_model(spark, large, str(tmp_path)).toPandas()
    metrics = read_output_table(spark, tmp_path, "quality").first()
    errors = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs()
    assert metrics.model_mae == pytest.approx(errors.mean())
    assert metrics.model_mae < 0.6 * metrics.baseline_mae

    data = DataFolder(spark, large)
    sample_row = scored_pdf.iloc[0]
    ride_df = data.rides().where(F.col("ride_id") == sample_row.ride_id)
    features_df = duration.add_ride_features(ride_df, data.stations())
    prediction = predict(
        PipelineModel.load(f"{tmp_path}/model"), features_df, "log_minutes"
    ).first()
    assert np.exp(prediction.log_minutes) == pytest.approx(sample_row.predicted_minutes)


def test_holdout_durations_do_not_leak_into_duration_model(awkward, tmp_path):
    def run_job(rides_df, output_dir):
        return duration.train_and_score(
            rides_df, awkward.stations(), NOVEMBER, output_dir
        )

    flipped_duration = F.expr(
        "IF(started_at >= '2022-11-01', 181 - ride_length_mins, ride_length_mins)"
    )
    modified_df = awkward.rides().withColumn("ride_length_mins", flipped_duration)
    assert_unaffected(
        run_job, awkward.rides(), modified_df, "predicted_minutes", tmp_path
    )


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, large, tmp_path):
    scored_pdf = queries.payment_failure_model(spark, large, str(tmp_path)).toPandas()
    auc = roc_area(scored_pdf.failed, scored_pdf.failure_probability)
    assert auc >= 0.66
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        scored_pdf.failed.mean(), abs=0.01
    )
    assert read_output_table(
        spark, tmp_path, "quality"
    ).first().roc_area == pytest.approx(auc)


def test_holdout_statuses_do_not_leak_into_failure_model(awkward, tmp_path):
    def run_job(payments_df, output_dir):
        users_df = awkward.read("stg_users")
        return failures.train_and_score(
            payments_df, awkward.rides(), users_df, NOVEMBER.date(), output_dir
        )

    is_holdout_success = F.expr(
        "payment_date >= '2022-11-01' AND payment_status = 'COMPLETED'"
    )
    status = F.when(is_holdout_success, "FAILED").otherwise(F.col("payment_status"))
    modified_df = awkward.payments().withColumn("payment_status", status)
    assert_unaffected(
        run_job, awkward.payments(), modified_df, "failure_probability", tmp_path
    )


def test_churn_model_labels_churned_members_and_meets_auc_threshold(
    spark, large, tmp_path
):
    scored_pdf = queries.member_churn_model(spark, large, str(tmp_path)).toPandas()
    members_sql = (
        "SELECT upper(user_id) FROM user_exports WHERE user_id || membership_id NOTNULL"
    )
    october_members, january_members = (
        {
            user_id
            for (user_id,) in query(
                large, f"{members_sql} AND exported_at = '{day}'"
            ).fetchall()
        }
        for day in ("2022-10-01", "2023-01-01")
    )
    assert sorted(scored_pdf.user_id) == sorted(october_members)
    assert (
        set(scored_pdf.user_id[scored_pdf.churned]) == october_members - january_members
    )
    assert roc_area(scored_pdf.churned, scored_pdf.churn_probability) >= 0.65


def test_latest_export_does_not_leak_into_churn_model(awkward, tmp_path):
    def run_job(users_df, output_dir):
        memberships_df = awkward.read("membership_exports")
        return churn.train_and_score(
            users_df, memberships_df, awkward.rides(), output_dir
        )

    users_df = awkward.read("user_exports")
    masked_membership_id = F.expr("IF(exported_at < '2023-01-01', membership_id, NULL)")
    modified_df = users_df.withColumn("membership_id", masked_membership_id)
    assert_unaffected(run_job, users_df, modified_df, "churn_probability", tmp_path)


def test_forecast_beats_mean_baseline(spark, large, tmp_path):
    forecast_df = queries.station_demand_forecast(spark, large, str(tmp_path))
    assert_matches_sql(
        forecast_df.drop("predicted_rides").toArrow(), large, ACTUALS_AND_BASELINE
    )
    metrics = read_output_table(spark, tmp_path, "quality").first()
    assert metrics.model_mse < 0.8 * metrics.baseline_mse


def test_forecast_trend_weight_increases_gradually_with_history(spark, tmp_path):
    def forecast_next_day(days):
        """Forecast the next day from `days` days of ride counts rising by one per day to 99."""
        history_df = spark.range(1, days + 1).selectExpr(
            "1L AS start_station_id",
            f"CAST(DATE '{DECEMBER}' - int(id) AS TIMESTAMP_NTZ) AS started_at",
            "explode(sequence(1, 100 - id))",
        )
        output_dir = str(tmp_path / str(days))
        return (
            forecast.forecast_departures(history_df, DECEMBER, 1, output_dir)
            .first()
            .predicted_rides
        )

    assert forecast_next_day(1) == pytest.approx(99)
    assert 90 < forecast_next_day(55) == pytest.approx(forecast_next_day(56), rel=0.02)


def test_future_rides_do_not_leak_into_forecast(awkward, tmp_path):
    def run_job(rides_df, output_dir):
        return forecast.forecast_departures(rides_df, DECEMBER, 14, output_dir)

    modified_df = awkward.rides().where("started_at < '2022-12-01'")
    assert_unaffected(
        run_job, awkward.rides(), modified_df, "predicted_rides", tmp_path
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_centroids(spark, size, tmp_path):
    segments_df = queries.rider_segments(
        spark, get_sample_data_dir(size), str(tmp_path)
    )
    riders_pdf = segments_df.toPandas()
    features = np.column_stack(
        [np.log(riders_pdf.rides), riders_pdf.avg_minutes, riders_pdf.weekend_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(riders_pdf.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [
            features[riders_pdf.segment == segment].mean(axis=0)
            for segment in range(1, 6)
        ]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), riders_pdf.segment - 1
    ]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).sum()
    reassigned_df = segments.assign_segments(
        segments_df.drop("segment"), read_output_table(spark, tmp_path, "centres")
    )
    assert values(reassigned_df) == values(segments_df)


def test_identical_riders_share_one_segment(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, raw_rides=[ride(user_id=user_id) for user_id in "abc" * 5 + "dddd"]
    )
    assert values(queries.rider_segments(spark, data_dir), "user_id", "segment") == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
    ]


def score_with_injected_anomalies(spark, tmp_path, per_route):
    def make_ride(ride_id, end_station_id, minutes, km):
        readings = {
            "distancia_km": f"{km:.2f}",
            "velocidad_kmh": f"{60 * km / minutes:.2f}",
        }
        return ride(
            ride_id, end_station_id=end_station_id, ride_length_mins=minutes, **readings
        )

    rng = random.Random(0)
    normal_rides = [
        make_ride(
            "normal",
            end_station_id,
            round(5 * km * rng.uniform(0.85, 1.15)),
            km * rng.uniform(0.95, 1.05),
        )
        for end_station_id, km in [(2, 2), (3, 12)] * per_route
    ]
    # The anomalies are synthetic. The detour would be a normal ride on the longer route.
    anomalies = [
        make_ride("detour", 2, 60, 12),
        make_ride("no_gps", 2, 10, 0),
        make_ride("by_van", 3, 8, 12),
    ]
    data_dir = write_data_folder(
        tmp_path,
        raw_rides=[
            *normal_rides,
            *anomalies,
            {"ride_id": "blank", "loaded_at": "2022-06-02"},
        ],
        raw_stations=[station(1), station(2, lat="31.415"), station(3, lat="31.49")],
        raw_bikes=make_clean_tables()["raw_bikes"],
    )
    return queries.ride_anomaly_scores(spark, data_dir)


def test_flags_exactly_the_injected_anomalies_in_large_peer_groups(spark, tmp_path):
    scores_df = score_with_injected_anomalies(spark, tmp_path, per_route=1000)
    assert values(scores_df.where("is_anomaly"), "ride_id") == [
        "BY_VAN",
        "DETOUR",
        "NO_GPS",
    ]
    assert max(values(scores_df.where("ride_id = 'NORMAL'"), "anomaly_score")) < 3


def test_anomalies_are_scored_relative_to_route(spark, tmp_path):
    scores_df = score_with_injected_anomalies(spark, tmp_path, per_route=40)
    assert scores_df.count() == 84
    assert values(scores_df.where("is_anomaly"), "ride_id", "reason") == [
        ("BY_VAN", "duration_low"),
        ("DETOUR", "distance_high"),
        ("NO_GPS", "distance_low"),
    ]
    van_ride = scores_df.where("ride_id = 'BY_VAN'").first()
    assert (
        van_ride.anomaly_score
        == -van_ride.duration_deviation
        >= van_ride.speed_deviation
        > 5
    )
    assert abs(van_ride.distance_deviation) < 1


def test_anomaly_score_is_stable_when_peer_group_grows_by_one(spark, tmp_path):
    def score_paused_ride(num_peers):
        rides = [ride("pause", ride_length_mins=60)] * 10 + [ride()] * (num_peers - 10)
        data_dir = write_data_folder(tmp_path / str(num_peers), raw_rides=rides)
        return (
            queries.ride_anomaly_scores(spark, data_dir)
            .agg(F.max("anomaly_score"))
            .first()[0]
        )

    assert 1 < score_paused_ride(199) == pytest.approx(score_paused_ride(200), rel=0.01)
