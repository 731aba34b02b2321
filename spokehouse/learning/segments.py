"""Behavioural segmentation of regular riders using k-means."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import is_weekend
from spokehouse.learning.duration import has_plausible_length
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import literal_table, materialize
from spokehouse.sources.tables import overwrite_table

MIN_RIDES = 5
FEATURE_EXPRESSIONS = {
    "log_rides": "ln(rides)",
    "avg_minutes": "avg_minutes",
    "weekend_share": "weekend_share",
}

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 1000


def build_rider_features(rides: DataFrame) -> DataFrame:
    """Return ride count, mean duration and weekend share for riders with 5+ plausible rides."""
    return (
        rides.dropna(subset=["user_id", "started_at"])
        .filter(has_plausible_length())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rides"),
            F.avg("ride_length_mins").alias("avg_minutes"),
            F.avg(is_weekend("started_at").cast("int")).alias("weekend_share"),
        )
        .filter(F.col("rides") >= MIN_RIDES)
    )


def fit_segments(rider_features: DataFrame, num_segments: int) -> DataFrame:
    """Cluster riders on standardized features, numbering segments by ascending ride frequency.

    Returns the complete model, with one row per `segment` and feature (`trait`): the standardized
    centroid coordinate (`centre`) and the feature's `mean` and standard deviation (`deviation`).
    """
    feature_stats = rider_features.selectExpr(
        *[
            f"struct(avg({sql}), stddev_pop({sql})) AS {feature}"
            for feature, sql in FEATURE_EXPRESSIONS.items()
        ]
    ).first()
    centroids = []
    if not rider_features.isEmpty():
        scaled = F.array(
            *[
                _standardize_feature(feature, *feature_stats[feature])
                for feature in FEATURE_EXPRESSIONS
            ]
        )
        vectors = rider_features.select(array_to_vector(scaled).alias("features"))

        def fit_kmeans(seed: int) -> KMeansModel:
            model = KMeans(
                k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.002
            ).fit(vectors)
            if model.summary.numIter >= MAX_ITERATIONS:
                raise RuntimeError(
                    f"The segments did not settle in {MAX_ITERATIONS} iterations."
                )
            return model

        models = run_concurrently(rider_features.sparkSession, fit_kmeans, SEEDS)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    return literal_table(
        rider_features.sparkSession,
        [
            (segment, feature, coordinate, *stats)
            for segment, centroid in enumerate(centroids, start=1)
            for feature, coordinate, stats in zip(
                FEATURE_EXPRESSIONS, centroid, feature_stats, strict=True
            )
        ],
        "segment long, trait string, centre double, mean double, deviation double",
    )


def assign_segments(rider_features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each rider the `segment` of the nearest centroid in the fitted `model`."""
    squared_distances = defaultdict(lambda: F.lit(0.0))
    for row in sorted(model.collect()):
        diff = _standardize_feature(row.trait, row.mean, row.deviation) - row.centre
        squared_distances[row.segment] += diff * diff
    candidates = [
        F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        for segment, distance in squared_distances.items()
    ]
    nearest = (
        F.array_min(F.array(*candidates))["segment"] if candidates else F.lit(None)
    )
    return rider_features.withColumn("segment", nearest.cast("long"))


def segment_riders(rides: DataFrame, num_segments: int, output_dir: str) -> DataFrame:
    """Fit segments, write them to the `centres` table in `output_dir`, and assign every rider."""
    rider_features = materialize(build_rider_features(rides))
    return assign_segments(
        rider_features,
        overwrite_table(
            fit_segments(rider_features, num_segments), f"{output_dir}/centres"
        ),
    )


def _standardize_feature(feature: str, mean: float, stddev: float) -> Column:
    return (
        (F.expr(FEATURE_EXPRESSIONS[feature]) - mean) / stddev if stddev else F.lit(0.0)
    )
