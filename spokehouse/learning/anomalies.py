"""Detect rides that are outliers for their route and bike type.

Three signals are compared on a log scale: duration, distance and speed. Baselines are estimated
from quantiles, which are robust to the rare faults being detected. Most routes have few rides, so
each route median is shrunk towards the median of its *peer group*: rides with the same bike type
and a similar straight-line distance. The scale is also estimated from the peer group.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import Lookup, flag_matches, join_dimensions
from spokehouse.reports.demand import with_straight_line_distance
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import overwrite_table

# Signal name -> (source column, offset that keeps the logarithm of a zero reading finite).
SIGNALS = {
    "duration": ("ride_length_mins", 1.0),
    "distance": ("distance_km", 0.1),
    "speed": ("speed_kmh", 0.5),
}

RIDE_COLUMNS = (
    "ride_id",
    "started_at",
    "start_station_id",
    "end_station_id",
    "bike_type_id",
    *(column for column, _ in SIGNALS.values()),
)

# The route median gets 50% weight when the route has this many rides besides the one being scored.
ROUTE_PRIOR_RIDES = 5

# Floor the scale at 5% so that tiny differences among near-identical rides are not flagged.
MIN_SPREAD = 0.05

# Riders often pause, so one tail is much heavier than the IQR suggests. The scale on each side is
# widened towards the value its tail quantile implies under a normal distribution. In a small peer
# group that quantile may itself be a fault, so its weight grows slowly, reaching 50% at
# TAIL_PRIOR_RIDES rides.
QUANTILES = (0.02, 0.25, 0.5, 0.75, 0.98)
TAIL_PRIOR_RIDES = 150


def score_rides(
    rides: DataFrame,
    stations: DataFrame,
    bikes: DataFrame,
    output_dir: str,
    threshold: float = 5.0,
) -> DataFrame:
    """Score every ride and write the fitted statistics to `peer_norms` and `route_norms`.

    `<signal>_deviation` is the signal's robust z-score, or null if it was not recorded.
    `anomaly_score` is the largest absolute z-score. Rides scoring above `threshold` are flagged as
    anomalies, with a `reason` that gives the signal and its direction, such as `speed_high`.
    """
    readings = materialize(_extract_signals(rides, stations, bikes))
    peer_stats = readings.groupBy("peer").agg(
        F.count("*").alias("peer_rides"),
        *[
            F.percentile_approx(s, QUANTILES, 1000).alias(f"{s}_quantiles")
            for s in SIGNALS
        ],
    )
    route_stats = (
        readings.groupBy("route")
        .agg(
            F.count("*").alias("route_rides"),
            *[F.percentile_approx(s, 0.5, 200).alias(f"{s}_median") for s in SIGNALS],
        )
        .filter(F.isnotnull("route"))
    )
    stats = {"peer": peer_stats, "route": route_stats}
    scored = join_dimensions(
        readings,
        [
            Lookup(overwrite_table(stats[key], f"{output_dir}/{key}_norms"), key)
            for key in stats
        ],
    )

    deviations = {signal: F.col(f"{signal}_deviation") for signal in SIGNALS}
    score = F.greatest(*map(F.abs, deviations.values()), F.lit(0.0))
    reasons = [
        F.when(sign * deviation == score, f"{signal}_{direction}")
        for signal, deviation in deviations.items()
        for sign, direction in ((1, "high"), (-1, "low"))
    ]
    return scored.select(*RIDE_COLUMNS, *map(_deviation, SIGNALS)).withColumns(
        {
            "anomaly_score": score,
            "is_anomaly": score > threshold,
            "reason": F.when(score > threshold, F.coalesce(*reasons)),
        }
    )


def _extract_signals(
    rides: DataFrame, stations: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Return each ride's log signals and `peer` and `route` keys, pooling unlisted bike types."""
    with_distance = with_straight_line_distance(rides.select(*RIDE_COLUMNS), stations)
    flagged = flag_matches(with_distance, bikes, "bike_type_id", "is_listed")
    bike_type = F.when(F.col("is_listed"), F.col("bike_type_id")).otherwise("unlisted")
    # Log-scale buckets, four per doubling of the distance.
    bucket = F.floor(4 * F.log2(F.col("straight_km") + 0.1)).cast("string")
    distance_key = F.when(
        F.col("start_station_id") == F.col("end_station_id"), "round trip"
    ).otherwise(F.coalesce(bucket, F.lit("unmapped")))
    route_key = F.concat_ws("|", bike_type, "start_station_id", "end_station_id")
    has_route = F.isnotnull("start_station_id") & F.isnotnull("end_station_id")
    return flagged.select(
        *RIDE_COLUMNS,
        F.concat_ws("|", bike_type, distance_key).alias("peer"),
        F.when(has_route, route_key).alias("route"),
        *[
            F.log(F.when(F.col(column) < 0, 0).otherwise(F.col(column)) + offset).alias(
                signal
            )
            for signal, (column, offset) in SIGNALS.items()
        ],
    )


def _deviation(signal: str) -> Column:
    quantiles = F.col(f"{signal}_quantiles")
    lower_tail, q1, peer_median, q3, upper_tail = (
        quantiles[i] for i in range(len(QUANTILES))
    )
    route_weight = (F.col("route_rides") - 1) / (
        F.col("route_rides") - 1 + ROUTE_PRIOR_RIDES
    )
    baseline = peer_median + F.zeroifnull(
        route_weight * (F.col(f"{signal}_median") - peer_median)
    )
    residual = F.col(signal) - baseline
    quartile_z, tail_z = map(NormalDist().inv_cdf, QUANTILES[-2:])
    tail_width = F.when(residual > 0, upper_tail - peer_median).otherwise(
        peer_median - lower_tail
    )
    iqr_scale = F.greatest((q3 - q1) / (2 * quartile_z), F.lit(MIN_SPREAD))
    tail_weight = 1 / (1 + (TAIL_PRIOR_RIDES / F.col("peer_rides")) ** 2)
    scale = iqr_scale + tail_weight * F.greatest(
        tail_width / tail_z - iqr_scale, F.lit(0.0)
    )
    return (residual / scale).alias(f"{signal}_deviation")
