"""Sums, ratios and distances shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"
EARTH_RADIUS_KM = 6371.0


def total(amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts, or null if there are no values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts, or zero if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def weighted_count_if(condition: Column, weight_col: str) -> Column:
    """Compute `count_if` over pre-aggregated rows whose original counts are in `weight_col`."""
    return F.sum(F.when(condition, F.col(weight_col)).otherwise(0))


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two (`latitude`, `longitude`) structs in degrees."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(hav_angle)), F.sqrt(F.abs(1 - hav_angle)))
    )
