"""Graph jobs that run directly on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.graph import accounts, stations
from spokehouse.models.registry import DataFolder


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank over observed rides, estimating where bikes accumulate."""
    return stations.rank(DataFolder(spark, data_dir).rides())


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical ride time between all station pairs, allowing multiple hops."""
    return stations.compute_travel_times(DataFolder(spark, data_dir).rides())


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas from ride flows for comparison with the official zones."""
    data = DataFolder(spark, data_dir)
    return stations.detect_service_areas(data.rides(), data.stations())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected through shared emails or cards, to find duplicate sign-ups."""
    return accounts.link_accounts(DataFolder(spark, data_dir).read("raw_users"))
