"""A bike-share data warehouse on Spark that transforms raw feeds into a tested star schema."""

__version__ = "0.1.0"
