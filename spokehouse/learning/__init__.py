"""Predictive Spark ML models, trained and evaluated with a time-based split."""
