"""Warehouse load and maintenance jobs."""
