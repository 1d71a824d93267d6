"""Taxi-trip analytics on Spark: ingestion, warehouse, reports, geography and a fare model."""

__version__ = "0.1.0"
