"""Retail analytics on Apache Spark: ingestion, cleaning, a sales star schema and its metrics."""

__version__ = "0.1.0"
