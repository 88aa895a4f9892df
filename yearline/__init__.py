"""Incremental bronze, silver and gold layers for yearly indicators, on Spark and Parquet."""

__version__ = "0.1.0"
