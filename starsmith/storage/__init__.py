"""Warehouse tables stored as Parquet directories on any Spark-supported file system."""
