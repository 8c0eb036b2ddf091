"""Read layers from a ``location``: either a warehouse or a directory of raw Parquet extracts.

Persisted layers are read directly. Missing layers are derived on the fly from the upstream layer,
so every check, report and model can also run on extracts that have not been loaded.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from starsmith.clock import AS_OF
from starsmith.incremental.current import apply_merged_tables
from starsmith.incremental.journal import ChangeLog
from starsmith.plans.cleansing import cleanse
from starsmith.plans.star import DerivedStar, PublishedStar, Star
from starsmith.sources.tables import Tables, read_sources
from starsmith.storage.warehouse import Warehouse


def read_raw(spark: SparkSession, location: str) -> Tables:
    """Read the six raw tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.has_layer("bronze"):
        return warehouse.read_layer("bronze")
    return read_sources(spark, location)


def read_merged_raw(spark: SparkSession, location: str) -> Tables:
    """Read the six raw tables, applying any changes merged since the last full load."""
    warehouse = Warehouse(spark, location)
    raw_tables = read_raw(spark, location)
    return Tables(
        raw_tables, lambda name: ChangeLog(warehouse, name).applied_to(raw_tables[name])
    )


def read_cleansed(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> Tables:
    """Read the six cleansed tables, applying any changes merged since the last full load."""
    warehouse = Warehouse(spark, location)
    if not warehouse.has_layer("silver"):
        return apply_merged_tables(warehouse, cleanse(read_raw(spark, location), as_of))
    return apply_merged_tables(warehouse, warehouse.read_layer("silver"))


def read_star(spark: SparkSession, location: str, as_of: datetime = AS_OF) -> Star:
    """Read the star schema from the gold layer, or derive it from the cleansed tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.has_layer("gold"):
        return PublishedStar(warehouse)
    return DerivedStar(read_cleansed(spark, location, as_of))
