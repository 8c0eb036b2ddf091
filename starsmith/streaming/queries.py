"""Entry points for the streaming jobs. Each runs until all available input is processed.

Tables and checkpoints are stored in the ``live`` layer of ``warehouse``, which defaults to a new
temporary one. When rerun on the same warehouse, a job resumes and reads only new files.
``arrivals`` is the input stream, which defaults to the job's extract files at ``location``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsmith.operators.lookup import lookup
from starsmith.plans.dimensions import DIMENSIONS, Dimension
from starsmith.plans.layers import read_cleansed, read_raw
from starsmith.plans.star import DerivedStar
from starsmith.schemas import (
    CUSTOMERS,
    DELIVERY_LINES,
    FACT_SALES,
    FILES,
    INPUTS,
    SALES,
    SALES_CHANGES,
)
from starsmith.session import run_in_parallel
from starsmith.sources.delivery import get_feed_folders, land_delivery
from starsmith.sources.tables import extract_path, read_table
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.warehouse import Warehouse
from starsmith.streaming import customers, ingest, sales
from starsmith.streaming.backfill import stream_files
from starsmith.streaming.sinks import drain_streams

LAYER = "live"

_LANDING = "_landing"


def stream_bronze_ingest(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    delivery: DataFrame | None = None,
) -> DataFrame:
    """Land a delivery's new files, ingest each exactly once and return the totals per feed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = (
        read_table(spark, location, DELIVERY_LINES) if delivery is None else delivery
    )
    landing_path = warehouse.folder / _LANDING
    file_audit = warehouse.table("bronze", FILES)
    if _LANDING in warehouse.folder:
        # A previous run may have stopped after landing its files but before ingesting them.
        drain_streams(*ingest.ingest_feeds(warehouse, get_feed_folders(landing_path)))
    if file_audit.exists():
        processed_files = file_audit.read().select("feed", "file_name")
        lines = lookup(lines, processed_files, processed_files.columns, "left_anti")
    land_delivery(lines, landing_path)
    drain_streams(*ingest.ingest_feeds(warehouse, get_feed_folders(landing_path)))
    return ingest.feed_totals(warehouse)


def stream_fact_sales(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Build the sales fact table from a stream of raw order lines, creating missing dimensions."""
    warehouse, cleansed = warehouse or Warehouse.scratch(spark), read_cleansed(
        spark, location
    )

    def ensure_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        table = warehouse.table(LAYER, dimension.name)
        if not table.exists():
            with scratch_scope():
                table.replace(dimension.build(cleansed))
        warehouse.publish(LAYER, dimension.name)
        return dimension.name, table.read()

    dimensions = dict(
        run_in_parallel(spark, (partial(ensure_dimension, d) for d in DIMENSIONS))
    )
    job = partial(sales.append_facts, star=DerivedStar(cleansed, dimensions))
    return _run_streaming_job(
        job, _stream(spark, location, SALES, arrivals), warehouse, FACT_SALES
    )


def stream_daily_revenue(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate revenue by day and product line, attributing late lines to their event date."""
    job = partial(
        sales.total_daily_revenue, star=DerivedStar(read_cleansed(spark, location))
    )
    return _run_streaming_job(
        job, _stream(spark, location, SALES, arrivals), warehouse, "daily_revenue"
    )


def stream_sales_dedup(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate nightly order lines that the source sends more than once."""
    changes = _stream(spark, location, SALES_CHANGES, arrivals)
    return _run_streaming_job(
        sales.drop_resent_lines, changes, warehouse, "distinct_sales_changes"
    )


def stream_latest_customers(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Maintain the latest cleansed record for each customer, handling out-of-order arrivals."""
    records = _stream(spark, location, CUSTOMERS, arrivals)
    return _run_streaming_job(
        customers.keep_latest_customers, records, warehouse, "customers"
    ).drop("dwh_source")


def stream_quality_monitor(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Count each night's lines with invalid dates or amounts, unknown customers or long delays."""
    job = partial(
        sales.monitor_quality, customer_records=read_raw(spark, location)[CUSTOMERS]
    )
    changes = _stream(spark, location, SALES_CHANGES, arrivals)
    return _run_streaming_job(job, changes, warehouse, "nightly_quality")


def stream_buying_spells(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each customer's orders, grouping consecutive orders at most 30 days apart."""
    lines = _stream(spark, location, SALES, arrivals)
    return _run_streaming_job(
        sales.follow_buying_spells, lines, warehouse, "buying_spells"
    )


def _stream(
    spark: SparkSession, location: str, name: str, arrivals: DataFrame | None
) -> DataFrame:
    if arrivals is not None:
        return arrivals
    return stream_files(spark, extract_path(location, name), INPUTS[name])


def _run_streaming_job(
    job: Callable[..., DataStreamWriter],
    stream: DataFrame,
    warehouse: Warehouse | None,
    name: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(stream.sparkSession)
    table = warehouse.keyed_table(LAYER, name)
    with scratch_scope():
        drain_streams(job(stream, table=table))
    warehouse.publish(LAYER, name)
    return table.read()
