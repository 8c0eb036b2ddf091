"""Approximate queries over the warehouse or extract directory at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from starsmith.estimates import sketches
from starsmith.plans.layers import read_cleansed, read_raw, read_star
from starsmith.reports.orders import roll_up_orders
from starsmith.schemas import SALES
from starsmith.storage.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store buyer sketches per category and month, and roll them up into distinct counts."""
    buyer_sketches = sketches.buyer_sketches(read_star(spark, location))
    stored = (warehouse or Warehouse.scratch(spark)).store(
        "gold", "buyer_sketches", buyer_sketches
    )
    return sketches.roll_up_buyers(stored)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of order value per month."""
    return sketches.order_value_quantiles(
        roll_up_orders(read_cleansed(spark, location)[SALES])
    )


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find customer and product keys that each account for at least 1% of raw order lines."""
    return sketches.find_heavy_hitters(
        read_raw(spark, location)[SALES], ["sls_cust_id", "sls_prd_key"]
    )


def approx_key_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the overlap in customer numbers between the CRM and ERP extracts."""
    return sketches.customer_number_overlap(read_raw(spark, location))
