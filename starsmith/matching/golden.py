"""Merge each person's customer records into a single golden record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starsmith.functions.amounts import total
from starsmith.functions.codes import UNKNOWN
from starsmith.operators.lookup import lookup

_ATTRIBUTES = (
    *("customer_number", "first_name", "last_name", "country"),
    *("marital_status", "birthdate", "gender"),
)


def build_golden_records(
    customers: DataFrame, id_mapping: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build one record per ``master_id`` with its latest known attributes and purchase totals.

    ``customers`` is the customer dimension, ``id_mapping`` maps each customer id to a master id,
    and ``sales`` holds cleansed order lines. Each attribute may come from a different record.
    """

    def latest_known_value(name: str) -> Column:
        is_known = ~col(name).cast("string").isin("", UNKNOWN)
        dated_value = struct("create_date", "customer_key", name)
        return F.max(when(is_known, dated_value))[name].alias(name)

    customers_by_master = lookup(customers, id_mapping, "customer_id").groupBy(
        "master_id"
    )
    sales_by_customer = sales.groupBy(col("sls_cust_id").alias("customer_id")).agg(
        count("*").alias("lines"),
        F.sum("sls_sales").alias("revenue"),
        F.min("sls_order_dt").alias("first"),
        F.max("sls_order_dt").alias("last"),
    )
    purchases = (
        id_mapping.join(sales_by_customer, "customer_id", "left")
        .groupBy("master_id")
        .agg(
            count("*").alias("id_count"),
            total("lines").alias("line_count"),
            total("revenue").alias("revenue"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    master_id, id_count, *purchase_columns = purchases.columns
    records = purchases.join(
        customers_by_master.agg(*map(latest_known_value, _ATTRIBUTES)), master_id
    )
    return records.select(master_id, id_count, *_ATTRIBUTES, *purchase_columns)
