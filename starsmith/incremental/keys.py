"""Maintain stable customer surrogate keys and the sales that reference them.

A full rebuild renumbers the dimension, so one new customer shifts every key that sorts after it.
A persisted key map avoids this; the trade-off is that keys follow arrival order, not ID order.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsmith.functions.amounts import total
from starsmith.operators.lookup import lookup
from starsmith.operators.ordering import add_row_number
from starsmith.storage.table import PartitionedTable, Table

_PENDING = "waiting"


def initialize_key_map(table: Table, records: DataFrame) -> None:
    """Initialize the map from customer ID to surrogate key, in ascending ID order."""
    ids = _get_first_seen_dates(
        records.withColumn("extract_date", lit(None).cast("date"))
    )
    table.replace(_assign_surrogate_keys(ids, start=1))


def extend_keys(table: Table, changes: DataFrame, **notes: Any) -> None:
    """Assign the next available keys to new IDs in arrival order. Existing keys never change."""
    existing_keys = table.read()
    new_ids = _get_first_seen_dates(changes).join(
        existing_keys, "customer_id", "left_anti"
    )
    table.append(
        _assign_surrogate_keys(new_ids, start=_get_max_key(existing_keys) + 1), **notes
    )


def load_keyed_sales(
    table: PartitionedTable, sales: DataFrame, key_map: DataFrame
) -> None:
    """Write cleansed sales with customer keys, partitioning unresolved lines separately."""
    pending_condition = "customer_key IS NULL AND sls_cust_id IS NOT NULL"
    table.load(
        _with_customer_key(sales, key_map),
        f"if({pending_condition}, '{_PENDING}', 'settled')",
        gather=False,
    )


def backfill_customer_keys(table: PartitionedTable, key_map: DataFrame) -> None:
    """Backfill keys for late-arriving customers. Only pending lines are read and rewritten."""
    pending_sales = table.read_parts({_PENDING}).drop("customer_key")
    table.exchange({_PENDING}, _with_customer_key(pending_sales, key_map))


def find_late_arriving_customers(
    keyed_sales: DataFrame, key_map: DataFrame
) -> DataFrame:
    """Return sales totals and arrival date, if any, per customer missing from the initial load."""
    # Keys are assigned in arrival order, so predicate pushdown skips initial-load customers' lines.
    max_initial_key = _get_max_key(key_map.filter(isnull("first_seen")))
    resolved_dates = key_map.select(
        "customer_id", col("first_seen").alias("resolved_on")
    ).dropna()
    return (
        keyed_sales.filter(
            isnull("customer_key") | (col("customer_key") > max_initial_key)
        )
        .filter(isnotnull("sls_cust_id"))
        .groupBy(col("sls_cust_id").alias("customer_id"), "customer_key")
        .agg(count("*").alias("line_count"), total("sls_sales").alias("revenue"))
        .join(resolved_dates, "customer_id", "left")
        .select("customer_id", "customer_key", "resolved_on", "line_count", "revenue")
    )


def compare_dimensions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers that a dimension rebuild added, changed or only renumbered.

    A customer with several rows is represented by the one with the smallest key.
    """
    attributes = [
        name for name in new.columns if name not in ("customer_key", "customer_id")
    ]

    def get_first_per_customer(dimension: DataFrame, alias: str) -> DataFrame:
        first_row = F.min(struct("customer_key", *attributes))
        return dimension.groupBy("customer_id").agg(first_row.alias(alias))

    old_row = col("was")
    new_row = col("now")
    is_new = isnull("was")
    changed_columns = (
        when(~is_new & ~old_row[name].eqNullSafe(new_row[name]), name)
        for name in attributes
    )
    has_changed = col("changed_columns") != ""
    change_type = (
        when(is_new, "added").when(has_changed, "changed").otherwise("renumbered")
    )
    return (
        get_first_per_customer(new, "now")
        .join(get_first_per_customer(old, "was"), "customer_id", "left")
        .filter(~old_row.eqNullSafe(new_row))
        .withColumn("changed_columns", concat_ws(",", *changed_columns))
        .select(
            "customer_id",
            change_type.alias("change_type"),
            old_row["customer_key"].alias("old_key"),
            new_row["customer_key"].alias("new_key"),
            "changed_columns",
        )
    )


def _get_first_seen_dates(records: DataFrame) -> DataFrame:
    return (
        records.filter(isnotnull("cst_id"))
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(F.min("extract_date").alias("first_seen"))
    )


def _assign_surrogate_keys(ids: DataFrame, start: int) -> DataFrame:
    numbered = add_row_number(ids, ["first_seen", "customer_id"], "customer_key", start)
    return numbered.select("customer_id", "customer_key", "first_seen")


def _get_max_key(key_map: DataFrame) -> int:
    return key_map.select(F.max("customer_key")).first()[0] or 0


def _with_customer_key(sales: DataFrame, key_map: DataFrame) -> DataFrame:
    return lookup(
        sales,
        key_map.select("customer_id", "customer_key"),
        {"customer_id": "sls_cust_id"},
    )
