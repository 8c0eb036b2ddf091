"""Streaming deduplication and upsert of raw customer records."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from starsmith.incremental.merging import replace_rows_by_key
from starsmith.plans.cleansing import CUSTOMER_PRECEDENCE, tidy_customers
from starsmith.schemas import CLEANSED, CUSTOMERS
from starsmith.storage.table import KeyedTable
from starsmith.streaming.sinks import into_table


def keep_latest_customers(records: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the latest cleansed record and a running record count for each customer.

    The raw record is also stored, in ``dwh_source``. Incoming records are compared against it, so
    a late-arriving older record never overwrites a newer one.
    """
    updates = records.filter(isnotnull("cst_id")).select(
        "cst_id",
        lit(1).alias("records_seen"),
        struct(*CUSTOMER_PRECEDENCE).alias("dwh_source"),
    )
    table.create(_latest(updates).schema, key=["cst_id"])

    def upsert_batch(batch_df: DataFrame, **notes: Any) -> None:
        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return _latest(existing_df.select(*batch_df.columns).union(batch_df))

        replace_rows_by_key(
            table, batch_df.select("cst_id"), merge_with_existing, **notes
        )

    return into_table(updates, table, upsert_batch)


def _latest(df: DataFrame) -> DataFrame:
    return tidy_customers(
        df.groupBy("cst_id")
        .agg(
            F.sum("records_seen").alias("records_seen"),
            F.max("dwh_source").alias("dwh_source"),
        )
        .select("*", "dwh_source.*")
        .select(*CLEANSED[CUSTOMERS].names, "records_seen", "dwh_source")
    )
