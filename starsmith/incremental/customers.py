"""Incrementally maintain the cleansed customers and their SCD Type 2 history."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, isnull, lead, struct, when

from starsmith.functions.parsing import iso_date
from starsmith.incremental.journal import ChangeBatch
from starsmith.incremental.merging import replace_rows_by_key
from starsmith.operators.versions import get_latest_per_key
from starsmith.plans.cleansing import (
    CUSTOMER_PRECEDENCE,
    get_latest_customer_records,
    tidy_customers,
)
from starsmith.schemas import CLEANSED, CUSTOMERS
from starsmith.storage.table import KeyedTable, Table

_TRACKED_COLUMNS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest cleansed record per customer, with the raw values needed for merging."""
    return _clean_with_source(get_latest_customer_records(_drop_null_ids(records)))


def merge_customers(table: KeyedTable, update: ChangeBatch, **notes: Any) -> None:
    """Upsert raw changes by precedence. A stale change never overwrites a newer record."""
    _rebuild_customers(table, update, current_records, notes)


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each customer in ``after`` as inserted, updated or unchanged by the merge."""
    columns = CLEANSED[CUSTOMERS].names
    new_row = struct(*columns)
    old_row = col("was")
    outcome = (
        when(isnull(old_row), "inserted")
        .when(old_row != new_row, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(before.select("cst_id", new_row.alias("was")), "cst_id", "left")
    return joined.select(*columns, outcome.alias("outcome"))


def daily_records(records: DataFrame) -> DataFrame:
    """Return one record per customer and day, flagging those that start a new version.

    Unchanged records are retained because a late-arriving record dated before one can turn it
    into a new version that reverts the change.
    """
    valid_from = col("valid_from")
    dated = _drop_null_ids(records).withColumn(
        "valid_from", iso_date("cst_create_date")
    )
    # Deduplicate per customer and day, so window partition size is bounded by the number of days.
    keys = ["cst_id", "valid_from"]
    daily = _clean_with_source(
        get_latest_per_key(
            dated.filter(isnotnull(valid_from)), keys, CUSTOMER_PRECEDENCE
        )
    )

    state = struct(*_TRACKED_COLUMNS)
    desc_window = Window.partitionBy("cst_id").orderBy(valid_from.desc())
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_valid_from = F.min(when(col("opens_version"), valid_from)).over(
        later_days_window
    )
    flagged = daily.withColumn(
        "opens_version", ~state.eqNullSafe(lead(state).over(desc_window))
    )
    return flagged.withColumn("valid_to", date_sub(next_valid_from, 1))


def merge_history(table: KeyedTable, update: ChangeBatch, **notes: Any) -> None:
    """Merge raw changes into each customer's history by effective date."""
    _rebuild_customers(table, update, daily_records, notes)


def read_history(table: Table) -> DataFrame:
    """Return one row per customer version, with contiguous, non-overlapping validity periods."""
    is_current = isnull("valid_to").alias("is_current")
    versions = table.read().filter("opens_version")
    return versions.select(
        "cst_id", "valid_from", "valid_to", is_current, *_TRACKED_COLUMNS
    )


def _drop_null_ids(records: DataFrame) -> DataFrame:
    return records.filter(isnotnull("cst_id")).select("cst_id", *CUSTOMER_PRECEDENCE)


def _clean_with_source(records: DataFrame) -> DataFrame:
    # Precedence depends on raw values that cleansing discards, so store the raw record as well.
    return tidy_customers(
        records.withColumn("dwh_source", struct(*CUSTOMER_PRECEDENCE))
    )


def _rebuild_customers(
    table: KeyedTable,
    update: ChangeBatch,
    transform: Callable[[DataFrame], DataFrame],
    notes: dict,
) -> None:
    changes = _drop_null_ids(update.rows)
    deleted_ids = update.voided.toDF("cst_id")

    def rebuild(existing: DataFrame) -> DataFrame:
        existing_raw = existing.join(deleted_ids, "cst_id", "left_anti").select(
            "cst_id", "dwh_source.*"
        )
        return transform(existing_raw.unionByName(changes))

    replace_rows_by_key(
        table, deleted_ids.union(changes.select("cst_id")), rebuild, **notes
    )
