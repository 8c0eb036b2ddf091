"""Incrementally maintain the cleansed product versions."""

from typing import Any

from pyspark.sql import DataFrame

from starsmith.incremental.journal import ChangeBatch
from starsmith.incremental.merging import replace_rows_by_key
from starsmith.operators.lookup import LookupTable
from starsmith.operators.staging import materialize
from starsmith.plans.cleansing import derive_product_end_dates, tidy_products
from starsmith.storage.table import KeyedTable


def dated_versions(versions: DataFrame) -> DataFrame:
    """Return cleansed versions with end dates and the full product key in ``dwh_source_key``."""
    return derive_product_end_dates(tidy_products(versions))


def merge_products(table: KeyedTable, update: ChangeBatch, **notes: Any) -> None:
    """Merge product versions by ID and recompute the end dates of every affected product.

    A correction may move a version to another product, so its old product is looked up as well.
    """
    incoming = materialize(tidy_products(update.rows))
    voided_lookup = LookupTable(update.voided, {"record_key": "prd_id"})
    old_product_keys = voided_lookup.join(table.read(), "left_semi").select(
        "dwh_source_key"
    )

    def rebuild(existing: DataFrame) -> DataFrame:
        retained = voided_lookup.join(existing, "left_anti").drop("prd_end_dt")
        return derive_product_end_dates(retained.unionByName(incoming))

    replace_rows_by_key(
        table,
        old_product_keys.union(incoming.select("dwh_source_key")),
        rebuild,
        **notes
    )
