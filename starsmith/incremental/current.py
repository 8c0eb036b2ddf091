"""The ``current`` layer: cleansed tables loaded once, then updated from their change logs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsmith import schemas
from starsmith.incremental import customers, products
from starsmith.incremental.journal import (
    BASE_LOAD_KEY,
    ChangeLog,
    ChangeBatch,
    get_last_full_load_id,
)
from starsmith.incremental.merging import LAST_NIGHT, NIGHTS, merge_nights
from starsmith.plans.cleansing import clean_demographics, clean_locations, clean_sales
from starsmith.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.sources.tables import Tables
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.table import KeyedTable
from starsmith.storage.warehouse import Warehouse

CURRENT = "current"
# Metadata key for the last bronze table version applied to a merged table.
RAW_VERSION = "bronze_version"


@dataclass(frozen=True)
class MergedTable:
    """A table built from a raw ``source`` and incrementally updated with that source's changes.

    ``build`` transforms raw rows into stored rows, and ``key`` is the upsert key. It matches the
    source record key unless the table defines a custom ``merge(table, batch, **metadata)``.
    """

    name: str
    source: str
    key: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    merge: Callable[..., None] | None = None

    def is_started(self, warehouse: Warehouse) -> bool:
        """Return whether the stored table is based on the source's latest full load."""
        return _is_based_on_latest_load(warehouse, self.name, self.source)

    def start(self, warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> KeyedTable:
        """Sync the stored table with its bronze table and return it.

        The table is built from ``raw`` initially and after each full load. Files ingested since
        then are merged as if part of that load, so they never revert a change or a deletion.
        """
        table = warehouse.keyed_table(CURRENT, self.name)
        change_log = ChangeLog(warehouse, self.source)
        bronze = warehouse.table("bronze", self.source)
        applied_version = table.note(RAW_VERSION)
        latest_version = bronze.version().number
        metadata = {BASE_LOAD_KEY: change_log.basis, RAW_VERSION: latest_version}
        is_started = self.is_started(warehouse)
        if is_started and applied_version == latest_version:
            return table

        has_change_log = is_started and change_log.is_open
        appended = (
            bronze.appended_between(applied_version, latest_version)
            if has_change_log
            else None
        )
        with scratch_scope():
            if appended is not None:
                all_changes = change_log.update()
                base_rows = _with_null_extract_date(
                    change_log.surviving(appended, all_changes)
                )
                self._apply(
                    table, ChangeBatch(all_changes.voided.limit(0), base_rows), metadata
                )
            elif has_change_log:
                all_changes = change_log.update()
                base_rows = _with_null_extract_date(
                    change_log.surviving(raw[self.source], all_changes)
                )
                metadata |= {
                    NIGHTS: table.note(NIGHTS, []),
                    LAST_NIGHT: table.note(LAST_NIGHT),
                }
                table.load(
                    self.build(base_rows.unionByName(all_changes.rows)),
                    self.key,
                    **metadata
                )
            else:
                table.load(
                    self.build(_with_null_extract_date(raw[self.source])),
                    self.key,
                    **metadata
                )
        return table

    def catch_up(
        self, warehouse: Warehouse, changes: Mapping[str, DataFrame], batches: int = 2
    ) -> None:
        """Merge pending nightly changes in up to ``batches`` batches. Call ``start`` first."""
        table = warehouse.keyed_table(CURRENT, self.name)
        change_log = ChangeLog(warehouse, self.source)
        change_log.record(changes[self.source])
        merge_nights(
            table, change_log.entries(), partial(self.merge_batch, change_log), batches
        )

    def merge_batch(
        self,
        change_log: ChangeLog,
        table: KeyedTable,
        batch: DataFrame,
        **metadata: Any
    ) -> None:
        """Idempotently apply the logged changes for the keys in ``batch``."""
        end_date = date.fromisoformat(
            metadata.get(LAST_NIGHT) or table.note(LAST_NIGHT)
        )
        self._apply(table, change_log.update(batch, end_date), metadata)

    def _apply(
        self, table: KeyedTable, batch: ChangeBatch, metadata: dict[str, Any]
    ) -> None:
        if self.merge:
            self.merge(table, batch, **metadata)
        else:
            table.upsert(batch.voided, self.build(batch.rows), **metadata)


CURRENT_CUSTOMERS = MergedTable(
    CUSTOMERS,
    CUSTOMERS,
    ("cst_id",),
    customers.current_records,
    customers.merge_customers,
)
CUSTOMER_HISTORY = MergedTable(
    "customer_history",
    CUSTOMERS,
    ("cst_id",),
    customers.daily_records,
    customers.merge_history,
)
CURRENT_PRODUCTS = MergedTable(
    PRODUCTS,
    PRODUCTS,
    ("dwh_source_key",),
    products.dated_versions,
    products.merge_products,
)
CURRENT_SALES = MergedTable(
    SALES, SALES, ("trim(sls_ord_num)", "trim(sls_prd_key)"), clean_sales
)


def erp_tables(as_of: datetime) -> list[MergedTable]:
    """Return the merged ERP tables. Birthdates are validated against ``as_of``."""
    build_demographics = partial(clean_demographics, as_of=as_of)
    return [
        MergedTable(DEMOGRAPHICS, DEMOGRAPHICS, ("trim(cid)",), build_demographics),
        MergedTable(LOCATIONS, LOCATIONS, ("trim(cid)",), clean_locations),
        MergedTable(CATEGORIES, CATEGORIES, ("trim(id)",), lambda df: df),
    ]


def merged_tables(as_of: datetime) -> list[MergedTable]:
    """Return the merged table for each of the six sources."""
    return [CURRENT_CUSTOMERS, CURRENT_PRODUCTS, CURRENT_SALES, *erp_tables(as_of)]


def apply_merged_tables(
    warehouse: Warehouse, cleansed: Mapping[str, DataFrame]
) -> Tables:
    """Return the last full load's cleansed tables, substituting merged tables where available."""

    def read_latest(name: str) -> DataFrame:
        is_merged = _is_based_on_latest_load(warehouse, name, name)
        df = warehouse.table(CURRENT, name).read() if is_merged else cleansed[name]
        return df.select(*schemas.CLEANSED[name].names)

    return Tables(schemas.CLEANSED, read_latest)


def _is_based_on_latest_load(warehouse: Warehouse, name: str, source: str) -> bool:
    base_load_id = warehouse.table(CURRENT, name).note(BASE_LOAD_KEY)
    return base_load_id is not None and base_load_id == get_last_full_load_id(
        warehouse, source
    )


def _with_null_extract_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("extract_date", lit(None).cast("date"))
