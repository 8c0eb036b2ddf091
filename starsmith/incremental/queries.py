"""Jobs that run an initial load from a directory of extracts and then merge its nightly changes.

Tables are stored in the ``current`` layer of ``warehouse``, which defaults to a new warehouse in
the cluster's checkpoint directory. When rerun on the same warehouse, a job skips the initial load
and merges only new extracts.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsmith.clock import AS_OF
from starsmith.incremental import customers, keys, sales
from starsmith.incremental.current import (
    CURRENT,
    CURRENT_CUSTOMERS,
    CURRENT_PRODUCTS,
    CURRENT_SALES,
    CUSTOMER_HISTORY,
    MergedTable,
    erp_tables,
    merged_tables,
)
from starsmith.incremental.deletions import build_deletion_audit
from starsmith.incremental.journal import union_deletions
from starsmith.incremental.merging import merge_nights
from starsmith.incremental.nightly import update_warehouse
from starsmith.operators.staging import union_all
from starsmith.plans.cleansing import cleanse
from starsmith.plans.dimensions import CUSTOMER
from starsmith.plans.layers import read_cleansed
from starsmith.plans.loads import load_gold
from starsmith.plans.summaries import summarize_gold
from starsmith.schemas import (
    CLEANSED,
    CRM_SOURCES,
    CUSTOMERS,
    DELETIONS,
    FACT_SALES,
    PRODUCTS,
    SALES,
)
from starsmith.session import run_in_parallel
from starsmith.sources.tables import read_changes, read_sources, read_table
from starsmith.storage.audit import Load
from starsmith.storage.table import Table
from starsmith.storage.warehouse import Warehouse


def warehouse_nightly_update(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the three CRM change feeds into a published star schema and return control totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_sources(spark, location)
    if not warehouse.is_loaded("gold", FACT_SALES):
        load_gold(Load(warehouse), cleanse(raw, as_of))
    update_warehouse(warehouse, read_changes(spark, location, CRM_SOURCES), as_of, raw)
    return summarize_gold(warehouse)


def upsert_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert customer changes and return each customer with its merge outcome for this run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = CURRENT_CUSTOMERS.start(warehouse, read_sources(spark, location))
    before = table.read()
    CURRENT_CUSTOMERS.catch_up(warehouse, read_changes(spark, location))
    return customers.classify_merge_outcomes(before, table.read())


def customer_history(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the SCD Type 2 customer history and return each version with its validity period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = CUSTOMER_HISTORY.start(warehouse, read_sources(spark, location))
    CUSTOMER_HISTORY.catch_up(warehouse, read_changes(spark, location), batches=1)
    return customers.read_history(table)


def merge_product_versions(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new, backdated and corrected product versions and recompute the affected end dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = CURRENT_PRODUCTS.start(warehouse, read_sources(spark, location))
    CURRENT_PRODUCTS.catch_up(warehouse, read_changes(spark, location))
    return table.read().select(*CLEANSED[PRODUCTS].names)


def upsert_sales(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected order lines into the sales table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = CURRENT_SALES.start(warehouse, read_sources(spark, location))
    CURRENT_SALES.catch_up(warehouse, read_changes(spark, location))
    return table.read()


def refresh_monthly_sales(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge sales changes, refresh affected months, and return every month's old and new totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_sources(spark, location)
    table = CURRENT_SALES.start(warehouse, raw)
    summary = warehouse.partitioned_table(CURRENT, "monthly_sales")
    sales.refresh_summary(summary, table, raw[SALES])
    CURRENT_SALES.catch_up(warehouse, read_changes(spark, location), batches=1)
    sales.refresh_summary(summary, table, raw[SALES])
    return sales.compare_with_initial_load(summary.read())


def revenue_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue as of each extract date, with a breakdown of the changes."""
    raw = read_sources(spark, location)
    changes = read_changes(spark, location)
    return sales.compute_restatements(raw[SALES], changes[SALES])


def merge_erp_changes(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge ERP changes into the demographics, locations and categories tables."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def merge_and_read(target: MergedTable) -> DataFrame:
        table = target.start(warehouse, read_sources(spark, location))
        target.catch_up(warehouse, read_changes(spark, location))
        return table.read().select(lit(target.source).alias("table_name"), "*")

    tables = run_in_parallel(
        spark, (partial(merge_and_read, target) for target in erp_tables(as_of))
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.select(*combined.drop("extract_date").columns, "extract_date")


def merge_source_deletions(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge changes and deletions for all six sources and return an audit row per deleted key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_sources(spark, location)
    changes = read_changes(spark, location)
    deletions = read_table(spark, location, DELETIONS)
    changes_with_deletions = union_deletions(warehouse, changes, deletions)

    def merge_and_audit(target: MergedTable) -> DataFrame:
        table = target.start(warehouse, raw)
        source = target.source
        target.catch_up(warehouse, changes_with_deletions)
        received = raw[source].unionByName(changes[source], allowMissingColumns=True)
        return build_deletion_audit(source, deletions, received, table.read())

    audit_tasks = (partial(merge_and_audit, target) for target in merged_tables(as_of))
    return union_all(run_in_parallel(spark, audit_tasks))


def stable_customer_keys(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an append-only map of stable customer surrogate keys."""
    key_map = _load_key_map(warehouse or Warehouse.scratch(spark), location)
    merge_nights(key_map, read_changes(spark, location)[CUSTOMERS], keys.extend_keys)
    return key_map.read()


def late_customer_rekey(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill customer keys in stored sales and report late-arriving and unresolved customers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    key_map = _load_key_map(warehouse, location)
    table = warehouse.partitioned_table(CURRENT, "keyed_sales")
    if not table.exists():
        keys.load_keyed_sales(
            table, read_cleansed(spark, location)[SALES], key_map.read()
        )
    merge_nights(
        key_map, read_changes(spark, location)[CUSTOMERS], keys.extend_keys, batches=1
    )
    keys.backfill_customer_keys(table, key_map.read())
    return keys.find_late_arriving_customers(table.read(), key_map.read())


def dim_customers_diff(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare full rebuilds of the customer dimension before and after the nightly changes."""
    raw = read_sources(spark, location)
    changes = read_changes(spark, location)[CUSTOMERS].drop("extract_date")
    updated_raw = raw | {CUSTOMERS: raw[CUSTOMERS].unionByName(changes)}
    build_tasks = (
        partial(CUSTOMER.build, cleanse(tables, as_of)) for tables in (raw, updated_raw)
    )
    return keys.compare_dimensions(*run_in_parallel(spark, build_tasks))


def _load_key_map(warehouse: Warehouse, location: str) -> Table:
    table = warehouse.table(CURRENT, "customer_keys")
    if not table.exists():
        keys.initialize_key_map(
            table, read_sources(warehouse.spark, location)[CUSTOMERS]
        )
    return table
