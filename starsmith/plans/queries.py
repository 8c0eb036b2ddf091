"""Load entry points that read a directory of extracts and return the stored results.

Each writes to the given ``warehouse``, or to a new one in the cluster's checkpoint directory by
default. The bronze layer is loaded from the extract that stores a CSV delivery as one row per line.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from starsmith import schemas
from starsmith.clock import AS_OF
from starsmith.operators.lookup import allow_subset_co_partitioning
from starsmith.operators.staging import union_all
from starsmith.plans import loads
from starsmith.plans.dimensions import CUSTOMER, PRODUCT, Dimension
from starsmith.plans.full_load import load_warehouse
from starsmith.plans.layers import read_cleansed, read_raw, read_star
from starsmith.plans.quarantine import quarantine
from starsmith.plans.star import PublishedStar
from starsmith.plans.summaries import summarize_gold, summarize_silver
from starsmith.sources.csv_feed import CsvRules, parse_lines
from starsmith.sources.delivery import get_feed_folders, land_delivery
from starsmith.sources.tables import read_table
from starsmith.storage.audit import Load
from starsmith.storage.scratch import ScratchFolder, scratch_scope
from starsmith.storage.warehouse import Warehouse


def load_bronze(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a CSV delivery into the bronze layer and return per-file ingestion statistics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with scratch_scope():
        loads.load_bronze(
            Load(warehouse), _land_feeds(spark, location, *schemas.BRONZE)
        )
    return warehouse.table("bronze", schemas.FILES).read().drop("file_uri")


def bronze_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload only the raw customer table from its CSV files."""
    return _reload_feed(spark, location, warehouse, schemas.CUSTOMERS)


def bronze_products(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload only the raw product versions from their CSV files."""
    return _reload_feed(spark, location, warehouse, schemas.PRODUCTS)


def bronze_sales(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload only the raw order lines from their CSV files."""
    return _reload_feed(spark, location, warehouse, schemas.SALES)


def bronze_demographics(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload only the raw ERP demographics from their CSV files."""
    return _reload_feed(spark, location, warehouse, schemas.DEMOGRAPHICS)


def bronze_locations(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload only the raw ERP locations from their CSV files."""
    return _reload_feed(spark, location, warehouse, schemas.LOCATIONS)


def bronze_products_quoted(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the raw products from CSV files with quoted fields, keeping every parseable line."""
    rules = CsvRules(quoted=True, max_bad_lines=None)
    return _reload_feed(spark, location, warehouse, schemas.PRODUCTS, rules)


def bronze_rejects(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return malformed lines for upstream correction, without loading the delivery."""
    lines = read_table(spark, location, schemas.DELIVERY_LINES).filter(
        col("line_no") != 1
    )
    rejects_df = union_all(
        parse_lines(lines.filter(col("feed") == feed), schema)
        .filter(isnotnull("reason"))
        .select(*schemas.DELIVERY_AUDIT_SCHEMAS[schemas.REJECTS].names)
        for feed, schema in schemas.BRONZE.items()
    )
    return (warehouse or Warehouse.scratch(spark)).store(
        "bronze", schemas.REJECTS, rejects_df
    )


def load_silver(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild silver and return each table's input/output row counts, null count and duration."""
    raw = read_raw(spark, location)
    load = Load(warehouse or Warehouse.scratch(spark))
    loads.load_silver(load, as_of, raw)
    return summarize_silver(load, raw)


def silver_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the cleansed customers: the latest record per ID, with normalized names and codes."""
    return _rebuild_silver_table(spark, location, warehouse, schemas.CUSTOMERS)


def silver_products(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the cleansed product versions, each ending the day before the next begins."""
    return _rebuild_silver_table(spark, location, warehouse, schemas.PRODUCTS)


def silver_sales(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the cleansed order lines, with parsed dates and corrected amounts and prices."""
    return _rebuild_silver_table(spark, location, warehouse, schemas.SALES)


def silver_demographics(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the cleansed demographics, nulling birthdates that are invalid at ``as_of``."""
    return _rebuild_silver_table(
        spark, location, warehouse, schemas.DEMOGRAPHICS, as_of
    )


def silver_locations(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the cleansed locations, with the CRM's customer numbers and country names."""
    return _rebuild_silver_table(spark, location, warehouse, schemas.LOCATIONS)


def silver_categories(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the product categories to the silver layer unchanged."""
    return _rebuild_silver_table(spark, location, warehouse, schemas.CATEGORIES)


def silver_quarantine(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rows that don't fit the silver schema and return row counts per invalid value."""
    return quarantine(
        warehouse or Warehouse.scratch(spark), read_raw(spark, location), strict
    )


def load_gold(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the star and return each table's row, null and distinct key counts and revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.load_gold(Load(warehouse), read_cleansed(spark, location, as_of))
    return summarize_gold(warehouse)


def load_gold_ignore_case(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the star using case-insensitive join keys and return it denormalized."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.load_gold(
        Load(warehouse), read_cleansed(spark, location, as_of), ignore_case=True
    )
    return PublishedStar(warehouse).wide()


def dim_customers(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the customer dimension: CRM customers with their ERP birthdate and country."""
    return _rebuild_dimension(spark, location, warehouse, CUSTOMER, as_of)


def dim_products(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the dimension of current products with their categories."""
    return _rebuild_dimension(spark, location, warehouse, PRODUCT)


def fact_sales(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the sales fact table and the dimensions it references."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.load_gold(Load(warehouse), read_cleansed(spark, location, as_of))
    return warehouse.table("gold", schemas.FACT_SALES).read()


def sales_wide(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export the star as a denormalized table partitioned by order month, for reporting tools."""
    export_table = (warehouse or Warehouse.scratch(spark)).table(
        "exports", "sales_wide"
    )
    wide_df = read_star(spark, location, as_of).wide(by_month=True)
    with allow_subset_co_partitioning(spark):
        export_table.replace(wide_df, "order_month", gather=False)
    return export_table.read().select(*wide_df.columns)


def warehouse_full_load(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build and validate the whole warehouse from a CSV delivery; return the denormalized star."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with scratch_scope():
        load_warehouse(warehouse, _land_feeds(spark, location, *schemas.BRONZE), as_of)
    return PublishedStar(warehouse).wide()


def _land_feeds(spark: SparkSession, location: str, *feeds: str) -> dict[str, str]:
    """Write the feeds to a landing directory as CSV files and return each feed's path."""
    landing_dir = ScratchFolder(spark, "landing").path
    lines = read_table(spark, location, schemas.DELIVERY_LINES)
    land_delivery(lines.filter(col("feed").isin(*feeds)), landing_dir)
    return {
        feed: folder
        for feed, folder in get_feed_folders(landing_dir).items()
        if feed in feeds
    }


def _reload_feed(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    feed: str,
    rules: CsvRules = CsvRules(),
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    with scratch_scope():
        loads.load_bronze(
            Load(warehouse, job="feed_reload"),
            _land_feeds(spark, location, feed),
            rules,
        )
    return warehouse.table("bronze", feed).read()


def _rebuild_silver_table(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    name: str,
    as_of: datetime = AS_OF,
) -> DataFrame:
    load = Load(warehouse or Warehouse.scratch(spark), job="table_reload")
    loads.load_silver(load, as_of, read_raw(spark, location), sources=[name])
    return (
        load.warehouse.table("silver", name)
        .read()
        .select(*schemas.CLEANSED[name].names)
    )


def _rebuild_dimension(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    dimension: Dimension,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild a dimension and any existing fact table, since the surrogate keys may change."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cleansed = read_cleansed(spark, location, as_of)
    if warehouse.is_loaded("gold", schemas.FACT_SALES):
        loads.reload_dimensions(
            Load(warehouse, job="table_reload"), [dimension], cleansed
        )
        return PublishedStar(warehouse).dimension(dimension)
    with scratch_scope():
        return warehouse.store("gold", dimension.name, dimension.build(cleansed))
