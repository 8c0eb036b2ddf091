"""Transformations from raw (bronze) rows to cleansed (silver) rows.

Only customers and products need a shuffle. The other transformations are row-level, so they also
work unchanged on streaming DataFrames.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, trim, when

from starsmith.functions import codes
from starsmith.functions.amounts import repaired_price, repaired_sales
from starsmith.functions.dates import within_past_years
from starsmith.functions.parsing import compact_date, iso_date, whole_number
from starsmith.operators.versions import derive_end_dates, get_latest_per_key
from starsmith.schemas import (
    CATEGORIES,
    CLEANSED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.sources.tables import Tables

MAX_AGE_YEARS = 100

# The raw record that ranks highest on these columns is the customer's current record.
CUSTOMER_PRECEDENCE = (
    "cst_create_date",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNTS = ("sls_sales", "sls_quantity", "sls_price")

_CODE_MAPPINGS = {
    "cst_marital_status": codes.MARITAL_STATUSES,
    "cst_gndr": codes.CRM_GENDERS,
    "prd_line": codes.PRODUCT_LINES,
    "gen": codes.ERP_GENDERS,
    "cntry": codes.COUNTRIES,
}


def decode_column(column: str) -> Column:
    """Map raw codes to labels. Unmapped countries are kept, as they may already be full names."""
    return codes.code_to_label(
        column, _CODE_MAPPINGS[column], keep_unlisted=column == "cntry"
    )


def tidy_customers(records: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels. Other columns are unchanged."""
    trimmed_names = {name: trim(name) for name in ("cst_firstname", "cst_lastname")}
    labels = {name: decode_column(name) for name in ("cst_marital_status", "cst_gndr")}
    return records.withColumns(trimmed_names | labels)


def get_latest_customer_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer, dropping records with a null id."""
    return get_latest_per_key(
        records.filter(isnotnull("cst_id")), ["cst_id"], CUSTOMER_PRECEDENCE
    )


def clean_customers(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer and standardize it."""
    return tidy_customers(get_latest_customer_records(records))


def tidy_products(versions: DataFrame) -> DataFrame:
    """Cast product columns and split the product key, keeping the original as ``dwh_source_key``."""
    return versions.select(
        "prd_id",
        codes.category_id("prd_key").alias("cat_id"),
        codes.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        when(isnull("prd_cost"), 0)
        .otherwise(whole_number("prd_cost"))
        .alias("prd_cost"),
        decode_column("prd_line").alias("prd_line"),
        iso_date("prd_start_dt").alias("prd_start_dt"),
        col("prd_key").alias("dwh_source_key"),
    )


def derive_product_end_dates(df: DataFrame) -> DataFrame:
    """Set each version's end date to the day before the next version of its source key starts.

    The source end dates are ignored because they overlap and conflict with the start dates.
    """
    tiebreakers = ["prd_id", "prd_nm", "prd_cost", "prd_line"]
    return derive_end_dates(
        df, "dwh_source_key", "prd_start_dt", tiebreakers, "prd_end_dt"
    )


def clean_products(versions: DataFrame) -> DataFrame:
    """Return all product versions with typed columns, a category id and a validity period."""
    return derive_product_end_dates(tidy_products(versions)).select(
        *CLEANSED[PRODUCTS].names
    )


def cast_sales_columns(lines: DataFrame) -> DataFrame:
    """Cast the customer id, dates and amounts of order lines, without repairing any values."""
    return lines.withColumns(
        {"sls_cust_id": whole_number("sls_cust_id", "bigint")}
        | {name: compact_date(name) for name in SALES_DATES}
        | {name: whole_number(name) for name in SALES_AMOUNTS}
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Cast order lines and repair sales and price. Both repairs use the original values."""
    amount_cols = [col(name) for name in SALES_AMOUNTS]
    return cast_sales_columns(lines).withColumns(
        {
            "sls_sales": repaired_sales(*amount_cols),
            "sls_price": repaired_price(*amount_cols),
        }
    )


def clean_demographics(records: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ERP ids to CRM customer numbers, null out invalid birthdates and decode gender."""
    birthdate = col("bdate")
    return records.withColumn("bdate", iso_date("bdate")).withColumns(
        {
            "cid": codes.demographic_customer_number("cid"),
            "bdate": when(
                within_past_years(birthdate, MAX_AGE_YEARS, as_of), birthdate
            ),
            "gen": decode_column("gen"),
        }
    )


def clean_locations(records: DataFrame) -> DataFrame:
    """Convert ERP ids to CRM customer numbers and map country codes to names."""
    customer_number = codes.location_customer_number("cid")
    return records.withColumns(
        {"cid": customer_number, "cntry": decode_column("cntry")}
    )


def cleanse(raw_tables: Mapping[str, DataFrame], as_of: datetime) -> Tables:
    """Return the six cleansed tables, keyed by raw table name. Categories are unchanged."""
    transforms = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: lambda records: clean_demographics(records, as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: lambda records: records,
    }
    return Tables(transforms, lambda name: transforms[name](raw_tables[name]))
