"""Data quality checks and profiles for the warehouse or extract directory at ``location``.

The suites write their violations to the given ``warehouse``, which defaults to a new one in the
cluster's checkpoint directory.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsmith.clock import AS_OF
from starsmith.operators.staging import union_all
from starsmith.plans.dimensions import DIMENSIONS, Dimension
from starsmith.plans.layers import read_merged_raw, read_cleansed, read_raw, read_star
from starsmith.plans.loads import build_staging_star
from starsmith.plans.star import DerivedStar, PublishedStar
from starsmith.quality import gold_checks, profiles, source_checks, suites
from starsmith.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from starsmith.session import run_in_parallel
from starsmith.storage.warehouse import Warehouse


def check_suite_sources(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the raw and cleansed layer checks, store the violations and return pass/fail results."""
    raw = read_raw(spark, location)
    cleansed = read_cleansed(spark, location, as_of)
    checks = suites.build_source_checks(raw, cleansed, as_of.date())
    return suites.run_suite(warehouse or Warehouse.scratch(spark), "sources", checks)


def check_suite_gold(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check the published star schema, store the violations and return pass/fail results.

    If no star schema has been published yet, a staging one is built first.
    """
    input_warehouse = Warehouse(spark, location)
    cleansed = read_cleansed(spark, location, as_of)
    star = (
        PublishedStar(input_warehouse)
        if input_warehouse.has_layer("gold")
        else build_staging_star(cleansed)
    )
    checks = suites.build_gold_checks(star, cleansed[SALES])
    return suites.run_suite(warehouse or Warehouse.scratch(spark), "gold", checks)


def check_duplicate_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return raw customer and product ids that are duplicated or null."""
    return source_checks.find_duplicate_ids(read_raw(spark, location))


def check_superseded_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return customer records that deduplication drops in favor of a later record."""
    return source_checks.find_superseded_customers(read_raw(spark, location)[CUSTOMERS])


def check_padded_text(spark: SparkSession, location: str) -> DataFrame:
    """Return names and category values with leading or trailing spaces."""
    return source_checks.find_untrimmed_text(read_raw(spark, location))


def check_code_values(spark: SparkSession, location: str) -> DataFrame:
    """Return each coded column's distinct raw values with their cleansed values."""
    return profiles.profile_code_values(read_raw(spark, location))


def check_product_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return raw product versions with a missing or invalid cost, or a start after their end."""
    return source_checks.find_product_rule_violations(
        read_raw(spark, location)[PRODUCTS]
    )


def check_product_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return raw product versions that overlap the next version or leave a gap before it."""
    return source_checks.find_period_gaps_and_overlaps(
        read_raw(spark, location)[PRODUCTS]
    )


def check_sales_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return order, ship and due dates that aren't valid ``yyyyMMdd`` dates."""
    return source_checks.find_invalid_sales_dates(read_raw(spark, location)[SALES])


def check_sales_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines whose order date is after their ship or due date."""
    return source_checks.find_misordered_sales_dates(read_raw(spark, location)[SALES])


def check_sales_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Return amount, quantity and price combinations that are non-positive or inconsistent."""
    return source_checks.find_inconsistent_amounts(read_raw(spark, location)[SALES])


def check_order_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Return orders whose lines have conflicting customers or order dates."""
    return source_checks.find_inconsistent_orders(read_cleansed(spark, location)[SALES])


def check_birthdates(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    earliest: date = source_checks.EARLIEST_PLAUSIBLE_BIRTHDATE,
) -> DataFrame:
    """Return ERP records whose birthdate is unparseable, implausibly early or in the future."""
    demographics = read_raw(spark, location)[DEMOGRAPHICS]
    return source_checks.find_implausible_birthdates(
        demographics, as_of.date(), earliest
    )


def check_erp_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP records with no matching CRM customer; empty if any CRM number is null."""
    customers = read_cleansed(spark, location)[CUSTOMERS]
    return source_checks.find_erp_orphans(read_raw(spark, location), customers)


def check_erp_unmatched(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP records that don't join to the customer dimension; null numbers never match."""
    customers = read_cleansed(spark, location)[CUSTOMERS]
    return source_checks.find_erp_orphans(
        read_raw(spark, location), customers, nulls_could_match=False
    )


def check_key_case(spark: SparkSession, location: str) -> DataFrame:
    """Return product, category and customer join keys that only match case-insensitively."""
    return source_checks.find_key_case_mismatches(read_cleansed(spark, location))


def check_retired_but_active(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return products retired in the source but current in the warehouse, and count later sales."""
    versions = read_raw(spark, location)[PRODUCTS]
    sales = read_cleansed(spark, location)[SALES]
    return source_checks.find_retired_active_products(versions, sales, as_of.date())


def check_fact_orphans(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return sales with no matching product or customer, including source keys for tracing."""
    # Derive the star schema because the stored fact table no longer has the source keys.
    star = DerivedStar(read_cleansed(spark, location, as_of))
    return gold_checks.find_orphan_facts(star, "sls_prd_key", "sls_cust_id")


def check_business_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each dimension's duplicate business keys and count the order lines they fan out."""
    cleansed = read_cleansed(spark, location)

    def check_dimension(dimension: Dimension) -> DataFrame:
        dim_df = dimension.describe(cleansed)
        return gold_checks.find_duplicate_business_keys(
            dimension, dim_df, cleansed[SALES]
        )

    return union_all(
        run_in_parallel(spark, (partial(check_dimension, d) for d in DIMENSIONS))
    )


def check_fact_grain(spark: SparkSession, location: str) -> DataFrame:
    """Return (order, product) pairs that appear on more than one fact row."""
    return gold_checks.find_grain_violations(
        gold_checks.find_orders_with_duplicate_products(read_star(spark, location))
    )


def sales_repair_preview(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines with inconsistent amounts, before and after repair."""
    return source_checks.preview_sales_repairs(read_raw(spark, location)[SALES])


def reconcile_layers(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile monthly row counts and revenue from the raw layer through to the star schema."""
    raw_sales = read_merged_raw(spark, location)[SALES]
    return profiles.reconcile_sales(raw_sales, read_star(spark, location))


def customer_source_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Return customers that are missing, duplicated or inconsistent in the CRM and ERP tables."""
    return profiles.find_source_mismatches(read_cleansed(spark, location))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every raw column for review before a load."""
    return profiles.profile_columns(read_raw(spark, location))
