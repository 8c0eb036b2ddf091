"""Run a suite of checks in one job, store their violations and report pass/fail results."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starsmith.operators.staging import union_all
from starsmith.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from starsmith.plans.layers import read_cleansed
from starsmith.plans.loads import read_loaded_layer
from starsmith.plans.star import PublishedStar
from starsmith.quality import gold_checks as gold
from starsmith.quality import source_checks as sources
from starsmith.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from starsmith.session import run_in_parallel
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.warehouse import Warehouse

Checks = Mapping[str, Callable[[], DataFrame]]


def build_source_checks(
    raw: Mapping[str, DataFrame], cleansed: Mapping[str, DataFrame], today: date
) -> Checks:
    """Return the checks for the raw and cleansed layers, keyed by name."""
    return {
        "check_duplicate_ids": lambda: sources.find_duplicate_ids(raw),
        "check_padded_text": lambda: sources.find_untrimmed_text(raw),
        "check_product_rules": lambda: sources.find_product_rule_violations(
            raw[PRODUCTS]
        ),
        "check_sales_dates": lambda: sources.find_invalid_sales_dates(raw[SALES]),
        "check_sales_date_order": lambda: sources.find_misordered_sales_dates(
            raw[SALES]
        ),
        "check_sales_amounts": lambda: sources.find_inconsistent_amounts(raw[SALES]),
        "check_birthdates": lambda: sources.find_implausible_birthdates(
            raw[DEMOGRAPHICS], today
        ),
        "check_erp_orphans": lambda: sources.find_erp_orphans(raw, cleansed[CUSTOMERS]),
        "silver_customer_duplicates": lambda: sources.find_superseded_customers(
            cleansed[CUSTOMERS]
        ),
    }


def build_gold_checks(star: PublishedStar, sales: DataFrame) -> Checks:
    """Return the checks for a star schema built from the cleansed ``sales``, keyed by name."""
    return {
        "customer_key_unique": lambda: gold.find_duplicate_keys(
            star.dimension(CUSTOMER), CUSTOMER.key
        ),
        "product_key_unique": lambda: gold.find_duplicate_keys(
            star.dimension(PRODUCT), PRODUCT.key
        ),
        "check_fact_orphans": lambda: gold.find_orphan_facts(star),
        "check_business_keys": lambda: union_all(
            gold.find_duplicate_business_keys(
                d, star.dimension(d), sales, star.ignore_case
            )
            for d in DIMENSIONS
        ),
        "check_fact_grain": lambda: gold.find_grain_violations(star.fact()),
        "amount_rule": lambda: gold.find_amount_violations(star.fact()),
    }


def run_suite(warehouse: Warehouse, suite: str, checks: Checks) -> DataFrame:
    """Run the checks in parallel and return one pass/fail result per check.

    Each check's violations are stored as ``quality.<check>`` and the results as
    ``quality.verdicts_<suite>``. Violations never abort a suite. If a check raises an exception,
    the other checks finish before it is propagated.
    """

    def run_check(name: str) -> DataFrame:
        with scratch_scope():
            violations = warehouse.store("quality", name, checks[name]())
        return violations.select(
            lit(name).alias("check_name"), count("*").alias("findings")
        )

    counts = union_all(
        run_in_parallel(warehouse.spark, (partial(run_check, name) for name in checks))
    )
    results = counts.withColumn("passed", col("findings") == 0)
    return warehouse.store("quality", f"verdicts_{suite}", results)


def validate(warehouse: Warehouse, today: date) -> DataFrame:
    """Run both suites on a loaded warehouse, store the violations and return pass/fail results."""
    raw = read_loaded_layer(warehouse, "bronze")
    cleansed = read_cleansed(warehouse.spark, warehouse.folder.path)
    suites = {
        "sources": build_source_checks(raw, cleansed, today),
        "gold": build_gold_checks(PublishedStar(warehouse), cleansed[SALES]),
    }
    runs = (
        partial(run_suite, warehouse, suite, checks) for suite, checks in suites.items()
    )
    return union_all(run_in_parallel(warehouse.spark, runs))
