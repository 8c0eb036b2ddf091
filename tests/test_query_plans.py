"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from starsmith import schemas
from starsmith.clock import AS_OF
from starsmith.plans.dimensions import PRODUCT, describe_products
from starsmith.plans.layers import read_cleansed, read_star
from starsmith.plans.loads import load_from_raw
from starsmith.plans.star import PublishedStar
from starsmith.quality.gold_checks import find_grain_violations
from starsmith.reports import customers, products, revenue
from starsmith.sources.tables import read_sources
from starsmith.storage.warehouse import Warehouse
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("plans")))
    load_from_raw(warehouse, read_sources(spark, small_dir), AS_OF)
    return warehouse


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_cleansing_avoids_python_udfs_and_shuffles_only_versioned_tables(
    spark, small_dir
):
    expected = dict.fromkeys(schemas.BRONZE, 0) | {
        schemas.CUSTOMERS: 1,
        schemas.PRODUCTS: 2,
    }
    cleansed = read_cleansed(spark, small_dir)
    assert {name: count_shuffles(df) for name, df in cleansed.items()} == expected
    assert not any("Python" in get_physical_plan(df) for df in cleansed.values())


def test_fact_joins_small_dimensions_without_shuffle(spark, small_dir):
    assert count_shuffles(read_star(spark, small_dir).fact()) == 0


def test_current_version_filter_is_pushed_down_to_product_scan(loaded):
    plan = get_physical_plan(
        describe_products(loaded.read_layer("silver")), "formatted"
    )
    assert "PushedFilters: [IsNull(prd_end_dt)]" in plan


def test_fact_only_report_prunes_columns_and_avoids_joins(loaded):
    plan = get_physical_plan(revenue.monthly_trend(PublishedStar(loaded)), "formatted")
    assert "ReadSchema: struct<sales_amount:int>" in plan
    assert "Join" not in plan


def test_fact_is_preaggregated_before_joining_large_dimension(loaded, as_if_large):
    report_df = revenue.revenue_by(PublishedStar(loaded), PRODUCT, "category")
    assert "Broadcast" not in get_physical_plan(report_df)
    assert not any(schemas.FACT_SALES in file for file in report_df.inputFiles())


def test_rankings_apply_top_n_limit_per_partition(loaded):
    star = PublishedStar(loaded)
    assert "TakeOrderedAndProject" in get_physical_plan(customers.top_customers(star))
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(products.best_sellers(star))
    )


def test_month_filter_prunes_fact_partitions(loaded):
    order_lines_df = PublishedStar(loaded).lines("month", "order_date")
    march_df = order_lines_df.filter("month = DATE '2025-03-01'")
    assert re.search(
        r"PartitionFilters: \[.*part", get_physical_plan(march_df, "formatted")
    )
    assert (
        march_df.count()
        == order_lines_df.filter("trunc(order_date, 'MM') = '2025-03-01'").count()
        > 0
    )


def test_grain_check_shuffles_full_rows_only_for_duplicate_keys(loaded):
    plan = get_physical_plan(find_grain_violations(PublishedStar(loaded).fact()))
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftSemi") :]


def test_multiple_distinct_counts_avoid_expand(loaded):
    assert "Expand" not in get_physical_plan(
        customers.customer_report(PublishedStar(loaded), AS_OF.date())
    )
