"""Tests that queries minimize shuffles of large tables and handle data skew."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import bool_or, count

from starsmith import schemas, session
from starsmith.incremental import queries as incremental
from starsmith.operators.lookup import LookupTable, allow_subset_co_partitioning
from starsmith.operators.staging import materialize
from starsmith.plans import queries as plans
from starsmith.plans.layers import read_cleansed, read_star
from starsmith.plans.star import DerivedStar
from starsmith.quality import queries as quality
from starsmith.reports import queries as reports
from starsmith.reports.products import product_report
from starsmith.session import settings
from starsmith.sql_definitions import get_definition
from starsmith.storage.table import Table
from starsmith.streaming import queries as streaming
from starsmith.streaming.sinks import into_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    rows_of,
    write_extracts,
)

DIMENSION_KEY_SHUFFLE_PATTERN = (
    r"Exchange hashpartitioning\([^\n]*sls_(cust_id|prd_key)"
)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Synthetic extracts with null dates, duplicate sales, and unknown customers and products."""
    days = ["20250105", "20250206", None]
    sales_rows = [
        (
            f"SO{n // 2}",
            f"P{n % 43}",
            str(n % 47),
            *[days[n % 3]] * 3,
            str(n + 1),
            "1",
            str(n + 1),
        )
        for n in range(300)
    ]
    tables = {
        schemas.CUSTOMERS: [
            (n, f"KU{n}", "A", "B", "S", "F", "2020-01-01") for n in range(40)
        ],
        schemas.PRODUCTS: [
            (n, f"AA-BB-P{n}", "C", "1", "", "2020-01-01", None) for n in range(40)
        ],
        schemas.SALES: sales_rows + sales_rows[:3],
        schemas.SALES_CHANGES: [
            (*row, date(2026, 6, n)) for row in sales_rows[:9] for n in (1, 2)
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("shop"), tables)


def test_compacts_when_replaced_keys_exceed_broadcast_threshold(spark, warehouse):
    table = warehouse.keyed_table("current", "numbers")
    table.load(spark.range(10), ["id"])
    table.upsert(spark.range(5), spark.range(1))
    table.compact_if_costly()
    assert table.version().replaced
    with settings(spark, LARGE_DATA_CONF):
        table.compact_if_costly()
        assert "Exchange" not in get_physical_plan(table.read())
    assert rows_of(table.read()) == [(0,), (5,), (6,), (7,), (8,), (9,)]


def test_large_dimension_joins_reuse_month_partitioning(
    spark, shop_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("starsmith.plans.star.ROWS_PER_TASK", 30)
    wide_df = read_star(spark, shop_dir).wide(by_month=True)
    with allow_subset_co_partitioning(spark):
        assert not re.search(DIMENSION_KEY_SHUFFLE_PATTERN, get_physical_plan(wide_df))
        assert get_physical_plan(wide_df).count("Exchange hashpartitioning(lot#") == 1
        assert_matches_sql(wide_df, shop_dir, get_definition("sales_wide"))


def test_prepartitioned_rows_are_written_without_shuffle(spark, warehouse):
    table = warehouse.table("exports", "numbers")
    table.replace(
        spark.range(0, 30, 1, 3).selectExpr("id", "'a' AS kind"), "kind", gather=False
    )
    assert len(table.read().inputFiles()) == 3


def test_order_exceeding_bucket_limit_falls_back_to_rebalance(
    spark, shop_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("starsmith.plans.star._LARGEST_BUCKET", 1)
    assert "REBALANCE" in get_physical_plan(
        read_star(spark, shop_dir).fact(by_month=True)
    )


@pytest.fixture
def extra_shuffles(as_if_large, monkeypatch):
    """Record whether each partitioned write repartitions or shuffles sales on a dimension key."""
    original_write, shuffle_flags = Table._write, []

    def spy_write(table, df, *partition_by, gather=True):
        if partition_by:
            shuffle_flags.append(
                gather
                or bool(re.search(DIMENSION_KEY_SHUFFLE_PATTERN, get_physical_plan(df)))
            )
        return original_write(table, df, *partition_by, gather=gather)

    monkeypatch.setattr(Table, "_write", spy_write)
    return shuffle_flags


def test_fact_load_shuffles_sales_once(spark, shop_dir, extra_shuffles):
    assert_matches_sql(
        plans.fact_sales(spark, shop_dir), shop_dir, get_definition("fact_sales")
    )
    assert extra_shuffles == [False]


def test_column_profile_plan_has_no_sort_or_expand(spark, shop_dir):
    profile_df = quality.column_profile(spark, shop_dir)
    assert not re.search("Sort|Expand", get_physical_plan(profile_df))
    assert_matches_sql(profile_df, shop_dir, get_definition("column_profile"))


def test_totals_are_not_materialized_at_customer_product_grain(spark, shop_dir):
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_id", "'Peru' AS country"
    )
    star = DerivedStar(
        read_cleansed(spark, shop_dir), {schemas.DIM_CUSTOMERS: customers_df}
    )
    group_cols = ("country", "product_number", "product_line")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        totals_df = star.totals(*group_cols, revenue="sales_amount")
    assert spark.read.parquet(*totals_df.inputFiles()).count() == 43 + 40
    assert rows_of(totals_df) == rows_of(
        star.totals(*group_cols, revenue="sales_amount")
    )


def test_restatements_join_initial_load_once_without_raw_columns(
    spark, shop_dir, as_if_large, monkeypatch
):
    original_join = LookupTable.join
    joined_columns = []

    def spy_join(table, df, *args):
        joined_columns.append(df.columns)
        return original_join(table, df, *args)

    monkeypatch.setattr(LookupTable, "join", spy_join)
    restatements_df = incremental.revenue_restatements(spark, shop_dir)
    assert_matches_sql(
        restatements_df, shop_dir, get_definition("revenue_restatements")
    )
    assert joined_columns == [
        ["record_key", "product_number", "extract_date", "month", "amount"]
    ]


def test_grain_check_looks_up_customer_keys_only_for_orders_with_duplicates(
    spark, shop_dir
):
    violations_df = quality.check_fact_grain(spark, shop_dir)
    assert not any(schemas.SALES in file for file in violations_df.inputFiles())
    assert violations_df.count() == 3
    assert_matches_sql(violations_df, shop_dir, get_definition("check_fact_grain"))


def test_cube_partition_count_scales_with_row_count(spark, shop_dir, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    cube_df = reports.revenue_cube(spark, shop_dir)
    assert re.search(
        r"hashpartitioning\(order_number#\d+, 16\), REPARTITION_BY_NUM",
        get_physical_plan(cube_df),
    )
    assert_matches_sql(cube_df, shop_dir, get_definition("revenue_cube"))


def test_streaming_fact_is_cleansed_per_micro_batch(spark, shop_dir, monkeypatch):
    stream_dtypes = []

    def spy_into_table(stream, table, write):
        stream_dtypes.append({dtype for _, dtype in stream.dtypes})
        return into_table(stream, table, write)

    monkeypatch.setattr("starsmith.streaming.sales.into_table", spy_into_table)
    fact_df = streaming.stream_fact_sales(spark, shop_dir)
    assert_matches_sql(fact_df, shop_dir, get_definition("fact_sales"))
    assert stream_dtypes == [{"string"}]


def test_case_insensitive_load_shuffles_sales_once(spark, shop_dir, extra_shuffles):
    wide_df = plans.load_gold_ignore_case(spark, shop_dir)
    assert_matches_sql(wide_df, shop_dir, get_definition("load_gold_ignore_case"))
    assert extra_shuffles == [False]


def test_bucketing_is_preserved_regardless_of_shuffle_partition_count(
    spark, shop_dir, as_if_large
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "9"}
    ), allow_subset_co_partitioning(spark):
        fact_df = read_star(spark, shop_dir).fact(by_month=True)
        assert not re.search(DIMENSION_KEY_SHUFFLE_PATTERN, get_physical_plan(fact_df))
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\([^\n]*_asked",
                    get_physical_plan(fact_df),
                )
            )
            == 2
        )
        assert_matches_sql(fact_df, shop_dir, get_definition("fact_sales"))


def test_published_fact_is_denormalized_with_one_shuffle(
    spark, shop_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("starsmith.plans.star.ROWS_PER_TASK", 30)
    wide_df = plans.load_gold_ignore_case(spark, shop_dir)
    assert not re.search(
        r"Exchange [^\n]*[( ](customer|product)_key#", get_physical_plan(wide_df)
    )
    assert len(re.findall(r"Exchange [^\n]*\(lot#", get_physical_plan(wide_df))) == 1
    assert_matches_sql(wide_df, shop_dir, get_definition("load_gold_ignore_case"))


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Synthetic extracts skewed on one product and order, with null, padded and duplicate keys."""

    def make_sales_row(n):
        order = None if n % 19 == 0 else "VAST" if n % 3 == 0 else f"SO{n // 6}"
        product = None if n % 23 == 0 else "P1" if n % 5 < 2 else f"P{n // 2 % 43}"
        key_variants = [
            product,
            product and f" {product} ",
            product and product.lower(),
            product,
        ]
        customer = None if n % 29 == 0 else str(n // 4 % 47)
        amounts = [None] * 3 if n % 11 == 0 else [str(n), "1", str(n)]
        return (
            order,
            key_variants[n % 4],
            customer,
            *[f"202501{n % 30:02}"] * 3,
            *amounts,
        )

    products = [f"AA-B{n % 4}-P{n}" for n in range(40)] + [
        "AA-B0-P1",
        "AA-B0-P2",
        "AA-B0-UNSOLD",
    ]
    countries = ["DE", "US", None, "", "Peru"]
    categories = ["Bikes", "Kites", None]
    tables = {
        schemas.CUSTOMERS: [
            (n, f"KU{n}", "A", "B", "S", "F", "2020-01-01") for n in range(40)
        ],
        schemas.LOCATIONS: [(f"KU{n % 36}", countries[n % 5]) for n in range(40)],
        schemas.PRODUCTS: [
            (n, key, "C", "1", "MRS"[n % 3], "2020-01-01", None)
            for n, key in enumerate(products)
        ],
        schemas.CATEGORIES: [(f"AA_B{n}", categories[n], "S", "No") for n in range(3)],
        schemas.SALES: [make_sales_row(n % 590) for n in range(600)],
    }
    return write_extracts(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(params=[session.ROWS_PER_TASK, 300], ids=["whole_keys", "split_keys"])
def in_lots(request, as_if_large, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", request.param)
    monkeypatch.setattr("starsmith.plans.star.ROWS_PER_TASK", request.param)


def assert_sales_shuffled_once(plan):
    assert not re.search(DIMENSION_KEY_SHUFFLE_PATTERN, plan)
    assert len(re.findall(r"Exchange [^\n]*[( ]lot#", plan)) == 1


def test_product_report_shuffles_sales_once(spark, busy_dir, in_lots, monkeypatch):
    materialized_plans = []

    def spy_materialize(df):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("starsmith.reports.products.materialize", spy_materialize)
    report_df = reports.report_products(spark, busy_dir)
    assert_matches_sql(report_df, busy_dir, get_definition("report_products"))
    assert_sales_shuffled_once(*materialized_plans)


def test_skewed_product_is_split_only_when_too_large_for_one_task(
    spark, busy_dir, in_lots
):
    fact_df = read_star(spark, busy_dir).fact(by_product=True)
    bucket_stats = rows_of(fact_df.groupBy("lot").agg(count("*"), bool_or("is_split")))
    assert max(size for _, size, _ in bucket_stats) <= session.ROWS_PER_TASK * 2 / 3
    assert any(is_split for *_, is_split in bucket_stats) == (
        session.ROWS_PER_TASK == 300
    )


def test_bucketing_colocates_case_insensitive_product_keys(spark, busy_dir, in_lots):
    star = DerivedStar(read_cleansed(spark, busy_dir), ignore_case=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        broadcast_result = rows_of(product_report(star))
    assert rows_of(product_report(star)) == broadcast_result


def test_oversized_buckets_fall_back_to_salted_joins(
    spark, busy_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("starsmith.plans.star.ROWS_PER_TASK", 2)
    star = read_star(spark, busy_dir)
    assert "lot" not in star.fact(by_product=True).columns
    assert_matches_sql(
        product_report(star), busy_dir, get_definition("report_products")
    )


def test_product_report_is_empty_for_empty_input(spark, empty_dir, as_if_large):
    assert reports.report_products(spark, empty_dir).isEmpty()


def test_cube_shuffles_sales_once(spark, busy_dir, in_lots):
    cube_df = reports.revenue_cube(spark, busy_dir)
    assert_sales_shuffled_once(get_physical_plan(cube_df))
    assert not re.search(
        r"Exchange [^\n]*order_number#\d+, lot#", get_physical_plan(cube_df)
    )
    assert_matches_sql(cube_df, busy_dir, get_definition("revenue_cube"))


def test_skewed_order_is_split_only_when_too_large_for_one_task(
    spark, busy_dir, in_lots
):
    star = read_star(spark, busy_dir)
    sales_df = star.lines("order_number", "category", "country", lots_by="order_number")
    buckets = rows_of(
        sales_df.filter("order_number = 'VAST'").select("lot", "is_split").distinct()
    )
    expect_split = session.ROWS_PER_TASK == 300
    assert (len(buckets) > 1) == expect_split
    assert {is_split for _, is_split in buckets} == {expect_split}


def test_bucketed_cube_from_published_star_matches_sql(
    spark, busy_dir, warehouse, monkeypatch
):
    plans.fact_sales(spark, busy_dir, warehouse)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 400)
    monkeypatch.setattr("starsmith.plans.star.ROWS_PER_TASK", 400)
    with settings(spark, LARGE_DATA_CONF):
        cube_df = reports.revenue_cube(spark, warehouse.folder.path)
        assert_sales_shuffled_once(get_physical_plan(cube_df))
        assert_matches_sql(cube_df, busy_dir, get_definition("revenue_cube"))


def test_cube_is_empty_for_empty_input(spark, empty_dir, as_if_large):
    assert reports.revenue_cube(spark, empty_dir).isEmpty()
