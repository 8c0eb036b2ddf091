"""Tests comparing a full load of the example delivery with hand-calculated results."""

from datetime import date

import pytest

from starsmith.clock import AS_OF
from starsmith.plans.full_load import load_warehouse
from starsmith.reports import queries as reports
from starsmith.storage.audit import read_load_log
from starsmith.storage.warehouse import LAYERS, Warehouse
from tests.example import write_landing
from tests.support import rows_of


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), prefix="example_")
    load_warehouse(warehouse, write_landing(base_dir / "landing"), AS_OF)
    return warehouse


@pytest.fixture
def select(spark, loaded):
    return lambda columns, table: rows_of(
        spark.sql(f"SELECT {columns} FROM example_{table}")
    )


def test_all_tables_are_published_with_declared_schema(spark, loaded):
    for layer, tables in LAYERS.items():
        for name, schema in tables.items():
            published_schema = spark.table(f"example_{layer}.{name}").schema
            assert published_schema.simpleString() == schema.simpleString()


def test_rejected_lines_are_stored_with_feed_and_line_number(select):
    assert select("feed, line_no, reason, line_text", "bronze.rejected_lines") == [
        ("crm_cust_info", 8, "bad_id", "five,KU05,Bad,Id,S,M,2025-10-06"),
        ("crm_sales_details", 11, "field_count", "SO10,KITE,4,2024"),
    ]


def test_product_version_ends_day_before_next_version_starts(select):
    columns = "prd_id, cat_id, prd_key, prd_cost, prd_line, prd_end_dt"
    assert select(columns, "silver.crm_prd_info") == [
        (10, "BK_RD", "FRAME-58", 0, "Road", None),
        (21, "AC_HE", "HELMET", 12, "Other Sales", date(2022, 6, 30)),
        (22, "AC_HE", "HELMET", 14, "Other Sales", date(2023, 6, 30)),
        (23, "AC_HE", "HELMET", 13, "Other Sales", None),
        (30, "ZZ_ZZ", "KITE", 5, "n/a", None),
    ]


def test_cleansed_rows_have_load_timestamp(select):
    assert select("count(*), count(dwh_create_date)", "silver.crm_sales_details") == [
        (9, 9)
    ]


def test_customer_dimension_enriches_latest_record_with_erp_data(select):
    columns = "customer_key, first_name, last_name, country, marital_status, birthdate, gender"
    assert select(columns, "gold.dim_customers") == [
        (1, "Ida", "Lund", "Australia", "Married", date(1971, 10, 6), "Female"),
        (2, "Omar", "Reyes", "Germany", "Single", None, "Male"),
        (3, "Mei", "Tanaka", "United States", "n/a", None, "Female"),
        (4, "Noor", "Haddad", "n/a", "Single", date(1940, 5, 5), "Female"),
    ]


def test_only_current_products_get_surrogate_keys_in_start_date_order(select):
    assert select("product_key, product_id, category", "gold.dim_products") == [
        (1, 10, "Bikes"),
        (2, 30, None),
        (3, 23, "Accessories"),
    ]


def test_fact_retains_all_order_lines_with_corrected_amounts(select):
    columns = "order_number, product_key, customer_key, order_date, sales_amount, quantity, price"
    december_date = date(2023, 12, 29)
    assert select(columns, "gold.fact_sales") == [
        ("SO1", 3, 1, december_date, 26, 2, 13),
        ("SO2", 3, 2, None, 26, 2, 13),
        ("SO3", 1, 3, None, 30, 3, 10),
        ("SO4", 1, 4, december_date, 30, 3, 10),
        ("SO5", 3, None, december_date, 0, 2, 50),
        ("SO6", None, 1, december_date, 80, 2, 50),
        ("SO7", 2, 1, None, None, 2, None),
        ("SO8", 2, 1, date(2024, 1, 10), 7, 0, None),
        ("SO9", 2, 4, date(2024, 2, 1), 25, 2, 12),
    ]


def test_failed_checks_are_recorded_with_violations(select):
    assert select("check_name, findings", "quality.verdicts_gold WHERE NOT passed") == [
        ("amount_rule", 3),
        ("check_fact_orphans", 2),
    ]
    assert select("order_number", "quality.amount_rule") == [
        ("SO5",),
        ("SO6",),
        ("SO9",),
    ]
    assert select("cleaned_cid", "quality.check_erp_orphans") == [("KU77",), ("KU88",)]
    assert select("id, duplicate_count", "quality.check_duplicate_ids") == [
        (None, 1),
        (2, 2),
    ]
    assert select("sls_ord_num", "quality.check_sales_date_order") == [
        ("SO3",),
        ("SO8",),
    ]


def test_load_log_records_duration_for_every_table_and_layer(loaded):
    completed_df = read_load_log(loaded).filter(
        "status = 'done' AND seconds >= 0 AND started_at <= ended_at"
    )
    steps = {
        (layer, name) for layer, tables in LAYERS.items() for name in (None, *tables)
    }
    assert set(rows_of(completed_df.select("layer", "table_name"))) == steps | {
        ("quality", None)
    }


def test_reports_read_published_star_and_return_sorted_rows(spark, loaded):
    def run_report(query):
        return [tuple(row) for row in query(spark, loaded.folder.path).collect()]

    assert run_report(reports.revenue_by_category) == [
        ("Bikes", 60),
        ("Accessories", 52),
        (None, 32),
    ]
    assert run_report(reports.top_customers) == [
        ("Ida", "Lund", "Australia", 113),
        ("Noor", "Haddad", "n/a", 55),
        ("Mei", "Tanaka", "United States", 30),
        ("Omar", "Reyes", "Germany", 26),
    ]
    assert run_report(reports.monthly_sales_trend) == [
        (None, 56),
        ("2023-12", 136),
        ("2024-01", 7),
        ("2024-02", 25),
    ]
