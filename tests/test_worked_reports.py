"""Test reports and quality checks on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from starsmith import schemas
from starsmith.incremental.queries import revenue_restatements
from starsmith.plans.queries import load_gold_ignore_case
from starsmith.quality import queries as checks
from starsmith.reports import queries as reports
from tests.support import assert_same_rows, rows_of, write_extracts


def line(
    order_number,
    product_key,
    customer_id,
    order_mmdd,
    ship_mmdd,
    due_mmdd,
    amount,
    *batch_date,
):
    dates = (
        f"2024{mmdd}" if mmdd else "0" for mmdd in (order_mmdd, ship_mmdd, due_mmdd)
    )
    return (
        order_number,
        product_key,
        str(customer_id),
        *dates,
        str(amount),
        "1",
        str(amount),
        *batch_date,
    )


TABLES = {
    schemas.CUSTOMERS: [
        (1, "K1", "Ada", "Berg", "S", "F", "2020-01-01"),
        (2, "K2", "Bo", "Li", "M", None, "2021-01-01"),
        (3, "kü3", "Cy", "Roy", None, "M", "2022-01-01"),
        (4, "K1", "Ada", "", "M", None, "2023-01-01"),
    ],
    schemas.LOCATIONS: [("K-1", "DE"), ("K-2", "US"), ("KÜ-3", "France")],
    schemas.CATEGORIES: [("AA_BB", "Tents", "Dome", "No")],
    schemas.PRODUCTS: [
        (1, "AA-BB-P", "Tent", "5", "M", "2021-01-01", "2021-12-29"),
        (2, "AA-BB-P", "Tent", "5", "M", "2022-01-01", "2023-01-03"),
        (3, "AA-BB-P", "Tent", "5", "M", "2023-01-01", None),
        (4, "AA-BB-Q", "Peg", "1", "R", "2023-01-01", None),
    ],
    schemas.SALES: [
        line("A", "P", 1, "0101", "0103", "0110", 10),
        line("A", "Q", 1, "0102", "0106", "0103", 20),
        line("B", "P", 4, "0129", None, "0130", 40),
        line("C", "P", 2, "0115", "0115", "0120", 80),
        line("D", "p", 2, "0301", "0311", "0305", 160),
    ],
    schemas.SALES_CHANGES: [
        line("D", "p", 2, "0120", None, None, 100, date(2024, 4, 1)),
        line("E", "P", 2, "0121", None, None, 7, date(2024, 4, 1)),
        line("E ", "P", 2, "0121", None, None, 5, date(2024, 4, 2)),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("shop"), TABLES)


def test_rfm_scores_reflect_customer_rank(spark, shop):
    assert rows_of(reports.rfm_scores(spark, shop, as_of=datetime(2024, 3, 2))) == [
        (1, 60, 1, 30, 1, 1, 1),
        (2, 1, 2, 240, 4, 4, 4),
        (4, 33, 1, 40, 2, 1, 2),
    ]


def test_cohort_retention_uses_calendar_months(spark, shop):
    expected = [("2024-01", 0, 3, 3, 1.0, 150), ("2024-01", 2, 1, 3, 1 / 3, 160)]
    assert_same_rows(reports.cohort_retention(spark, shop), expected)


def test_revenue_cube_counts_distinct_orders_per_subtotal(spark, shop):
    by_line_df = reports.revenue_cube(spark, shop).filter(
        "NOT by_category AND NOT by_country"
    )
    assert rows_of(
        by_line_df.select("by_line", "product_line", "revenue", "order_count")
    ) == [
        (False, None, 310, 4),
        (True, None, 160, 1),
        (True, "Mountain", 130, 3),
        (True, "Road", 20, 1),
    ]


def test_rolling_revenue_uses_28_day_window(spark, shop):
    daily_rows = rows_of(
        reports.rolling_country_revenue(spark, shop).filter("country = 'Germany'")
    )
    assert [row[1].day for row in daily_rows] == list(range(1, 30))
    metrics = [row[2:] for row in daily_rows[:2] + daily_rows[-2:]]
    assert metrics == [(10, 10, 1), (20, 30, 1), (0, 30, 1), (40, 60, 2)]


def test_shipping_times_exclude_unshipped_lines(spark, shop):
    assert rows_of(reports.shipping_performance(spark, shop)) == [
        ("Germany", "2024-01", 3, 2, 1, 3.0, 2, 4),
        ("United States", "2024-01", 1, 1, 0, 0.0, 0, 0),
        ("United States", "2024-03", 1, 1, 1, 10.0, 10, 10),
    ]


def test_order_stays_in_backlog_until_last_line_ships(spark, shop):
    backlog_df = reports.open_order_backlog(
        spark, shop, period=(date(2024, 1, 2), date(2024, 1, 6))
    )
    assert [row[2:] for row in rows_of(backlog_df)] == [
        *[(0, 0, 0, 0, 0)] * 5,
        (2, 1, 30, 0, 0),
        (1, 1, 20, 0, 0),
        (1, 1, 20, 1, 20),
        (1, 1, 20, 1, 20),
        (0, 0, 0, 0, 0),
    ]


def test_correction_restates_revenue_across_months_on_batch_date(spark, shop):
    assert rows_of(revenue_restatements(spark, shop)) == [
        (date(2024, 4, 1), "2024-01", 6, 257, 7, 100, 0),
        (date(2024, 4, 1), "2024-03", 0, 0, 0, 0, 160),
        (date(2024, 4, 2), "2024-01", 6, 255, 0, 5, 7),
    ]


def test_key_case_mismatches_are_reported_and_join_case_insensitively(spark, shop):
    assert rows_of(checks.check_key_case(spark, shop)) == [
        (schemas.CUSTOMERS, "kü3", schemas.LOCATIONS, "KÜ3", 1),
        (schemas.SALES, "p", schemas.PRODUCTS, "P", 1),
    ]
    wide_df = load_gold_ignore_case(spark, shop)
    assert rows_of(wide_df.filter("order_number = 'D'").select("product_number")) == [
        ("P",)
    ]
    customer_df = spark.table("scratch_gold.dim_customers").filter("customer_id = 3")
    assert rows_of(customer_df.select("customer_number", "country")) == [
        ("kü3", "France")
    ]


def test_detects_inconsistent_orders_and_product_period_gaps_and_overlaps(spark, shop):
    assert rows_of(checks.check_order_consistency(spark, shop)) == [
        ("A", 2, 1, 1, date(2024, 1, 1), date(2024, 1, 2), False, True)
    ]
    periods_df = checks.check_product_periods(spark, shop)
    assert rows_of(periods_df.select("prd_id", "gap_days")) == [(1, 2), (2, -3)]


def test_repair_preview_is_sorted_by_repaired_amount(spark, tmp_path):
    invalid_rows = [
        ("A", "P", "1", "0", "0", "0", None, "2", price)
        for price in ("50", "4", None, "9")
    ]
    preview_df = checks.sales_repair_preview(
        spark, write_extracts(tmp_path, {schemas.SALES: invalid_rows})
    )
    assert [row.sls_sales for row in preview_df.collect()] == [None, 8, 18, 100]
