"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starsmith.estimates import queries
from starsmith.estimates.sketches import PERCENTILES
from tests.support import rows_of, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "empty_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_per_group_and_rollup(spark, data_dir):
    sql = """
        SELECT category, order_month, count(DISTINCT customer_id) AS buyers
        FROM sales_wide
        WHERE category IS NOT NULL AND order_month IS NOT NULL
        GROUP BY CUBE (category, order_month)
        HAVING buyers > 0
    """
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql)}
    result = rows_of(queries.approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_order_value_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = """
        SELECT strftime(order_date, '%Y-%m'), list(revenue ORDER BY revenue)
        FROM order_summary
        WHERE order_date IS NOT NULL AND revenue IS NOT NULL
        GROUP BY ALL
    """
    revenues = dict(fetch_sql_rows(data_dir, sql))
    result = rows_of(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (m, p) for m in sorted(revenues) for p in PERCENTILES
    ]
    for month, percentile, count, value in result:
        assert count == len(revenues[month]) and value in revenues[month]
        assert bisect_left(revenues[month], value) <= (percentile + 1) / 100 * count + 1
        assert (
            bisect_right(revenues[month], value) >= (percentile - 1) / 100 * count - 1
        )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    columns = ("sls_cust_id", "sls_prd_key")
    rows = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(columns)} FROM crm_sales_details"
    )
    exact_counts = Counter(
        key for row in rows for key in zip(columns, row) if key[1] is not None
    )
    estimates = {
        row[:2]: row[2] for row in rows_of(queries.approx_heavy_keys(spark, data_dir))
    }
    error_bound = len(rows) / 200
    assert {
        key for key, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    for key, count in estimates.items():
        assert (
            exact_counts[key] >= error_bound
            and abs(count - exact_counts[key]) <= error_bound
        )


def test_approx_customer_key_overlap_is_within_tolerance(spark, data_dir):
    def fetch_customer_keys(table):
        key_expr = {
            "crm_cust_info": "cst_key",
            "erp_cust_az12": "if(upper(cid[:3]) = 'NAS', cid[4:], cid)",
            "erp_loc_a101": "replace(cid, '-', '')",
        }[table]
        return set(
            fetch_sql_rows(data_dir, f"SELECT trim({key_expr}, ' ') FROM {table}")
        ) - {(None,)}

    result = rows_of(queries.approx_key_overlap(spark, data_dir))
    assert len({(a, b) for a, b, *_ in result if a < b}) == len(result) == 3
    for table_a, table_b, count_a, count_b, overlap in result:
        keys_a = fetch_customer_keys(table_a)
        keys_b = fetch_customer_keys(table_b)
        assert (count_a, count_b) == pytest.approx(
            (len(keys_a), len(keys_b)), rel=0.05, abs=2
        )
        assert abs(overlap - len(keys_a & keys_b)) <= max(len(keys_a | keys_b) / 10, 3)
        assert 0 <= overlap <= min(count_a, count_b)
