"""Tests that every query with an exact result matches its reference SQL definition.

Query planning dominates the runtime on these small tables, so selected cases run in a thread pool.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsmith.catalog import all_queries
from starsmith.clock import AS_OF
from starsmith.plans.loads import load_from_raw
from starsmith.sources.tables import read_sources
from starsmith.sql_definitions import list_definitions, get_definition
from starsmith.storage.warehouse import Warehouse
from tests.support import LARGE_DATA_CONF, assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_definitions()
}
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]
JOIN_HEAVY = [
    "bronze_sales",
    "check_fact_orphans",
    "check_retired_but_active",
    "monthly_sales_trend",
    "price_outliers",
    "revenue_by_category",
    "sales_at_product_version",
    "stream_fact_sales",
    "top_products_by_country",
    "warehouse_nightly_update",
]
END_TO_END = ["warehouse_full_load", "warehouse_nightly_update", "sales_wide"]

CASES = [
    *(("awkward", name) for name in QUERIES),
    *(("stored", name) for name in REPORTS),
    *(("as_if_large", name) for name in JOIN_HEAVY),
    *(("empty", name) for name in END_TO_END),
    *(("realistic", name) for name in END_TO_END),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir, small_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    load_from_raw(warehouse, read_sources(spark, awkward_dir), AS_OF)
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)

    def compare(scenario, name):
        data_dir = {"empty": empty_dir, "realistic": small_dir}.get(
            scenario, awkward_dir
        )
        input_path = warehouse.folder.path if scenario == "stored" else data_dir
        result_df = QUERIES[name](
            large_data_session if scenario == "as_if_large" else spark, input_path
        )
        assert_matches_sql(result_df, data_dir, get_definition(name))

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_cases = [test.callspec.params["case"] for test in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()
