"""Tests that a persistent warehouse's star schema stays correct across any sequence of jobs."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starsmith import schemas
from starsmith.clock import AS_OF
from starsmith.incremental.nightly import update_warehouse
from starsmith.incremental.star import update_star
from starsmith.plans import loads, queries
from starsmith.plans.dimensions import CUSTOMER, DIMENSIONS
from starsmith.plans.layers import read_cleansed
from starsmith.plans.star import SALES_CHECKSUMS, PublishedStar, sales_checksums
from starsmith.plans.summaries import sales_by_key
from starsmith.quality import queries as checks
from starsmith.quality.suites import validate
from starsmith.reports.queries import monthly_sales_trend
from starsmith.sources.delivery import get_feed_folders
from starsmith.sources.tables import read_changes, read_sources
from starsmith.sql_definitions import get_definition, expand_macros
from starsmith.storage.audit import Load
from starsmith.storage.warehouse import IncompleteLayerError
from starsmith.streaming.ingest import ingest_feeds
from starsmith.streaming.sinks import drain_streams
from tests.example import CSV_LINES, header, write_landing
from tests.support import assert_matches_sql, make_df, get_physical_plan, rows_of
from tests.test_loads import with_failing_sales

REVENUE_BY_NATURAL_KEY_SQL = """
    SELECT customer_id, product_number, sum(sales_amount) FROM gold.fact_sales
    JOIN gold.dim_customers USING (customer_key) JOIN gold.dim_products USING (product_key)
    GROUP BY ALL
"""
NEW_DIMENSION_RECORDS = {
    schemas.CUSTOMERS: "0,KU00,Early,Bird,S,F,2026-02-01",
    schemas.PRODUCTS: "1,AC-HE-BELL,Bell,2,S,2001-01-01,",
}


@pytest.fixture
def landing(warehouse, tmp_path):
    folders = get_feed_folders(write_landing(tmp_path / "landing"))
    load = Load(warehouse)
    loads.load_bronze(load, folders)
    loads.load_silver(load, AS_OF)
    return folders


def add_landing_file(landing, feed, *lines):
    Path(landing[feed], "more.csv").write_text("\n".join([header(feed), *lines]))


def make_sales_correction(order, amount, night):
    return (
        order,
        "HELMET",
        "1",
        "20231229",
        "0",
        "0",
        amount,
        "1",
        amount,
        date(2026, 6, night),
    )


@pytest.mark.parametrize(
    "jobs",
    [
        "update ingest rebuild late compact",
        "ingest late compact update compact rebuild",
    ],
)
def test_loads_ingests_and_updates_are_order_independent(
    spark, warehouse, landing, jobs
):
    def apply_changes(*rows):
        changes = {schemas.SALES: make_df(spark, schemas.SALES_CHANGES, rows)}
        update_warehouse(warehouse, changes, AS_OF)

    loads.load_gold(Load(warehouse))
    for job in jobs.split():
        if job == "update":
            apply_changes(
                make_sales_correction("SO1", "39", night=2),
                make_sales_correction("NEW", "8", night=2),
            )
        elif job == "late":
            apply_changes(
                make_sales_correction("SO1", "11", night=1),
                make_sales_correction("LATE", "5", night=1),
            )
        elif job == "ingest":
            lines = "FILE,KITE,1,20240301,0,0,4,1,4", "SO1,HELMET,1,20231229,0,0,1,1,1"
            add_landing_file(landing, schemas.SALES, *lines)
            drain_streams(
                *ingest_feeds(warehouse, {schemas.SALES: landing[schemas.SALES]})
            )
        elif job == "compact":
            for layer, name in warehouse.stored_tables():
                warehouse.table(layer, name).compact()
        else:
            loads.load_silver(Load(warehouse), AS_OF)
            loads.load_gold(Load(warehouse))

    amounts = rows_of(PublishedStar(warehouse).lines("order_number", "sales_amount"))
    assert amounts[:5] == [
        ("FILE", 4),
        ("LATE", 5),
        ("NEW", 8),
        ("SO1", 39),
        ("SO2", 26),
    ]
    assert len(amounts) == 12
    reconciled_df = checks.reconcile_layers(spark, warehouse.folder.path)
    assert reconciled_df.filter(
        "source_rows != fact_rows OR silver_amount != fact_amount"
    ).isEmpty()


def test_publishing_single_dimension_preserves_revenue_attribution(
    spark, warehouse, landing
):
    loads.load_gold(Load(warehouse))
    revenue_before = rows_of(spark.sql(REVENUE_BY_NATURAL_KEY_SQL))
    for feed, line in NEW_DIMENSION_RECORDS.items():
        add_landing_file(landing, feed, line)
    loads.load_bronze(
        Load(warehouse), {feed: landing[feed] for feed in NEW_DIMENSION_RECORDS}
    )
    loads.load_silver(Load(warehouse), AS_OF)
    for publish, expected_count in (
        (queries.dim_customers, 5),
        (queries.dim_products, 4),
    ):
        assert (
            publish(spark, warehouse.folder.path, warehouse).count() == expected_count
        )
        assert rows_of(spark.sql(REVENUE_BY_NATURAL_KEY_SQL)) == revenue_before


def test_source_refresh_is_isolated_and_failed_refresh_is_not_published(
    spark, warehouse, landing
):
    def get_table_versions():
        return {
            table_id: warehouse.table(*table_id).version()
            for table_id in warehouse.stored_tables()
        }

    loads.load_gold(Load(warehouse))
    revenue_before = rows_of(spark.sql(REVENUE_BY_NATURAL_KEY_SQL))
    versions_before = get_table_versions()
    add_landing_file(
        landing, schemas.CUSTOMERS, NEW_DIMENSION_RECORDS[schemas.CUSTOMERS], "cut,line"
    )
    load = loads.refresh_source(
        warehouse, schemas.CUSTOMERS, landing[schemas.CUSTOMERS], AS_OF
    )
    updated_tables = sorted(
        table_id
        for table_id, version in get_table_versions().items()
        if version != versions_before[table_id]
    )
    assert updated_tables == rows_of(
        load.outcome().filter("seconds >= 0").select("layer", "table_name")
    )
    assert {name for _, name in updated_tables} == {
        *(schemas.CUSTOMERS, schemas.DIM_CUSTOMERS, schemas.FACT_SALES),
        *schemas.DELIVERY_AUDIT_SCHEMAS,
    }
    assert spark.table("bronze.rejected_lines").count() == 3
    assert spark.table("bronze.delivered_files").count() == len(CSV_LINES) + 1

    with pytest.raises(PySparkException):
        failing_sources = with_failing_sales(
            read_cleansed(spark, warehouse.folder.path)
        )
        loads.reload_dimensions(Load(warehouse), [CUSTOMER], failing_sources)
    warehouse.publish_all()
    assert rows_of(spark.sql(REVENUE_BY_NATURAL_KEY_SQL)) == revenue_before
    referenced_files = " ".join(
        PublishedStar(warehouse).dimension(CUSTOMER).inputFiles()
    )
    unused_folders = warehouse.table("gold", CUSTOMER.name).unused_folders()
    assert unused_folders and not any(
        Path(folder).name in referenced_files for folder in unused_folders
    )


def test_checksums_are_recomputed_only_when_sales_may_have_changed(
    spark, warehouse, landing, monkeypatch
):
    checksum_calls = []

    def spy_sales_checksums(sales_df):
        checksum_calls.append(sales_df)
        return sales_checksums(sales_df)

    def refresh_and_count_checksum_calls(source):
        checksum_calls.clear()
        loads.refresh_source(warehouse, source, landing[source], AS_OF)
        stored_checksums = warehouse.table("gold", schemas.FACT_SALES).note(
            SALES_CHECKSUMS
        )
        assert stored_checksums == sales_checksums(
            read_cleansed(spark, warehouse.folder.path)[schemas.SALES]
        )
        return len(checksum_calls)

    monkeypatch.setattr(loads, "sales_checksums", spy_sales_checksums)
    loads.load_gold(Load(warehouse))
    assert refresh_and_count_checksum_calls(schemas.CUSTOMERS) == 0
    add_landing_file(landing, schemas.SALES, "FILE,KITE,1,20240301,0,0,4,1,4")
    assert refresh_and_count_checksum_calls(schemas.SALES) == 1
    cleansed = read_cleansed(spark, warehouse.folder.path)
    update_star(
        Load(warehouse), cleansed | {schemas.SALES: cleansed[schemas.SALES].limit(0)}
    )
    assert sales_by_key(PublishedStar(warehouse)).isEmpty()
    assert refresh_and_count_checksum_calls(schemas.PRODUCTS) == 1


def test_sales_are_aggregated_by_both_keys_in_one_scan(spark, awkward_dir, warehouse):
    loads.load_from_raw(warehouse, read_sources(spark, awkward_dir), AS_OF)
    totals_df = sales_by_key(PublishedStar(warehouse))
    assert (
        len(re.findall(r"FileScan [^\n]*sales_amount", get_physical_plan(totals_df)))
        == 1
    )
    assert totals_df.filter("surrogate_key IS NULL").count() == 2
    assert_matches_sql(totals_df, awkward_dir, get_definition("sales_by_key"))


def test_reading_star_raises_after_failed_initial_load(spark, warehouse, landing):
    warehouse_path = warehouse.folder.path
    with pytest.raises(PySparkException):
        loads.load_gold(
            Load(warehouse), with_failing_sales(read_cleansed(spark, warehouse_path))
        )
    for query in (checks.check_suite_gold, monthly_sales_trend):
        with pytest.raises(IncompleteLayerError, match="gold.fact_sales"):
            query(spark, warehouse_path)
    with pytest.raises(IncompleteLayerError):
        validate(warehouse, AS_OF.date())


def test_update_preserves_surrogate_keys_and_unaffected_partitions(
    spark, warehouse, landing
):
    def get_key_mappings():
        star = PublishedStar(warehouse)
        return [
            set(rows_of(star.dimension(d).select(d.key, d.business_key)))
            for d in DIMENSIONS
        ]

    loads.load_gold(Load(warehouse))
    fact_table = warehouse.partitioned_table("gold", schemas.FACT_SALES)
    version = fact_table.version().number
    keys_before = get_key_mappings()
    extract_date = date(2026, 6, 1)
    # Customer 99 is a late-arriving dimension record with an existing December order.
    new_customers = [
        (n, f"KU{n}", "New", "Comer", "S", "F", "2026-06-01", extract_date)
        for n in (0, 99)
    ]
    june_sales = [
        ("SO20", "KITE", "0", "20260601", "0", "0", "5", "1", "5", extract_date)
    ]
    changes = {
        schemas.CUSTOMERS: make_df(spark, schemas.CUSTOMER_CHANGES, new_customers),
        schemas.SALES: make_df(spark, schemas.SALES_CHANGES, june_sales),
    }
    update_warehouse(warehouse, changes, AS_OF)
    assert get_key_mappings() == [keys_before[0], keys_before[1] | {(5, 0), (6, 99)}]
    assert fact_table.parts_changed_since(version) == {"2023-12", "2026-06"}
    assert spark.table("gold.fact_sales").filter("customer_key IS NULL").isEmpty()


def test_incremental_update_matches_full_rebuild_by_business_key(
    spark, awkward_dir, warehouse
):
    raw = read_sources(spark, awkward_dir)
    loads.load_from_raw(warehouse, raw, AS_OF)
    update_warehouse(
        warehouse, read_changes(spark, awkward_dir, schemas.CRM_SOURCES), AS_OF, raw
    )
    rebuild_sql = """
        SELECT * EXCLUDE (product_key, customer_key) FROM sales_wide(
            crm_cust_info := all_customer_records,
            crm_prd_info := merged_product_records,
            crm_sales_details := merged_sales_records
        )
    """
    updated_df = PublishedStar(warehouse).wide().drop("product_key", "customer_key")
    assert_matches_sql(updated_df, awkward_dir, expand_macros(rebuild_sql))
