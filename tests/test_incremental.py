"""Tests that incremental merges are independent of batching and rewrite only affected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsmith import schemas
from starsmith.incremental import current, customers, keys, queries, sales
from starsmith.incremental.journal import ChangeLog
from starsmith.incremental.merging import merge_nights
from starsmith.sources.tables import read_changes, read_sources
from starsmith.sql_definitions import get_definition, expand_macros
from tests.support import assert_matches_sql, make_df, rows_of, write_extracts

LAST_LOAD_DATE = date(2025, 1, 5)


def make_cleansed_reader(table_name):
    return lambda table: table.read().select(*schemas.CLEANSED[table_name].names)


MERGE_CASES = [
    (
        current.CURRENT_CUSTOMERS,
        make_cleansed_reader(schemas.CUSTOMERS),
        expand_macros("SELECT * EXCLUDE (outcome) FROM upsert_customers"),
    ),
    (
        current.CURRENT_PRODUCTS,
        make_cleansed_reader(schemas.PRODUCTS),
        get_definition("merge_product_versions"),
    ),
    (current.CURRENT_SALES, lambda table: table.read(), get_definition("upsert_sales")),
    (
        current.CUSTOMER_HISTORY,
        customers.read_history,
        get_definition("customer_history"),
    ),
]


def line(order, day, *night):
    return (order, "P", "1", day, None, None, "5", "1", "5", *night)


@pytest.mark.parametrize(
    ("merged", "read", "statement"), MERGE_CASES, ids=[m[0].name for m in MERGE_CASES]
)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, warehouse, merged, read, statement
):
    changes = read_changes(spark, awkward_dir)
    table = merged.start(warehouse, read_sources(spark, awkward_dir))
    merged.catch_up(warehouse, changes, batches=3)
    last_batch_df = changes[merged.source].filter(col("extract_date") == LAST_LOAD_DATE)
    merged.merge_batch(ChangeLog(warehouse, merged.source), table, last_batch_df)
    assert_matches_sql(read(table), awkward_dir, statement)

    version = table.version().number
    merged.start(warehouse, raw={})
    merged.catch_up(warehouse, changes)
    assert table.version().number == version


@pytest.mark.parametrize(
    ("merged", "read", "statement"), MERGE_CASES, ids=[m[0].name for m in MERGE_CASES]
)
def test_merges_out_of_order_extracts(
    spark, awkward_dir, warehouse, merged, read, statement
):
    changes_df = read_changes(spark, awkward_dir)[merged.source]
    table = merged.start(warehouse, read_sources(spark, awkward_dir))
    for days in ((2, 5), (1, 3, 4)):
        batch_df = changes_df.filter(F.day("extract_date").isin(*days))
        merged.catch_up(warehouse, {merged.source: batch_df}, batches=1)
    assert_matches_sql(read(table), awkward_dir, statement)


def test_merges_redelivered_extract_with_additional_rows(spark, warehouse):
    table = current.CURRENT_SALES.start(
        warehouse, {schemas.SALES: make_df(spark, schemas.SALES, [])}
    )
    for orders in ("A", "AB"):
        change_rows = [line(order, "20240105", LAST_LOAD_DATE) for order in orders]
        changes = {schemas.SALES: make_df(spark, schemas.SALES_CHANGES, change_rows)}
        current.CURRENT_SALES.catch_up(warehouse, changes)
        assert rows_of(table.read().select("sls_ord_num")) == list(zip(orders))


@pytest.mark.parametrize(
    "merged", [m[0] for m in MERGE_CASES], ids=lambda merged: merged.name
)
def test_single_extract_merge_writes_small_fraction_of_table(
    spark, medium_dir, warehouse, merged
):
    table = merged.start(warehouse, read_sources(spark, medium_dir))
    initial_files = set(table.read().inputFiles())
    initial_count = table.read().count()
    extract_df = read_changes(spark, medium_dir)[merged.source].filter(
        "extract_date = '2026-06-02'"
    )
    merged.catch_up(warehouse, {merged.source: extract_df})
    assert initial_files < set(table.read().inputFiles())
    written_count = spark.read.parquet(
        *set(table.read().inputFiles()) - initial_files
    ).count()
    assert 0 < written_count < 0.05 * initial_count


def test_monthly_summary_starts_from_initial_load_even_after_merge(
    spark, awkward_dir, warehouse
):
    queries.upsert_sales(spark, awkward_dir, warehouse)
    for _ in range(2):
        summary_df = queries.refresh_monthly_sales(spark, awkward_dir, warehouse)
        assert_matches_sql(
            summary_df, awkward_dir, get_definition("refresh_monthly_sales")
        )
        warehouse.table("current", schemas.SALES).compact()


def test_deleted_version_reopens_previous_version_until_reinserted(
    spark, warehouse, tmp_path
):
    def make_version(prd_id, start_date, *night):
        return (prd_id, "AA-BB-P", "Tent", "1", "S", start_date, None, *night)

    def make_deletion(feed, prd_id):
        return (feed, None, prd_id, None, None, None, None, date(2025, 1, 2))

    tables = {
        schemas.PRODUCTS: [
            make_version(1, "2023-01-01"),
            make_version(2, "2024-01-01"),
        ],
        schemas.PRODUCT_CHANGES: [make_version(2, "2024-02-01", date(2025, 1, 2))],
        schemas.DELETIONS: [
            make_deletion(schemas.PRODUCTS, 2),
            make_deletion("unknown_feed", 1),
        ],
    }

    def merge_and_get_end_dates():
        queries.merge_source_deletions(
            spark, write_extracts(tmp_path / "in", tables), warehouse
        )
        products_df = warehouse.table("current", schemas.PRODUCTS).read()
        return rows_of(products_df.select("prd_id", "prd_end_dt"))

    assert merge_and_get_end_dates() == [(1, None)]
    tables[schemas.PRODUCT_CHANGES].append(
        make_version(2, "2024-03-01", LAST_LOAD_DATE)
    )
    assert merge_and_get_end_dates() == [(1, date(2024, 2, 29)), (2, None)]
    quarantined_df = warehouse.table("quarantine", schemas.DELETIONS).read()
    assert rows_of(quarantined_df) == [make_deletion("unknown_feed", 1)]


def test_interrupted_run_resumes_with_stable_surrogate_keys(
    spark, awkward_dir, warehouse
):
    table = warehouse.table("current", "customer_keys")
    changes_df = read_changes(spark, awkward_dir)[schemas.CUSTOMERS]
    keys.initialize_key_map(table, read_sources(spark, awkward_dir)[schemas.CUSTOMERS])

    def fail_in_last_batch(table, batch_df, **metadata):
        if metadata["last_night"] == LAST_LOAD_DATE.isoformat():
            raise OSError("made-up failure")
        keys.extend_keys(table, batch_df, **metadata)

    with pytest.raises(OSError):
        merge_nights(table, changes_df, fail_in_last_batch)
    rows_before_resume = rows_of(table.read())
    merge_nights(table, changes_df, keys.extend_keys)
    keys.extend_keys(table, changes_df)
    assert set(rows_before_resume) <= set(rows_of(table.read()))
    assert_matches_sql(
        table.read(), awkward_dir, get_definition("stable_customer_keys")
    )


def test_order_date_change_rewrites_only_old_and_new_month_partitions(spark, warehouse):
    order_dates = ["20240105", "20240205", "20240305", "0"]
    raw = {schemas.SALES: make_df(spark, schemas.SALES, map(line, "ABCD", order_dates))}
    change_rows = [
        line("A ", "20240210", LAST_LOAD_DATE),
        line(None, "20240310", LAST_LOAD_DATE),
    ]
    changes = {schemas.SALES: make_df(spark, schemas.SALES_CHANGES, change_rows)}
    table = current.CURRENT_SALES.start(warehouse, raw)
    summary_table = warehouse.partitioned_table("current", "monthly_sales")
    sales.refresh_summary(summary_table, table, raw[schemas.SALES])

    for expected_months in ({"2024-01", "2024-02"}, set()):
        current.CURRENT_SALES.catch_up(warehouse, changes)
        assert (
            sales.refresh_summary(summary_table, table, raw[schemas.SALES])
            == expected_months
        )
        totals_df = (
            summary_table.read().select("month", "lines", "revenue").filter("lines > 0")
        )
        assert rows_of(totals_df) == [
            (None, 1, 5),
            ("2024-02", 2, 10),
            ("2024-03", 1, 5),
        ]
        assert (
            rows_of(warehouse.table("quarantine", schemas.SALES_CHANGES).read())
            == change_rows[1:]
        )


def test_full_reload_reinitializes_merged_table(spark, warehouse):
    for order in ("A", "B"):
        sales_df = make_df(spark, schemas.SALES, [line(order, "20240105")])
        warehouse.table("bronze", schemas.SALES).replace(sales_df)
        table = current.CURRENT_SALES.start(warehouse, warehouse.read_layer("bronze"))
        assert rows_of(table.read().select("sls_ord_num")) == [(order,)]


def test_rekeying_is_idempotent_and_preserves_row_count(spark, awkward_dir, warehouse):
    snapshots = []
    for _ in range(2):
        queries.late_customer_rekey(spark, awkward_dir, warehouse)
        snapshots.append(rows_of(warehouse.table("current", "keyed_sales").read()))
    assert snapshots[0] == snapshots[1]
    assert len(snapshots[0]) == read_sources(spark, awkward_dir)[schemas.SALES].count()
