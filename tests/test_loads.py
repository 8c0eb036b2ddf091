"""Tests that loads are audited, idempotent and resumable after a failure."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from starsmith import schemas
from starsmith.clock import AS_OF
from starsmith.plans import queries
from starsmith.plans.cleansing import cleanse
from starsmith.plans.dimensions import CUSTOMER
from starsmith.plans.loads import (
    build_staging_star,
    load_bronze,
    load_from_raw,
    load_gold,
    load_silver,
)
from starsmith.plans.quarantine import UnreadableValuesError
from starsmith.plans.star import PublishedStar, fact_partition_value, sales_checksums
from starsmith.quality.suites import run_suite
from starsmith.sources.delivery import get_feed_folders
from starsmith.sources.tables import read_sources
from starsmith.sql_definitions import get_definition
from starsmith.storage.audit import Load, read_load_log
from tests.example import write_landing
from tests.support import assert_matches_sql, assert_same_rows, rows_of, fetch_sql_rows

CLEANSED_DEFINITIONS = {
    schemas.CUSTOMERS: "silver_customers",
    schemas.PRODUCTS: "silver_products",
    schemas.SALES: "silver_sales",
    schemas.DEMOGRAPHICS: "silver_demographics",
    schemas.LOCATIONS: "silver_locations",
    schemas.CATEGORIES: "silver_categories",
}


def with_failing_sales(tables):
    """Return a copy of ``tables`` whose sales DataFrame raises an error on order SO3."""
    order_number = col("sls_ord_num")
    failing_col = when(
        order_number == "SO3", raise_error(lit("disk on fire"))
    ).otherwise(order_number)
    return tables | {
        schemas.SALES: tables[schemas.SALES].withColumn("sls_ord_num", failing_col)
    }


def test_silver_reload_reports_same_counts(spark, awkward_dir, warehouse):
    expected = []
    for table, silver_table in CLEANSED_DEFINITIONS.items():
        input_rows, output_rows = (
            fetch_sql_rows(awkward_dir, f"FROM {name}")
            for name in (table, silver_table)
        )
        expected.append(
            (
                table,
                len(input_rows),
                len(output_rows),
                sum(row.count(None) for row in output_rows),
            )
        )
    for _ in range(2):
        summary_df = queries.load_silver(spark, awkward_dir, warehouse)
        assert_same_rows(summary_df.filter("seconds >= 0").drop("seconds"), expected)


def test_resumed_load_skips_completed_tables(spark, awkward_dir, warehouse):
    raw = read_sources(spark, awkward_dir)
    with pytest.raises(PySparkException):
        load_from_raw(warehouse, with_failing_sales(raw), AS_OF)
    failed_df = read_load_log(warehouse).filter(
        "status = 'failed' AND error_message LIKE '%disk on fire%'"
    )
    assert rows_of(failed_df.select("layer", "table_name")) == [
        ("silver", None),
        ("silver", schemas.SALES),
    ]

    only_sales = {schemas.SALES: raw[schemas.SALES]}
    outcome_df = load_from_raw(warehouse, only_sales, AS_OF, resume=True).outcome()
    expected = {name: (1, 0) for name in schemas.SILVER} | {
        name: (2, 0) for name in schemas.GOLD
    }
    expected[schemas.SALES] = (2, 1)
    attempts = {
        row.table_name: (row.finished_in, row.failures) for row in outcome_df.collect()
    }
    assert attempts == expected
    assert_matches_sql(
        PublishedStar(warehouse).wide(), awkward_dir, get_definition("sales_wide")
    )


def test_resume_ignores_loads_from_other_jobs(spark, warehouse):
    Load(warehouse, job="other").refresh("trial", "numbers", lambda: spark.range(1))
    load = Load(warehouse, resume=True)
    load.refresh("trial", "numbers", lambda: spark.range(2))
    assert (load.load_id, load.attempt) == (2, 1)
    assert warehouse.table("trial", "numbers").read().count() == 2


def test_star_stays_consistent_when_fact_load_fails_after_dimension_load(
    spark, awkward_dir, warehouse
):
    cleansed = cleanse(read_sources(spark, awkward_dir), AS_OF)
    load_gold(Load(warehouse), cleansed)
    modified_tables = cleansed | {
        schemas.CUSTOMERS: cleansed[schemas.CUSTOMERS].filter("cst_id > 9")
    }
    with pytest.raises(PySparkException):
        load_gold(Load(warehouse), with_failing_sales(modified_tables))

    warehouse.publish_all()
    for customers_df in (
        spark.table("gold.dim_customers"),
        PublishedStar(warehouse).dimension(CUSTOMER),
    ):
        assert_matches_sql(customers_df, awkward_dir, get_definition("dim_customers"))


def test_missing_feed_logs_failure_and_preserves_existing_rows(warehouse, tmp_path):
    paths = get_feed_folders(write_landing(tmp_path / "landing"))
    load_bronze(Load(warehouse), paths)
    second_load = Load(warehouse)
    with pytest.raises(PySparkException):
        load_bronze(second_load, paths | {schemas.LOCATIONS: str(tmp_path / "nowhere")})

    failed_df = second_load.records().filter(
        "status = 'failed' AND table_name IS NOT NULL"
    )
    assert rows_of(failed_df.select("table_name", "error_class")) == [
        (schemas.LOCATIONS, "PATH_NOT_FOUND")
    ]
    bronze = warehouse.read_layer("bronze")
    assert (bronze[schemas.LOCATIONS].count(), bronze[schemas.SALES].count()) == (5, 9)


def test_strict_load_quarantines_invalid_rows_without_writing_silver(
    spark, awkward_dir, warehouse
):
    with pytest.raises(UnreadableValuesError):
        load_silver(
            Load(warehouse), AS_OF, read_sources(spark, awkward_dir), strict=True
        )
    quarantined_df = warehouse.table("quarantine", schemas.SALES).read()
    assert quarantined_df.columns == [*schemas.BRONZE[schemas.SALES].names, "problems"]
    assert not quarantined_df.isEmpty()
    assert all(df.isEmpty() for df in warehouse.read_layer("silver").values())


def test_export_overwrites_previous_output_and_partitions_by_month(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        export_df = queries.sales_wide(spark, awkward_dir, warehouse)
    months = fetch_sql_rows(awkward_dir, "SELECT order_month FROM sales_wide")
    assert export_df.count() == len(months)
    assert len({file.split("/")[-2] for file in export_df.inputFiles()}) == len(
        set(months)
    )


def test_suite_runs_remaining_checks_when_one_raises(spark, warehouse):
    checks = {
        "broken": lambda: spark.table("no_such_table"),
        "sound": lambda: spark.range(2),
    }
    with pytest.raises(PySparkException):
        run_suite(warehouse, "trial", checks)
    assert warehouse.table("quality", "sound").read().count() == 2


def test_staging_fact_matches_definition_and_is_unpartitioned(spark, awkward_dir):
    fact_df = build_staging_star(
        cleanse(read_sources(spark, awkward_dir), AS_OF)
    ).fact()
    assert_same_rows(fact_df, fetch_sql_rows(awkward_dir, get_definition("fact_sales")))
    assert not any("part=" in file for file in fact_df.inputFiles())


def test_checksums_include_duplicates_regardless_of_partitioning(spark, awkward_dir):
    sales_df = cleanse(read_sources(spark, awkward_dir), AS_OF)[schemas.SALES]
    checksums = sales_checksums(sales_df)
    doubled_checksums = sales_checksums(sales_df.union(sales_df).repartition(7))
    assert sorted(zip(checksums)) == rows_of(
        sales_df.select(fact_partition_value()).distinct()
    )
    assert doubled_checksums == {
        month: str(2 * int(checksum)) for month, checksum in checksums.items()
    }
