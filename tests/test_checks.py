"""Tests that data quality checks detect violations that a clean load never produces."""

import pytest

from starsmith import schemas
from starsmith.clock import AS_OF
from starsmith.plans.star import PublishedStar
from starsmith.quality import queries, source_checks, suites
from tests.support import make_df, nulls_first, rows_of


def create_df_with_null_defaults(spark, schema, **columns):
    """Create a DataFrame from the given columns, filling the rest of the schema with nulls."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return make_df(
        spark, schema, [[row.get(name) for name in schema.names] for row in rows]
    )


def test_detects_duplicate_and_orphaned_surrogate_keys(spark, warehouse):
    tables = {
        schemas.DIM_CUSTOMERS: {"customer_key": [1, 2, 2], "customer_id": [7, 8, 9]},
        schemas.DIM_PRODUCTS: {"product_key": [1, 2, 2, 3, 3]},
        schemas.FACT_SALES: {"product_key": [1, 2, 9], "customer_key": [2, 9, 2]},
    }
    for name, columns in tables.items():
        warehouse.table("gold", name).replace(
            create_df_with_null_defaults(spark, schemas.GOLD[name], **columns)
        )
    sales_df = create_df_with_null_defaults(spark, schemas.CLEANSED[schemas.SALES])
    checks = suites.build_gold_checks(PublishedStar(warehouse), sales_df)
    assert rows_of(
        suites.run_suite(warehouse, "gold", checks).filter("NOT passed")
    ) == [
        ("check_fact_orphans", 2, False),
        ("customer_key_unique", 1, False),
        ("product_key_unique", 2, False),
    ]


def test_detects_duplicate_customers_after_cleansing(spark):
    customers_df = create_df_with_null_defaults(
        spark, schemas.CLEANSED[schemas.CUSTOMERS], cst_id=[1, 2, 2, 2]
    )
    checks = suites.build_source_checks(
        {}, {schemas.CUSTOMERS: customers_df}, AS_OF.date()
    )
    duplicates_df = checks["silver_customer_duplicates"]()
    assert rows_of(duplicates_df.select("cst_id", "flag_last")) == [(2, 2), (2, 3)]


def test_inconsistent_amounts_are_sorted_lexicographically(spark, awkward_dir):
    sort_keys = [
        row[:3] for row in queries.check_sales_amounts(spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys, key=nulls_first)


@pytest.mark.parametrize(
    ("numbers", "nulls_could_match", "orphans"),
    [
        ([" K1 "], True, ["K2"]),
        (["K1", None], True, []),
        ([], True, [None, "K1", "K2"]),
        (["K1", None], False, [None, "K2"]),
    ],
)
def test_orphan_check_null_key_semantics(spark, numbers, nulls_could_match, orphans):
    erp_keys = {schemas.DEMOGRAPHICS: ["nasK1", None], schemas.LOCATIONS: ["K-2"]}
    bronze_tables = {
        name: create_df_with_null_defaults(spark, schemas.BRONZE[name], cid=keys)
        for name, keys in erp_keys.items()
    }
    customers_df = create_df_with_null_defaults(
        spark, schemas.CLEANSED[schemas.CUSTOMERS], cst_key=numbers
    )
    actual_df = source_checks.find_erp_orphans(
        bronze_tables, customers_df, nulls_could_match
    )
    assert rows_of(actual_df.select("cleaned_cid")) == list(zip(orphans))
