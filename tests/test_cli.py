"""End-to-end CLI tests for the warehouse lifecycle: load, query, update and validate."""

from datetime import date

import pytest

from starsmith import schemas
from starsmith.catalog import all_queries
from starsmith.cli import FAILED_CHECKS_STATUS, main
from tests.example import write_landing
from tests.support import rows_of, write_extracts


def test_load_update_and_report(spark, tmp_path, capsys):
    def run_cli(*args):
        return main([*map(str, args), "--as-of", "2026-06-30"])

    def fetch_rows(*args):
        output_dir = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert run_cli(*args, "--output", output_dir) == 0
        return rows_of(spark.read.parquet(str(output_dir)))

    warehouse = tmp_path / "warehouse"
    categories_csv = tmp_path / "categories.csv"
    categories_csv.write_text(
        'id,cat,subcat,maintenance\nAC_HE,"Hats, hard",Helmets,No\n'
    )
    feed_override = f"{schemas.CATEGORIES}={categories_csv}"
    landing_dir = write_landing(tmp_path / "landing")
    assert (
        run_cli(
            "load",
            warehouse,
            landing_dir,
            "--quoted",
            "--ignore-case",
            "--feed",
            feed_override,
        )
        == 0
    )
    assert "fact_sales" in capsys.readouterr().out
    assert fetch_rows("run", "revenue_by_category", warehouse) == [
        (None, 92),
        ("Hats, hard", 52),
    ]

    correction = (
        "SO1",
        "HELMET",
        "1",
        "20231229",
        "0",
        "0",
        "39",
        "3",
        "13",
        date(2026, 6, 1),
    )
    changes_dir = write_extracts(
        tmp_path / "changes", {schemas.SALES_CHANGES: [correction]}
    )
    assert run_cli("update", warehouse, changes_dir) == 0
    query = "SELECT sales_amount FROM gold.fact_sales WHERE order_number = 'SO1'"
    assert fetch_rows("sql", warehouse, query) == [(39,)]
    assert fetch_rows("run", "order_summary", warehouse)[0][:5] == (
        "SO1",
        1,
        date(2023, 12, 29),
        1,
        39,
    )

    categories_csv.write_text("id,cat,subcat,maintenance\nac_he,Caps,Helmets,No\n")
    assert run_cli("refresh", warehouse, schemas.CATEGORIES, categories_csv) == 0
    assert run_cli("compact", warehouse) == 0
    assert fetch_rows("run", "revenue_by_category", warehouse) == [
        (None, 92),
        ("Caps", 65),
    ]

    assert run_cli("validate", warehouse) == FAILED_CHECKS_STATUS
    assert run_cli("log", warehouse) == 0
    assert "nightly_update" in capsys.readouterr().out


def test_ingested_files_load_through_bronze_silver_and_gold(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    landing_dir = write_landing(tmp_path / "landing")
    for _ in range(2):
        assert main(["ingest", warehouse, landing_dir]) == 0
    for load_step in ("load_silver", "load_gold"):
        assert main(["run", load_step, warehouse]) == 0
    assert spark.table("bronze.crm_sales_details").count() == 9
    assert spark.table("gold.fact_sales").count() == 9
    assert all(
        warehouse in file for file in spark.table("gold.fact_sales").inputFiles()
    )


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "anywhere"])
