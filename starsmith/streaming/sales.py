"""Streaming jobs over raw order lines. Each returns a writer; the caller sets the trigger.

Lines can arrive months late and must still be counted, so none of these jobs sets a watermark.
Joins and merges run per micro-batch, where key skew can be measured, and keep their state in the
target table.
"""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from starsmith.functions.amounts import amounts_are_consistent, holds, total
from starsmith.incremental.merging import replace_rows_by_key
from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.staging import materialize
from starsmith.plans.cleansing import SALES_AMOUNTS, clean_sales, cast_sales_columns
from starsmith.plans.dimensions import PRODUCT
from starsmith.plans.star import DerivedStar
from starsmith.schemas import BRONZE, FACT_SALES, GOLD, SALES
from starsmith.storage.table import KeyedTable, Table
from starsmith.streaming.sinks import into_table

LATE_AFTER_DAYS = 7
SESSION_GAP_DAYS = 30

_DAILY_REVENUE_SCHEMA = """
    order_date date, product_line string, line_count bigint, revenue bigint, units bigint
"""
_NIGHTLY_QUALITY_SCHEMA = """
    extract_date date, row_count bigint, bad_date_rows bigint, bad_amount_rows bigint,
    unknown_customer_rows bigint, late_rows bigint, clean_rows bigint
"""
_SESSION_SCHEMA = "customer_id bigint, first_date date, last_date date, line_count bigint, revenue bigint"


def append_facts(lines: DataFrame, star: DerivedStar, table: Table) -> DataStreamWriter:
    """Clean incoming order lines, look up their dimension keys and append to the fact table."""
    table.create(GOLD[FACT_SALES])
    build_facts = star.fact_builder()

    def append_batch(batch_df: DataFrame, **metadata: Any) -> None:
        # Every pass over a micro-batch computes all stream columns, even for hot key detection.
        table.append(build_facts(clean_sales(batch_df)), **metadata)

    return into_table(lines, table, append_batch)


def total_daily_revenue(
    lines: DataFrame, star: DerivedStar, table: Table
) -> DataStreamWriter:
    """Incrementally aggregate order lines by order date and product line."""
    table.create(_DAILY_REVENUE_SCHEMA)
    product_lookup = star.link(PRODUCT, ["product_line"]).table

    def update_totals(batch_df: DataFrame, **metadata: Any) -> None:
        amounts_df = product_lookup.join(batch_df).select(
            col("sls_order_dt").alias("order_date"),
            "product_line",
            lit(1).alias("line_count"),
            col("sls_sales").alias("revenue"),
            col("sls_quantity").alias("units"),
        )
        _add_to_totals(table, amounts_df, ["order_date", "product_line"], metadata)

    sales_df = clean_sales(lines).select(
        "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    return into_table(sales_df, table, update_totals)


def drop_resent_lines(lines: DataFrame, table: Table) -> DataStreamWriter:
    """Deduplicate and append order lines, no matter how late a duplicate arrives.

    Deduplication state never expires, so it would outgrow a state store. The target table serves as
    the state instead: each micro-batch is checked against it and only new lines are appended.
    """
    table.create(BRONZE[SALES])
    columns = BRONZE[SALES].names

    def append_new_lines(batch_df: DataFrame, **metadata: Any) -> None:
        incoming_df = materialize(batch_df.distinct())
        existing_df = lookup(
            table.read(), incoming_df, columns, "left_semi", nulls_match=True
        )
        table.append(incoming_df.subtract(existing_df), **metadata)

    return into_table(lines.select(*columns), table, append_new_lines)


def monitor_quality(
    changes: DataFrame, customer_records: DataFrame, table: Table
) -> DataStreamWriter:
    """Count data quality failures per extract date.

    A line can fail several checks and counts as clean only if it passes all of them.
    """
    table.create(_NIGHTLY_QUALITY_SCHEMA)
    customer_ids_df = customer_records.select(
        "cst_id", lit(True).alias("is_known")
    ).distinct()
    customer_lookup = LookupTable(
        materialize(customer_ids_df), {"cst_id": "sls_cust_id"}
    )
    violations = {
        "bad_date_rows": isnull("sls_order_dt"),
        "bad_amount_rows": ~amounts_are_consistent(*map(col, SALES_AMOUNTS)),
        "unknown_customer_rows": isnull("is_known"),
        "late_rows": holds(datediff("extract_date", "sls_order_dt") > LATE_AFTER_DAYS),
    }
    flags = {
        "row_count": lit(True),
        **violations,
        "clean_rows": ~greatest(*violations.values()),
    }
    count_columns = [flag.cast("int").alias(name) for name, flag in flags.items()]

    def update_counts(batch_df: DataFrame, **metadata: Any) -> None:
        flagged_df = customer_lookup.join(batch_df).select(
            "extract_date", *count_columns
        )
        _add_to_totals(table, flagged_df, ["extract_date"], metadata)

    required_columns = ("extract_date", "sls_cust_id", "sls_order_dt", *SALES_AMOUNTS)
    return into_table(
        cast_sales_columns(changes).select(*required_columns), table, update_counts
    )


def follow_buying_spells(
    lines: DataFrame, table: KeyedTable, gap_days: int = SESSION_GAP_DAYS
) -> DataStreamWriter:
    """Sessionize each customer's orders, allowing at most ``gap_days`` between order dates.

    Each micro-batch is aggregated into one-day sessions and merged with the stored sessions of the
    same customers. A late-arriving line can therefore extend an existing session or bridge two.
    """
    table.create(_SESSION_SCHEMA, key=["customer_id"])

    def upsert_sessions(batch_df: DataFrame, **metadata: Any) -> None:
        daily_sessions_df = materialize(
            batch_df.dropna(subset=["customer_id", "first_date"])
            .groupBy("customer_id", "first_date")
            .agg(count("*").alias("line_count"), total("revenue").alias("revenue"))
            .withColumn("last_date", col("first_date"))
        )

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return merge_sessions(existing_df.unionByName(daily_sessions_df), gap_days)

        replace_rows_by_key(
            table,
            daily_sessions_df.select("customer_id"),
            merge_with_existing,
            **metadata
        )

    sales_df = clean_sales(lines).select("sls_cust_id", "sls_order_dt", "sls_sales")
    return into_table(
        sales_df.toDF("customer_id", "first_date", "revenue"), table, upsert_sessions
    )


def merge_sessions(sessions_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap_days`` apart.

    The input is pre-aggregated by day, so the date range bounds the size of each window partition.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_date", "last_date"
    )
    max_prior_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", datediff("first_date", max_prior_end) > gap_days
        )
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def _add_to_totals(
    table: Table, amounts_df: DataFrame, group_keys: list[str], metadata: dict[str, Any]
) -> None:
    """Add ``amounts_df`` to an aggregate table. With few rows per day, it is fully overwritten."""
    existing_df = table.read()
    sum_exprs = (
        total(name).alias(name)
        for name in existing_df.columns
        if name not in group_keys
    )
    table.replace(
        existing_df.unionByName(amounts_df).groupBy(*group_keys).agg(*sum_exprs),
        **metadata
    )
