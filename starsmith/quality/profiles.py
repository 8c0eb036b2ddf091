"""Data profiles for manual review. Unlike checks, they have no pass/fail result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from starsmith.functions.amounts import holds, repaired_sales, total
from starsmith.functions.codes import UNKNOWN
from starsmith.functions.dates import month_label, month_start
from starsmith.operators.staging import union_all
from starsmith.plans.cleansing import SALES_AMOUNTS, decode_column, cast_sales_columns
from starsmith.plans.star import Star
from starsmith.quality.source_checks import with_table_name
from starsmith.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS

_CODED_COLUMNS = {
    CUSTOMERS: ("cst_gndr", "cst_marital_status"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}


def profile_code_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return each coded column's distinct raw values with their cleansed values and row counts."""
    return union_all(
        raw[table]
        .groupBy(column)
        .count()
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("raw_value"),
            (col(column) if table == CATEGORIES else decode_column(column)).alias(
                "clean_value"
            ),
            col("count").alias("row_count"),
        )
        for table, columns in _CODED_COLUMNS.items()
        for column in columns
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts, max length and most frequent value per column."""
    table_counts = []
    for table, df in tables.items():
        # A zero-count placeholder row per column keeps an empty table's columns in the profile.
        placeholders = df.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(df.columns)).alias("column_name"),
            lit(None).cast("string").alias("raw_value"),
            lit(0).alias("row_count"),
        )
        # Aggregate each column separately so that a task holds only one column's values.
        value_counts = (
            df.groupBy(col(column).cast("string").alias("raw_value"))
            .agg(count("*").alias("row_count"))
            .withColumn("column_name", lit(column))
            for column in df.columns
        )
        table_counts.append(
            with_table_name(table, union_all([placeholders, *value_counts]))
        )

    value = col("raw_value")
    row_count = col("row_count")
    top = F.min(when(isnotnull(value), struct((-row_count).alias("rarity"), value)))
    # Including collect_set makes Spark hash-aggregate the few groups instead of sorting all values.
    lengths = collect_set(length(value))
    return (
        union_all(table_counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(isnull(value), row_count)).alias("null_count"),
            total(when(trim(value) == "", row_count)).alias("blank_count"),
            count(value).alias("distinct_count"),
            array_max(lengths).alias("max_length"),
            top["raw_value"].alias("top_value"),
            zeroifnull(-top["rarity"]).alias("top_count"),
        )
    )


def find_source_mismatches(cleansed: Mapping[str, DataFrame]) -> DataFrame:
    """Return customer numbers that are missing or duplicated in a source, or have conflicts."""
    null_string = lit(None).cast("string")
    source_records = union_all(
        cleansed[table].select(
            lit(table).alias("source"),
            trim(key_column).alias("customer_number"),
            when(gender != UNKNOWN, gender).alias("gender"),
            when(country != UNKNOWN, country).alias("country"),
        )
        for table, key_column, gender, country in (
            (CUSTOMERS, "cst_key", col("cst_gndr"), null_string),
            (DEMOGRAPHICS, "cid", col("gen"), null_string),
            (LOCATIONS, "cid", null_string, col("cntry")),
        )
    )
    counts = {
        "crm_rows": CUSTOMERS,
        "demographic_rows": DEMOGRAPHICS,
        "location_rows": LOCATIONS,
    }
    comparison = (
        source_records.filter(isnotnull("customer_number"))
        .groupBy("customer_number")
        .agg(
            *(
                count_if(col("source") == table).alias(name)
                for name, table in counts.items()
            ),
            holds(F.min("gender") != F.max("gender")).alias("gender_conflict"),
            holds(F.min("country") != F.max("country")).alias("country_conflict"),
        )
    )
    count_mismatch = (least(*counts) != 1) | (greatest(*counts) != 1)
    return comparison.filter(
        count_mismatch | col("gender_conflict") | col("country_conflict")
    )


def reconcile_sales(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Reconcile row counts and revenue by order month across raw, repaired and fact data.

    Repairs change amounts, and duplicate business keys fan out order lines. ``linked_amount`` is
    the revenue available to reports that require both a customer and a product.
    """
    raw_amount = col("sls_sales")
    repaired_amount = col("repaired")
    source_totals = (
        cast_sales_columns(raw_sales)
        .withColumn("repaired", repaired_sales(*map(col, SALES_AMOUNTS)))
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            count("*").alias("source_rows"),
            count_if(~raw_amount.eqNullSafe(repaired_amount)).alias("repaired_rows"),
            F.sum(raw_amount).alias("raw_amount"),
            F.sum(repaired_amount).alias("silver_amount"),
        )
    )
    is_linked = isnotnull("customer_key") & isnotnull("product_key")
    fact_totals = (
        star.lines("month", "sales_amount", "customer_key", "product_key")
        .groupBy("month")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("sales_amount").alias("fact_amount"),
            F.sum(when(is_linked, col("sales_amount"))).alias("linked_amount"),
        )
    )
    count_columns = ("source_rows", "repaired_rows", "fact_rows")
    amount_columns = ("raw_amount", "silver_amount", "fact_amount", "linked_amount")
    return (
        source_totals.unionByName(fact_totals, allowMissingColumns=True)
        .groupBy(month_label("month").alias("order_month"))
        .agg(*(total(name).alias(name) for name in (*count_columns, *amount_columns)))
    )
