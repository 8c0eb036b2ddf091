"""Product sales, pricing and margin reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    lag,
    lit,
    row_number,
    trim,
    try_divide,
    when,
)

from starsmith.functions.amounts import total
from starsmith.functions.dates import month_label, month_start
from starsmith.operators.lookup import lookup
from starsmith.operators.ordering import (
    compute_value_positions,
    with_preceding_aggregates,
)
from starsmith.operators.periods import join_point_in_time, resolve_overlaps
from starsmith.operators.staging import materialize, aggregate_distinct_counts
from starsmith.plans.dimensions import DIMENSIONS, PRODUCT
from starsmith.plans.star import Star

# Cumulative revenue limits (%). A product gets the first class whose limit exceeds the revenue
# share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_VERSION_PRECEDENCE = ("prd_start_dt", "prd_id", "prd_cost", "prd_line")


def product_report(star: Star) -> DataFrame:
    """Return sales metrics and category revenue share for every current product, even if unsold."""
    product_sales = aggregate_distinct_counts(
        star.fact(by_product=True),
        "product_key",
        {"order_count": "order_number", "customer_count": "customer_key"},
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        avg("price").alias("avg_price"),
        F.max("order_date").alias("last_order_date"),
    )
    products = materialize(
        star.dimension(PRODUCT)
        .select("product_key", "product_number", "category")
        .join(product_sales, "product_key", "left")
        .fillna(0, ["order_count", "customer_count", "revenue", "units"])
    )
    category_totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return lookup(products, category_totals, "category", nulls_match=True).select(
        *products.columns,
        try_divide("revenue", "category_revenue").alias("category_share"),
    )


def best_sellers(star: Star, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue in each country and category."""
    group_cols = ["country", "category"]
    product_cols = ["product_key", "product_number"]
    # Spark pushes the row_number limit below the shuffle, so window partitions stay small.
    window = Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_key")
    return (
        star.totals(
            *group_cols, *product_cols, linked_to=DIMENSIONS, revenue="sales_amount"
        )
        .filter(isnotnull("revenue"))
        .select(
            *group_cols,
            row_number().over(window).alias("position"),
            *product_cols,
            "revenue",
        )
        .filter(col("position") <= top_n)
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes using ``ABC_LIMITS``."""
    products = materialize(
        _with_product_number(sales)
        .groupBy("product_number")
        .agg(F.sum("sls_sales").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    total_revenue = products.select(total("revenue")).first()[0]
    ranked = with_preceding_aggregates(
        products,
        group_by=[],
        order_by=[desc("revenue"), "product_number"],
        sums={"ahead": lit(1), "earned": "revenue"},
    )
    class_exprs = (
        when(col("earned") < (total_revenue * percent + 99) // 100, name)
        for name, percent in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_number",
        (col("ahead") + 1).alias("position"),
        "revenue",
        try_divide(col("earned") + col("revenue"), lit(total_revenue)).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def price_trend(sales: DataFrame) -> DataFrame:
    """Compare each product's monthly average unit price with its previous month with sales."""
    price = col("sls_price")
    quantity = col("sls_quantity")
    product_window = Window.partitionBy("product_number").orderBy("month")
    return (
        _with_product_number(sales)
        .filter(isnotnull("sls_order_dt") & (price > 0) & (quantity > 0))
        .groupBy("product_number", month_start("sls_order_dt").alias("month"))
        .agg(
            F.sum(quantity).alias("units"),
            (F.sum(price.cast("double") * quantity) / F.sum(quantity)).alias(
                "avg_price"
            ),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
        .withColumn("month", month_label("month"))
        .select(
            "*",
            lag("month").over(product_window).alias("previous_month"),
            (col("avg_price") / lag("avg_price").over(product_window)).alias(
                "price_ratio"
            ),
        )
    )


def price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return order lines priced over ``factor`` times above or below the product's exact median."""
    price = col("price")
    median = col("median_price")
    lines = (
        _with_product_number(sales)
        .select("sls_ord_num", "product_number", "sls_order_dt", "sls_price")
        .toDF("order_number", "product_number", "order_date", "price")
        .filter(price > 0)
    )
    median_position = (col("group_rows") + 1) / 2
    medians = materialize(
        compute_value_positions(lines, ["product_number"], "price")
        .filter(col("first_position") <= ceil(median_position))
        .filter(col("last_position") >= floor(median_position))
        .groupBy("product_number")
        .agg(avg(price).alias("median_price"))
    )
    is_outlier = (price > median * factor) | (price.cast("bigint") * factor < median)
    return lookup(lines, medians, "product_number", "inner", is_outlier)


def sales_at_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order line to the product version valid on its order date, without fan-out.

    A product number can have overlapping versions in different categories; the latest start date
    takes precedence. Overlaps are resolved before the join, so order lines need only a lookup.
    """
    periods = versions.select(
        trim("prd_key").alias("product_number"),
        col("prd_start_dt").alias("valid_from"),
        col("prd_end_dt").alias("valid_to"),
        *_VERSION_PRECEDENCE,
    )
    timeline = resolve_overlaps(periods, "product_number", _VERSION_PRECEDENCE)
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    keyed_lines = lines.withColumn("product_number", trim("sls_prd_key"))
    return join_point_in_time(
        keyed_lines, timeline, "product_number", "sls_order_dt"
    ).select(*lines.columns, "prd_id", "prd_start_dt", "prd_cost", "prd_line")


def margin_by_line_month(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute gross margin per product line and month from lines with a known amount and cost."""
    cost = col("sls_quantity").cast("bigint") * col("prd_cost")
    is_costed = isnotnull(cost) & isnotnull("sls_sales")
    return (
        sales_at_version(sales, versions)
        .filter(isnotnull("sls_order_dt"))
        .withColumnRenamed("prd_line", "product_line")
        .groupBy("product_line", month_start("sls_order_dt").alias("month"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_costed).alias("costed_lines"),
            total(when(is_costed, col("sls_sales"))).alias("revenue"),
            total(when(is_costed, cost)).alias("cost"),
        )
        .withColumns(
            {"month": month_label("month"), "margin": col("revenue") - col("cost")}
        )
        .withColumn("margin_rate", try_divide("margin", "revenue"))
    )


def _with_product_number(sales: DataFrame) -> DataFrame:
    sales_with_key = sales.filter(isnotnull("sls_prd_key"))
    return sales_with_key.withColumn("product_number", trim("sls_prd_key"))
