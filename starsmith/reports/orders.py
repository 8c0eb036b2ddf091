"""Order summary and shipping performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    try_divide,
    when,
)

from starsmith.functions.dates import month_label
from starsmith.operators.ordering import with_preceding_aggregates
from starsmith.plans.star import Star


def roll_up_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order. An order is complete once all its lines have shipped.

    If an order's lines conflict, the lowest customer id and the earliest order date are used.
    """
    all_shipped = count("sls_ship_dt") == count("*")
    return (
        sales.filter(isnotnull("sls_ord_num"))
        .groupBy(col("sls_ord_num").alias("order_number"))
        .agg(
            F.min("sls_cust_id").alias("customer_id"),
            F.min("sls_order_dt").alias("order_date"),
            count("*").alias("line_count"),
            F.sum("sls_sales").alias("revenue"),
            when(all_shipped, F.max("sls_ship_dt")).alias("completed_date"),
        )
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """Return each order with its per-customer sequence number and days since the previous order."""
    orders = roll_up_orders(sales)
    sequenced = with_preceding_aggregates(
        orders,
        group_by=["customer_id"],
        order_by=["order_date", "order_number"],
        sums={"dated_before": isnotnull("order_date").cast("int")},
        maxima={"previous_date": "order_date"},
    )
    in_sequence = isnotnull("customer_id") & isnotnull("order_date")
    return sequenced.select(
        *orders.columns,
        when(in_sequence, col("dated_before") + 1).alias("order_seq"),
        when(in_sequence, datediff("order_date", "previous_date")).alias(
            "days_since_previous"
        ),
    )


def shipping_performance(star: Star) -> DataFrame:
    """Compute shipped and late line counts and days-to-ship statistics by country and order month.

    Percentiles are exact. They are computed from a histogram of line counts by duration, which has
    at most one row per group for each number of days.
    """
    is_shipped = col("shipping_date") >= col("order_date")
    days_to_ship = when(is_shipped, datediff("shipping_date", "order_date"))
    group_window = Window.partitionBy("country", "month")
    histogram = (
        star.lines("country", "month", "order_date", "shipping_date", "due_date")
        .filter(isnotnull("order_date"))
        .groupBy("country", "month", days_to_ship.alias("days"))
        .agg(
            count("*").alias("lines"),
            count_if(is_shipped).alias("shipped"),
            count_if(is_shipped & (col("shipping_date") > col("due_date"))).alias(
                "late"
            ),
        )
        .withColumn("this_fast", F.sum("shipped").over(group_window.orderBy("days")))
        .withColumn("all_shipped", F.sum("shipped").over(group_window))
    )
    days, shipped = col("days"), col("shipped")

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("this_fast") * 100 >= col("all_shipped") * percent, days))

    return (
        histogram.groupBy("country", "month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(shipped).alias("shipped_lines"),
            F.sum("late").alias("late_lines"),
            try_divide(F.sum(days * shipped), F.sum(shipped)).alias("avg_days"),
            compute_percentile(50).alias("median_days"),
            compute_percentile(95).alias("p95_days"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "order_month")
    )
