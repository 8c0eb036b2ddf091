"""Daily backlog of goods ordered but not yet shipped."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starsmith.functions.amounts import total
from starsmith.operators.staging import materialize
from starsmith.plans.star import Star

_MEASURES = (
    "open_lines",
    "open_orders",
    "open_amount",
    "overdue_lines",
    "overdue_amount",
)


def order_backlog(star: Star, start_date: date, end_date: date) -> DataFrame:
    """Return open and overdue backlog measures per category and day in an inclusive date range.

    A line is open from its order date until the day before it ships, and overdue while it is open
    after its due date. To avoid exploding lines into one row per day, each line emits a positive
    delta when it opens and a negative delta when it closes. Running sums give the daily totals.
    """
    start = lit(start_date)
    end_exclusive = date_add(lit(end_date), 1)
    date_columns = ("order_date", "shipping_date", "due_date")
    lines = (
        star.lines("category", "order_number", "sales_amount", *date_columns)
        .filter(isnotnull("order_date"))
        .withColumn("opens", greatest("order_date", start))
        .withColumn("closes", least("shipping_date", end_exclusive))
    )
    deltas = _compute_line_deltas(lines).unionByName(
        _compute_order_deltas(lines), allowMissingColumns=True
    )
    daily_deltas = materialize(_sum_daily_deltas(deltas))
    days = explode(sequence(start, lit(end_date))).alias("day")
    date_spine = daily_deltas.select("category").distinct().select("category", days)
    # One row per category and day, so window partition size is bounded by the date range.
    running_window = Window.partitionBy("category").orderBy("day")
    return (
        _sum_daily_deltas(
            daily_deltas.unionByName(date_spine, allowMissingColumns=True)
        )
        .filter(col("day").between(start_date, end_date))
        .withColumns({name: F.sum(name).over(running_window) for name in _MEASURES})
    )


def _compute_line_deltas(lines: DataFrame) -> DataFrame:
    """Compute deltas per line. Empty intervals emit null-``day`` rows to retain their category."""
    overdue_start = when(
        isnotnull("due_date"), greatest(date_add("due_date", 1), "opens")
    )
    interval_starts = {"open": col("opens"), "overdue": overdue_start}
    events = (
        event for kind, start in interval_starts.items() for event in _ends(kind, start)
    )
    measures = {}
    for kind in interval_starts:
        sign = when(col("kind") == kind, col("sign"))
        measures |= {
            f"{kind}_lines": sign,
            f"{kind}_amount": sign * col("sales_amount"),
        }
    return lines.select("category", "sales_amount", inline(array(*events))).withColumns(
        measures
    )


def _compute_order_deltas(lines: DataFrame) -> DataFrame:
    """Compute open-order deltas, trimming overlapping intervals within each order and category."""
    # One row per order, category and open date, so the date range bounds window partition size.
    order_window = Window.partitionBy("category", "order_number").orderBy("opens")
    prev_max_close = F.max("closes").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.filter("order_number IS NOT NULL AND opens < closes")
        .groupBy("category", "order_number", "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn("start", greatest("opens", prev_max_close))
        .select("category", inline(array(*_ends("open", col("start")))))
        .withColumn("open_orders", col("sign"))
    )


def _ends(kind: str, start: Column) -> list[Column]:
    """Return an interval's start (+1) and end (-1) events, with a null ``day`` if it is empty."""
    is_non_empty = start < col("closes")
    return [
        struct(
            lit(kind).alias("kind"),
            when(is_non_empty, day).alias("day"),
            lit(sign).cast("bigint").alias("sign"),
        )
        for day, sign in ((start, 1), (col("closes"), -1))
    ]


def _sum_daily_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("category", "day").agg(
        *(total(name).alias(name) for name in _MEASURES)
    )
