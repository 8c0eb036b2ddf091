"""Revenue reports by product, geography and time.

Window functions in this module run over pre-aggregated days, months or cube cells, so their
partitions don't grow with the number of order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    date_add,
    desc,
    explode,
    grouping,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from starsmith.functions.amounts import total
from starsmith.functions.dates import month_label
from starsmith.operators.staging import materialize, aggregate_distinct_counts
from starsmith.plans.dimensions import Dimension
from starsmith.plans.star import Star
from starsmith.session import estimate_task_count

_CUBE_FLAGS = {
    "product_line": "by_line",
    "category": "by_category",
    "country": "by_country",
}


def revenue_by(star: Star, dimension: Dimension, attribute: str) -> DataFrame:
    """Return revenue by ``attribute`` in descending order, for lines that match ``dimension``."""
    totals = star.totals(attribute, linked_to=[dimension], total_revenue="sales_amount")
    return totals.orderBy(desc("total_revenue"), attribute)


def monthly_trend(star: Star) -> DataFrame:
    """Return monthly revenue in chronological order, with the null month (undated lines) first."""
    totals = star.totals("month", revenue="sales_amount")
    return totals.withColumn("month", month_label("month")).orderBy("month")


def revenue_cube(star: Star) -> DataFrame:
    """Build a cube of revenue, units and orders over product line, category and country.

    The ``by_`` flags distinguish subtotal nulls from null attribute values.

    A distinct count in a cube would shuffle every order eight times. Instead, one row per order is
    flagged in each of its groups. The flags are additive, so the cube only needs totals at the
    finest grain. If the lines have a ``lot`` partition column, orders within a single partition
    are flagged there, and only orders that span partitions are reshuffled.
    """
    cube_cols = list(_CUBE_FLAGS)
    sums = [F.sum(name).alias(name) for name in ("revenue", "units")]
    order_flags = _first_order_row_flags(cube_cols)
    counts = [F.sum(name).alias(name) for name in order_flags]
    lines = star.lines(
        "order_number", *cube_cols, "sales_amount", "quantity", lots_by="order_number"
    )
    lines = lines.withColumnsRenamed({"sales_amount": "revenue", "quantity": "units"})
    if "lot" in lines.columns:
        orders = (
            _flag_single_partition_orders(lines, cube_cols)
            .groupBy("order_number", *cube_cols)
            .agg(*sums, *counts)
        )
        order_flags = {name: col(name) + flag for name, flag in order_flags.items()}
    else:
        orders = lines.groupBy("order_number", *cube_cols).agg(*sums)
    # Flagging buffers each partition in three sorts at once, so partition size must stay bounded.
    num_partitions = estimate_task_count(lines.sparkSession, star.line_count())
    flagged_orders = orders.repartition(num_partitions, "order_number").withColumns(
        order_flags
    )
    base_cells = flagged_orders.groupBy(*cube_cols).agg(*sums, *counts)
    grouping_flags = [
        (grouping(column) == 0).alias(flag) for column, flag in _CUBE_FLAGS.items()
    ]
    order_count = array(*map(F.sum, order_flags))[F.grouping_id().cast("int")]
    return (
        base_cells.cube(*cube_cols)
        .agg(*grouping_flags, *sums, order_count.alias("order_count"))
        .select(*_CUBE_FLAGS.values(), *cube_cols, "revenue", "units", "order_count")
    )


def monthly_report(star: Star) -> DataFrame:
    """Return monthly sales metrics with YTD revenue, month-over-month and year-over-year growth."""
    lines = star.lines(
        "month", "order_number", "customer_key", "sales_amount", "quantity", "price"
    )
    monthly = materialize(
        aggregate_distinct_counts(
            lines,
            "month",
            {"order_count": "order_number", "customer_count": "customer_key"},
            total("sales_amount").alias("revenue"),
            total("quantity").alias("units"),
            avg("price").alias("avg_price"),
        )
    )
    ytd_window = Window.partitionBy(year("month")).orderBy("month")
    report = monthly.withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    growth = try_divide(col("revenue") - col("earlier"), col("earlier"))
    for name, offset in (("month_growth", 1), ("year_growth", 12)):
        prior_period = monthly.select(add_months("month", offset), "revenue").toDF(
            "month", "earlier"
        )
        report = (
            report.join(prior_period, "month", "left")
            .withColumn(name, growth)
            .drop("earlier")
        )
    return report.withColumn("month", month_label("month"))


def rolling_country_revenue(star: Star, days: int = 28) -> DataFrame:
    """Return gap-filled daily revenue per country, with rolling revenue and distinct customers.

    The rolling window is ``days`` days long. To avoid keeping a set of customers per window, each
    purchase emits +1 on its order date and -1 when it leaves the window or the customer buys
    again. The distinct count is the running sum of these deltas.
    """
    daily_deltas = materialize(_compute_daily_deltas(star, days))
    date_spine = (
        daily_deltas.filter(isnotnull("revenue"))
        .groupBy("country")
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .select("country", explode("days").alias("day"), lit(True).alias("in_span"))
    )
    window = Window.partitionBy("country").orderBy("day")
    return (
        daily_deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("country", "day")
        .agg(
            total("revenue").alias("revenue"),
            total("change").alias("change"),
            bool_or("in_span").alias("in_span"),
        )
        .filter("in_span")
        .select(
            "country",
            "day",
            "revenue",
            F.sum("revenue")
            .over(window.rowsBetween(1 - days, 0))
            .alias(f"revenue_{days}d"),
            F.sum("change").over(window).alias(f"customers_{days}d"),
        )
    )


def _flag_single_partition_orders(
    lines: DataFrame, cube_cols: Sequence[str]
) -> DataFrame:
    """Flag single-partition orders and null their order numbers so they aggregate by cube cell."""
    is_split = col("is_split")
    flags = _first_order_row_flags(cube_cols, "lot")
    unsplit_flags = {
        name: when(is_split, 0).otherwise(flag) for name, flag in flags.items()
    }
    split_order_number = when(is_split, col("order_number"))
    return lines.withColumns(unsplit_flags).withColumn(
        "order_number", split_order_number
    )


def _first_order_row_flags(
    cube_cols: Sequence[str], *partition_cols: str
) -> dict[str, Column]:
    """Build one 0/1 flag per cube grouping ID, marking each order's first row in its group.

    Assumes three cube columns. Every subset of them is a prefix of one of their three rotations,
    so three sorts cover all eight grouping sets.
    """
    bitmasks = {
        column: 1 << position for position, column in enumerate(reversed(cube_cols))
    }
    flags = {}
    for offset in range(len(cube_cols)):
        rotated_cols = [*cube_cols[offset:], *cube_cols[:offset]]
        window = Window.partitionBy("order_number", *partition_cols).orderBy(
            *rotated_cols
        )
        is_first = row_number().over(window) == 1
        grouping_id = sum(bitmasks.values())
        flags.setdefault(grouping_id, is_first)
        for column in rotated_cols:
            is_first = is_first | ~col(column).eqNullSafe(lag(column).over(window))
            grouping_id -= bitmasks[column]
            flags.setdefault(grouping_id, is_first)
    has_order_number = isnotnull("order_number")
    return {
        f"orders_{gid}": (flags[gid] & has_order_number).cast("int")
        for gid in sorted(flags)
    }


def _compute_daily_deltas(star: Star, days: int) -> DataFrame:
    """Return the active customer delta and revenue (null if no sales) per country and day."""
    day = col("day")
    delta = isnotnull("customer_id").cast("int")
    next_purchase = lead(day).over(
        Window.partitionBy("country", "customer_id").orderBy(day)
    )
    start_event = struct(day, delta.alias("change"), "revenue")
    end_event = struct(
        col("until").alias("day"), (-delta).alias("change"), lit(None).alias("revenue")
    )
    return (
        star.lines("country", "customer_id", "order_date", "sales_amount")
        .filter(isnotnull("order_date"))
        .groupBy("country", "customer_id", col("order_date").alias("day"))
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("until", least(next_purchase, date_add(day, days)))
        .select("country", inline(array(start_event, end_event)))
        .groupBy("country", "day")
        .agg(F.sum("change").alias("change"), F.sum("revenue").alias("revenue"))
    )
