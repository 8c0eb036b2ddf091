"""Customer reports: rankings, profiles, segments and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from starsmith.functions.amounts import total
from starsmith.functions.dates import age_on, month_label, month_number, month_start
from starsmith.operators.ordering import compute_value_positions
from starsmith.operators.staging import materialize, aggregate_distinct_counts
from starsmith.plans.dimensions import CUSTOMER
from starsmith.plans.star import Star

_SCORE_LEVELS = 5


def top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, grouped by name and country to merge a person's ids."""
    group_columns = ["first_name", "last_name", "country"]
    totals = star.totals(
        *group_columns, linked_to=[CUSTOMER], lifetime_value="sales_amount"
    )
    return totals.orderBy(desc("lifetime_value"), *group_columns).limit(limit)


def customer_report(star: Star, today: date) -> DataFrame:
    """Return one profile per customer dimension row, including customers with no purchases."""
    purchases = aggregate_distinct_counts(
        star.fact(),
        "customer_key",
        {"order_count": "order_number", "product_count": "product_key"},
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    orders = col("order_count")
    segment = (
        when(orders == 0, "none").when(orders == 1, "one_time").otherwise("repeat")
    )
    return (
        star.dimension(CUSTOMER)
        .select(
            "customer_key",
            "customer_id",
            "country",
            age_on("birthdate", today).alias("age"),
        )
        .join(purchases, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "revenue", "units"])
        .select(
            "*",
            datediff(lit(today), "last_order_date").alias("recency_days"),
            try_divide("revenue", orders).alias("avg_order_value"),
            segment.alias("segment"),
        )
    )


def demographic_segments(star: Star, today: date) -> DataFrame:
    """Aggregate customers, buyers and revenue by country, gender, marital status and age band."""
    spend = (
        star.lines("customer_key", "sales_amount")
        .groupBy("customer_key")
        .agg(total("sales_amount").alias("spend"))
    )
    age_band = (floor(age_on("birthdate", today) / 10) * 10).cast("int")
    return (
        star.dimension(CUSTOMER)
        .join(spend, "customer_key", "left")
        .groupBy("country", "gender", "marital_status", age_band.alias("age_band"))
        .agg(
            count("*").alias("customer_count"),
            count("spend").alias("buyer_count"),
            total("spend").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", try_divide("revenue", "buyer_count"))
    )


def rfm_measures(sales: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and revenue as of ``today``."""
    return (
        sales.filter(isnotnull("sls_cust_id") & (col("sls_order_dt") <= lit(today)))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(today), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("order_count"),
            total("sls_sales").alias("revenue"),
        )
    )


def rfm_scores(sales: DataFrame, today: date) -> DataFrame:
    """Score buyers on each RFM measure: 1, plus 1 per full quintile of buyers with a worse value.

    Buyers don't need to be ranked individually. A buyer outranks a quintile exactly when they
    exceed its upper boundary, so twelve cutoffs (four per measure) determine all scores.
    """
    buyers = materialize(rfm_measures(sales, today))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("revenue"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "merit"
    )
    cutoff_position = ceil(col("fifths") * col("group_rows") / _SCORE_LEVELS)
    cutoffs = (
        compute_value_positions(unpivoted, ["score"], "merit")
        .withColumn("fifths", explode(lit(list(range(1, _SCORE_LEVELS)))))
        .filter(cutoff_position.between(col("first_position"), col("last_position")))
        .collect()
    )

    def compute_score(name: str) -> Column:
        above_cutoff = (
            measures[name] > cutoff.merit for cutoff in cutoffs if cutoff.score == name
        )
        return sum((flag.cast("int") for flag in above_cutoff), lit(1))

    return buyers.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    # One row per customer and month keeps window partitions small, even for a catch-all account.
    monthly_activity = (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .agg(F.sum("sls_sales").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("sls_cust_id")))
    )
    return (
        monthly_activity.groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "active_customers",
            "cohort_size",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
