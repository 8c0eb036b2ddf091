"""Report entry points that read from the warehouse or extract directory at ``location``.

The ``report_`` tables and the backlog are also published to the gold layer of ``warehouse``, which
defaults to a new warehouse in the cluster's checkpoint directory.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.clock import AS_OF
from starsmith.plans.dimensions import CUSTOMER, PRODUCT
from starsmith.plans.layers import read_cleansed, read_star
from starsmith.reports import backlog, customers, orders, products, revenue
from starsmith.schemas import PRODUCTS, SALES
from starsmith.storage.warehouse import Warehouse

BACKLOG_PERIOD = (date(2022, 1, 1), date(2026, 5, 31))


def revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per product category in descending order."""
    return revenue.revenue_by(read_star(spark, location), PRODUCT, "category")


def revenue_by_product_line(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per product line in descending order."""
    return revenue.revenue_by(read_star(spark, location), PRODUCT, "product_line")


def revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per customer country in descending order."""
    return revenue.revenue_by(read_star(spark, location), CUSTOMER, "country")


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return customers.top_customers(read_star(spark, location))


def monthly_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per month."""
    return revenue.monthly_trend(read_star(spark, location))


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue, units and orders by product line, category and country, with subtotals."""
    return revenue.revenue_cube(read_star(spark, location))


def report_customers(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish each customer's age, purchase metrics and segment."""
    report = customers.customer_report(read_star(spark, location, as_of), as_of.date())
    return (warehouse or Warehouse.scratch(spark)).store(
        "gold", "report_customers", report
    )


def report_products(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales metrics and category revenue share for each current product."""
    report = products.product_report(read_star(spark, location))
    return (warehouse or Warehouse.scratch(spark)).store(
        "gold", "report_products", report
    )


def report_sales_monthly(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly orders, units, prices, revenue and revenue growth."""
    report = revenue.monthly_report(read_star(spark, location))
    return (warehouse or Warehouse.scratch(spark)).store(
        "gold", "report_sales_monthly", report
    )


def demographic_segments(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return customer segment size and value by country, gender, marital status and age."""
    return customers.demographic_segments(
        read_star(spark, location, as_of), as_of.date()
    )


def top_products_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return the top three products by revenue in each country and category."""
    return products.best_sellers(read_star(spark, location))


def rolling_country_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return daily revenue per country, with rolling 28-day revenue and distinct customers."""
    return revenue.rolling_country_revenue(read_star(spark, location))


def order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per order, with a per-customer sequence number."""
    return orders.order_summary(read_cleansed(spark, location)[SALES])


def rfm_scores(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_cleansed(spark, location)[SALES], as_of.date())


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly customer retention for each monthly acquisition cohort."""
    return customers.cohort_retention(read_cleansed(spark, location)[SALES])


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank products by revenue and classify them as top (A), middle (B) or long tail (C)."""
    return products.abc_classes(read_cleansed(spark, location)[SALES])


def product_price_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly selling prices for each product."""
    return products.price_trend(read_cleansed(spark, location)[SALES])


def price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines priced above three times, or below a third of, the product's median."""
    return products.price_outliers(read_cleansed(spark, location)[SALES])


def shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return days to ship and late shipments per country and month."""
    return orders.shipping_performance(read_star(spark, location))


def open_order_backlog(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    period: tuple[date, date] = BACKLOG_PERIOD,
) -> DataFrame:
    """Publish a daily snapshot of the unshipped and overdue order backlog per category."""
    snapshot = backlog.order_backlog(read_star(spark, location), *period)
    return (warehouse or Warehouse.scratch(spark)).store(
        "gold", "open_order_backlog", snapshot
    )


def sales_at_product_version(spark: SparkSession, location: str) -> DataFrame:
    """Return each order line with its product cost and product line as of the order date."""
    cleansed = read_cleansed(spark, location)
    return products.sales_at_version(cleansed[SALES], cleansed[PRODUCTS])


def margin_by_line_month(spark: SparkSession, location: str) -> DataFrame:
    """Return gross margin per product line and month, using costs as of the order date."""
    cleansed = read_cleansed(spark, location)
    return products.margin_by_line_month(cleansed[SALES], cleansed[PRODUCTS])
