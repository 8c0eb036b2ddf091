"""Train models on the warehouse or extract directory at ``location``.

Predictive models are trained only on data available at the cutoff. Holdout metrics on later data
are logged and stored as ``models.<name>_quality`` in ``warehouse`` (default: a scratch warehouse).
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.clock import AS_OF
from starsmith.models import categories, demand, repeat_purchase, segments
from starsmith.operators.staging import materialize
from starsmith.plans.dimensions import PRODUCT
from starsmith.plans.layers import read_cleansed, read_star
from starsmith.reports.customers import rfm_measures
from starsmith.schemas import SALES
from starsmith.storage.warehouse import Warehouse

LAST_TRAINING_DAY = date(2025, 11, 30)
LAST_TRAINING_PRODUCT_START = date(2024, 12, 31)

_log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    rfm_df = rfm_measures(read_cleansed(spark, location)[SALES], as_of.date())
    return segments.cluster_customers(
        rfm_df, ["recency_days", "order_count", "revenue"]
    )


def repeat_purchase_model(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    cutoff: date = LAST_TRAINING_DAY,
) -> DataFrame:
    """Return each customer's order probability and outcome for the six months after ``cutoff``."""
    sales = read_cleansed(spark, location)[SALES]
    predictions = repeat_purchase.predict_repeat_purchases(sales, cutoff)
    _report_metrics(
        warehouse, "repeat_purchase", repeat_purchase.evaluate_predictions(predictions)
    )
    return predictions


def demand_forecast(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    cutoff: date = LAST_TRAINING_DAY,
) -> DataFrame:
    """Return forecast and actual units per category for six months after the ``cutoff`` month."""
    forecast = demand.forecast_units(read_star(spark, location), cutoff)
    _report_metrics(warehouse, "demand_forecast", demand.evaluate_forecast(forecast))
    return forecast.drop("last_units")


def product_category_model(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    cutoff: date = LAST_TRAINING_PRODUCT_START,
) -> DataFrame:
    """Predict a category for every current product, training on older categorised products."""
    products = read_star(spark, location).dimension(PRODUCT)
    predictions = materialize(categories.predict_categories(products, cutoff))
    _report_metrics(
        warehouse,
        "product_category",
        categories.evaluate_category_accuracy(predictions),
    )
    return predictions


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the price elasticity of order line quantity for each category."""
    return demand.estimate_price_elasticity(read_star(spark, location))


def _report_metrics(
    warehouse: Warehouse | None, model_name: str, metrics: DataFrame
) -> None:
    warehouse = warehouse or Warehouse.scratch(metrics.sparkSession)
    stored_metrics = warehouse.store("models", f"{model_name}_quality", metrics)
    _log.info(
        "quality of %s on held-out data: %s",
        model_name,
        stored_metrics.first().asDict(),
    )
