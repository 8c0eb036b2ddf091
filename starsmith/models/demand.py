"""Demand forecasting and price elasticity estimation."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    sequence,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from starsmith.functions.amounts import total
from starsmith.functions.dates import month_label, month_number
from starsmith.operators.staging import materialize
from starsmith.plans.dimensions import PRODUCT
from starsmith.plans.star import Star

HORIZON_MONTHS = 6


def forecast_units(
    star: Star, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual units per category for the months after the ``cutoff`` month.

    A category's level is its monthly average over the last year. Seasonality and trend are pooled
    across all categories to reduce noise. ``last_units`` holds the units sold in the cutoff month.
    """
    month_offset = col("ahead")
    units = col("units")
    monthly_units = materialize(_aggregate_monthly_units(star, cutoff))
    history = monthly_units.filter(month_offset <= 0)
    # Safe to collect: one row per calendar month.
    monthly_totals = dict(history.groupBy(month_offset).agg(F.sum(units)).collect())
    lookback_months = min(12, 1 - min(monthly_totals, default=0))
    factors = lit(compute_seasonal_factors(monthly_totals, horizon_months))
    return (
        history.groupBy("category")
        .agg(
            (total(when(month_offset > -12, units)) / lookback_months).alias("level"),
            total(when(month_offset == 0, units)).alias("last_units"),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_months))))
        .join(monthly_units, ["category", "ahead"], "left")
        .select(
            "category",
            month_label(add_months(lit(cutoff), month_offset)).alias("month"),
            (col("level") * factors[month_offset - 1]).alias("forecast_units"),
            zeroifnull(units).alias("actual_units"),
            "last_units",
        )
    )


def compute_seasonal_factors(
    units: Mapping[int, int], horizon_months: int
) -> list[float]:
    """Return each forecast month's units as a multiple of the last year's monthly average.

    ``units`` is keyed by month offset, where 0 is the latest; missing months count as zero sales.
    Seasonality is each month's share of units across all full years, and the trend is a linear fit
    of annual totals. The forecast is flat with under a year of data or no sales in the last year.
    """
    full_years = (1 - min(units, default=0)) // 12
    years = np.reshape(
        [units.get(month, 0) for month in range(1 - 12 * full_years, 1)], (-1, 12)
    )
    if not years[-1:].any():
        return [1.0] * horizon_months
    totals = np.sum(years, axis=1)
    shares = np.sum(years, axis=0) / np.sum(years)
    trend = np.polyfit(range(-len(years), 0), totals, deg=min(1, len(years) - 1))
    return [
        float(
            12
            * shares[month % 12]
            * max(np.polyval(trend, month // 12), 0)
            / totals[-1]
        )
        for month in range(horizon_months)
    ]


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a naive last-month baseline."""
    actual = col("actual_units")
    return forecast.select(
        total(actual).alias("actual_units"),
        total(F.abs(col("forecast_units") - actual)).alias("absolute_error"),
        total(F.abs(col("last_units") - actual)).alias("absolute_error_of_repeating"),
    )


def estimate_price_elasticity(star: Star) -> DataFrame:
    """Estimate the percent change in order line quantity per 1% change in price, by category.

    Uses a log-log regression with product fixed effects, so expensive products aren't compared
    with cheap ones. Each product's centred sums are computed in one pass and then pooled.
    """
    y, x = ln("quantity"), ln("price")
    has_price_variation = F.min("price") != F.max("price")
    return (
        star.lines("product_key", "price", "quantity")
        .filter((col("price") > 0) & (col("quantity") > 0))
        .groupBy("product_key")
        .agg(
            count("*").alias("lines"),
            when(has_price_variation, regr_sxy(y, x)).alias("xy"),
            when(has_price_variation, regr_sxx(y, x)).alias("xx"),
        )
        .join(star.dimension(PRODUCT).select("product_key", "category"), "product_key")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def _aggregate_monthly_units(star: Star, cutoff: date) -> DataFrame:
    """Sum the ``units`` sold by ``category`` and month offset from the cutoff (``ahead``)."""
    units_sold = when(col("quantity") > 0, col("quantity"))
    month_offset = month_number("month") - month_number(lit(cutoff))
    return (
        star.totals("category", "month", units=units_sold)
        .dropna()
        .groupBy(trim("category").alias("category"), month_offset.alias("ahead"))
        .agg(F.sum("units").alias("units"))
    )
