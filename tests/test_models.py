"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsmith.models import demand, queries, repeat_purchase
from starsmith.plans.layers import read_cleansed
from starsmith.plans.star import DerivedStar
from starsmith.schemas import SALES
from tests.support import assert_same_rows, rows_of, fetch_sql_rows

TRAINING_CUTOFF = queries.LAST_TRAINING_DAY


def read_quality_metrics(warehouse, model):
    return warehouse.table("models", f"{model}_quality").read().first()


def get_purchases_by_customer(data_dir, comparison):
    sql = f"""
        SELECT sls_cust_id, list(DISTINCT trim(sls_prd_key, ' '))
        FROM silver_sales
        WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL
              AND sls_order_dt {comparison} DATE '{TRAINING_CUTOFF}'
        GROUP BY ALL
    """
    return {
        customer: set(products) for customer, products in fetch_sql_rows(data_dir, sql)
    }


def validate_and_collect_recommendations(result_df, purchases):
    """Validate the ranked recommendations and return the set of products for each customer."""
    all_products = set().union(*purchases.values())
    recommendations = defaultdict(list)
    for customer, *entry in rows_of(result_df):
        recommendations[customer].append(entry)
    assert set(recommendations) <= set(purchases)
    for customer, purchased in purchases.items():
        entries, expected_count = recommendations[customer], min(
            10, len(all_products - purchased)
        )
        assert [rank for rank, _, _ in entries] == list(range(1, expected_count + 1))
        assert (
            len({product for _, product, _ in entries} & (all_products - purchased))
            == expected_count
        )
        assert all(first[2] >= second[2] for first, second in pairwise(entries))
    return {
        customer: {entry[1] for entry in entries}
        for customer, entries in recommendations.items()
    }


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_dir
):
    result_df = queries.customer_clusters(spark, medium_dir)
    rfm_sql = "SELECT customer_id, recency_days, order_count, revenue FROM rfm_scores"
    assert_same_rows(result_df.drop("cluster"), fetch_sql_rows(medium_dir, rfm_sql))

    data = np.array(rows_of(result_df))
    features, labels = np.log1p(data[:, 1:4].clip(0)), data[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.32 * (features**2).sum()


def test_repeat_purchase_model_beats_baseline_without_data_leakage(
    spark, medium_dir, warehouse
):
    rows = rows_of(queries.repeat_purchase_model(spark, medium_dir, warehouse))
    labels_sql = """
        SELECT sls_cust_id, bool_or(sls_order_dt BETWEEN '2025-12-01' AND '2026-05-31')
        FROM silver_sales
        WHERE sls_cust_id IS NOT NULL
        GROUP BY ALL
        HAVING min(sls_order_dt) <= '2025-11-30'
    """
    assert_same_rows([row[::2] for row in rows], fetch_sql_rows(medium_dir, labels_sql))

    _, probabilities, labels = map(np.array, zip(*rows))
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert auc >= 0.8 and ((probabilities - labels) ** 2).mean() < labels.var()
    metrics = read_quality_metrics(warehouse, "repeat_purchase")
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    train_df = read_cleansed(spark, medium_dir)[SALES].filter(
        col("sls_order_dt") <= TRAINING_CUTOFF
    )
    train_only_predictions = rows_of(
        repeat_purchase.predict_repeat_purchases(train_df, TRAINING_CUTOFF)
    )
    assert [row[1] for row in train_only_predictions] == pytest.approx(
        probabilities, abs=1e-6
    )


def test_forecast_beats_naive_last_month_baseline(spark, medium_dir, warehouse):
    forecast = rows_of(queries.demand_forecast(spark, medium_dir, warehouse))
    sql = """
        SELECT trim(category, ' '), order_month, sum(quantity) FROM sales_wide
        WHERE quantity > 0 GROUP BY ALL
    """
    units = Counter({row[:2]: row[2] for row in fetch_sql_rows(medium_dir, sql)})
    assert {row[1] for row in forecast} == {
        "2025-12",
        *(f"2026-0{n}" for n in range(1, 6)),
    }
    assert all(
        actual == units[category, month] for category, month, _, actual in forecast
    )
    absolute_error = sum(
        abs(predicted - actual) for _, _, predicted, actual in forecast
    )
    assert absolute_error < sum(
        abs(units[row[0], "2025-11"] - row[3]) for row in forecast
    )
    assert read_quality_metrics(
        warehouse, "demand_forecast"
    ).absolute_error == pytest.approx(absolute_error)

    cleansed = read_cleansed(spark, medium_dir)
    train_tables = cleansed | {
        SALES: cleansed[SALES].filter(col("sls_order_dt") <= TRAINING_CUTOFF)
    }
    train_only_forecast = rows_of(
        demand.forecast_units(DerivedStar(train_tables), TRAINING_CUTOFF)
    )
    assert_same_rows(
        [row[:3] for row in train_only_forecast], [row[:3] for row in forecast]
    )


def test_seasonal_factors_extrapolate_seasonality_and_trend():
    seasonality = [1, 1, 2, 2, 3, 6, 3, 2, 1, 1, 1, 1]
    units = {
        month - 23: seasonality[month % 12] * (10 + 5 * (month // 12))
        for month in range(24)
    }
    last_year_mean = sum(seasonality) * 15 / 12
    expected = [weight * 20 / last_year_mean for weight in seasonality[:6]]
    assert demand.compute_seasonal_factors(units, 6) == pytest.approx(expected)
    assert demand.compute_seasonal_factors({0: 5, -1: 7}, 2) == [1, 1]


def test_seasonal_factors_treat_missing_months_as_zero_sales():
    seasonality = [0, 1, 2, 2, 3, 6, 3, 2, 1, 1, 1, 2]
    units = {
        month - 24: seasonality[month % 12 - 1]
        for month in range(25)
        if seasonality[month % 12 - 1]
    }
    assert demand.compute_seasonal_factors(units, 6) == pytest.approx(
        [0, 0.5, 1, 1, 1.5, 3]
    )


def test_category_model_generalizes_to_unseen_products(spark, medium_dir, warehouse):
    rows = rows_of(queries.product_category_model(spark, medium_dir, warehouse))
    sql = """
        SELECT product_key, trim(category, ' '),
               coalesce(category IS NOT NULL AND start_date < '2025-01-01', false)
        FROM dim_products
    """
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(medium_dir, sql))
    assert {row[3] for row in rows} <= {
        label for _, label, in_training, _ in rows if in_training
    }
    accuracy = np.mean([row[1] == row[3] for row in rows if row[1] and not row[2]])
    assert accuracy >= 0.6
    assert read_quality_metrics(
        warehouse, "product_category"
    ).accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (queries.customer_clusters, "cluster BETWEEN 0 AND 4"),
        (queries.repeat_purchase_model, "probability BETWEEN 0 AND 1"),
        (queries.demand_forecast, "forecast_units BETWEEN 0 AND 1e15"),
        (queries.product_category_model, "predicted_category IN ('Bikes', 'Camping')"),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, model, prediction):
    assert set(rows_of(model(spark, awkward_dir).selectExpr(prediction))) == {(True,)}
