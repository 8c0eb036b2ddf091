"""Predict repeat purchase probability to identify customers at risk of churn."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from starsmith.functions.amounts import total
from starsmith.operators.staging import materialize

HORIZON_MONTHS = 6

_RECENT_DAYS = (90, 180, 365)


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Predict each customer's ``probability`` of ordering within the horizon, as of ``cutoff``.

    The model is trained on snapshots taken one and two horizons before the cutoff and their
    outcomes, so no later orders leak in. ``bought`` is the actual outcome, for evaluation only.
    """
    snapshots = materialize(_build_feature_snapshots(sales, cutoff, horizon_months))
    snapshots = snapshots.withColumn("features", array_to_vector("features"))
    train_df = snapshots.filter("horizons_back > 0").withColumn(
        "label", col("bought").cast("double")
    )
    test_df = snapshots.filter("horizons_back = 0")

    num_examples, num_positives = train_df.select(
        count("*"), count_if("bought")
    ).first()
    if 0 < num_positives < num_examples:
        # Logistic regression; with so few features, the GLM solver converges in a few iterations.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-3, predictionCol="probability"
        )
        scored_df = regression.fit(train_df).transform(test_df)
    else:
        # The training set is empty or has a single class: fall back to a Laplace-smoothed rate.
        scored_df = test_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored_df.select("customer_id", "probability", "bought")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, and the mean squared error of the model and the best constant baseline."""
    labelled_df = predictions.withColumn("label", col("bought").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return labelled_df.select(
        count("*").alias("customers"),
        when(var_pop("label") > 0, auc).alias("area_under_roc"),
        avg((col("probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("squared_error_of_constant"),
    )


def _build_feature_snapshots(
    sales: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build customer features and labels at the cutoff and at one and two horizons before it."""
    order_date = col("sls_order_dt")
    snapshot_date = col("boundary")
    lag = col("horizons_back")
    holdout_start = date_add(lit(cutoff), 1)
    horizon_end = add_months(holdout_start, (1 - lag) * horizon_months)
    age_days = when(order_date < snapshot_date, datediff(snapshot_date, order_date))
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = count(age_days)
    raw_features = [
        recency,
        tenure,
        frequency,
        recency * frequency / tenure,
        greatest(total(when(order_date < snapshot_date, col("spend"))), lit(0)),
        *(count_if(age_days <= days) for days in _RECENT_DAYS),
    ]
    return (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy(col("sls_cust_id").alias("customer_id"), order_date)
        .agg(F.sum("sls_sales").alias("spend"))
        .withColumn("horizons_back", explode(lit([0, 1, 2])))
        .withColumn("boundary", add_months(holdout_start, -lag * horizon_months))
        .groupBy("customer_id", lag)
        .agg(
            frequency.alias("visits"),
            array(*map(log1p, raw_features), recency / tenure, recency / 365).alias(
                "features"
            ),
            bool_or((order_date >= snapshot_date) & (order_date < horizon_end)).alias(
                "bought"
            ),
        )
        .filter("visits > 0")
    )
