"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from starsmith.operators.staging import materialize
from starsmith.session import run_in_parallel


def cluster_customers(
    customers: DataFrame,
    feature_columns: Sequence[str],
    num_clusters: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Add a zero-based ``cluster`` using k-means on standardised logs of ``feature_columns``.

    The log transform keeps a few very large accounts from forming their own clusters. K-means can
    converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    customers = materialize(customers)
    log_features = [log1p(greatest(name, lit(0))) for name in feature_columns]
    stats = customers.select(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    z_scores = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not z_scores:
        return customers.withColumn("cluster", lit(0))
    features_df = customers.withColumn("features", array_to_vector(array(*z_scores)))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
        )
        return kmeans.fit(features_df)

    models = run_in_parallel(
        customers.sparkSession, (partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
