"""Predict a category for products whose category code is missing from the ERP."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    trim,
)

from starsmith.functions.amounts import holds

_NUM_FEATURES = 1 << 14
_WORD_PATTERN = r"([\p{L}\p{N}]+)"


def predict_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for every product dimension row from its name, product line and cost.

    The model is trained only on categorised products with a start date on or before ``cutoff``.
    Newer products are held out to measure accuracy.
    """
    in_training = holds(isnotnull("category") & (col("start_date") <= lit(cutoff)))
    features_df = products.select(
        "product_key",
        trim("category").alias("known_category"),
        in_training.alias("in_training"),
        _feature_tokens().alias("terms"),
    )
    output_columns = ["product_key", "known_category", "in_training"]
    train_df = features_df.filter("in_training")
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        constant_prediction = lit(next(iter(indexer.labels), None)).cast("string")
        return features_df.select(
            *output_columns, constant_prediction.alias("predicted_category")
        )

    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.001, standardization=False, maxIter=20),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    return model.transform(features_df).select(*output_columns, "predicted_category")


def evaluate_category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the categorised products held out from training."""
    is_correct = holds(col("predicted_category") == col("known_category"))
    return predictions.filter(isnotnull("known_category") & ~col("in_training")).select(
        count("*").alias("products"), avg(is_correct.cast("int")).alias("accuracy")
    )


def _feature_tokens() -> Column:
    """Build tokens from the words in the name, the product line and a log2 cost bucket."""
    words = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(_WORD_PATTERN)
    )
    cost_bucket = floor(log2("product_cost")).cast("string")
    tags = array(
        concat(lit("line:"), "product_line"), concat(lit("cost:"), cost_bucket)
    )
    return concat(words, array_compact(tags))
