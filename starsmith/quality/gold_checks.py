"""Data quality checks for the star schema. Each returns its violations; empty means it passed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from starsmith.functions.amounts import holds
from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.staging import materialize
from starsmith.plans.dimensions import CUSTOMER, PRODUCT, Dimension
from starsmith.plans.star import FACT_COLUMNS, Star


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their counts."""
    key_counts = df.groupBy(key).agg(count("*").alias("duplicate_count"))
    return key_counts.filter(col("duplicate_count") > 1)


def find_orphan_facts(star: Star, *extra_columns: str) -> DataFrame:
    """Return fact rows whose product or customer key is null or missing from its dimension."""
    fact = flagged = star.lines(*FACT_COLUMNS, *extra_columns)
    for flag, dimension in (
        ("missing_product", PRODUCT),
        ("missing_customer", CUSTOMER),
    ):
        keys = star.dimension(dimension).select(dimension.key).distinct()
        key = col(dimension.key)
        min_key, max_key, key_count = keys.select(
            F.min(key), F.max(key), count(key)
        ).first()
        if key_count and max_key - min_key + 1 == key_count:
            # For contiguous keys, as a load produces, a range check avoids joining the fact table.
            flagged = flagged.withColumn(flag, ~holds(key.between(min_key, max_key)))
        else:
            key_table = LookupTable(
                materialize(keys.withColumn(flag, lit(False))), dimension.key
            )
            flagged = key_table.join(flagged, keys_like=fact).fillna(True, flag)
    return flagged.filter(col("missing_product") | col("missing_customer"))


def find_duplicate_business_keys(
    dimension: Dimension, dim_df: DataFrame, sales: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return duplicate business keys in ``dim_df`` and count the ``sales`` lines they fan out."""
    normalize_key = partial(dimension.comparable, ignore_case=ignore_case)
    dim_keys = dim_df.select(
        normalize_key(dimension.business_key).alias("business_key")
    ).dropna()
    duplicates = materialize(find_duplicate_keys(dim_keys, "business_key"))
    sales_keys = sales.select(normalize_key(dimension.sales_key).alias("business_key"))
    affected = lookup(
        sales_keys, duplicates.select("business_key"), "business_key", "left_semi"
    )
    return duplicates.join(
        affected.groupBy("business_key").count(), "business_key", "left"
    ).select(
        lit(dimension.name).alias("dimension"),
        col("business_key").cast("string"),
        col("duplicate_count").alias("dimension_rows"),
        zeroifnull("count").alias("sales_lines"),
    )


def find_orders_with_duplicate_products(star: Star) -> DataFrame:
    """Return the fact rows of orders with a duplicate product, detected without customer keys."""
    grain = star.lines("order_number", "product_key").dropna()
    duplicates = grain.groupBy(*grain.columns).count().filter("count > 1")
    return star.fact_of_orders(
        materialize(duplicates.select("order_number").distinct())
    )


def find_grain_violations(fact: DataFrame) -> DataFrame:
    """Return duplicate (order, product) pairs; ``distinct_rows`` is 1 for exact duplicates."""
    grain = ["order_number", "product_key"]
    duplicates = materialize(
        fact.select(*grain).dropna().groupBy(*grain).count().filter("count > 1")
    )
    return (
        lookup(fact, duplicates, grain, "left_semi", frequency="count")
        .groupBy(*FACT_COLUMNS)
        .count()
        .groupBy(*grain)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(col("sales_amount") * col("count")).alias("revenue"),
        )
    )


def find_amount_violations(fact: DataFrame) -> DataFrame:
    """Return fact rows whose amount differs from quantity times price, even after repair."""
    return fact.filter(
        col("sales_amount") != col("quantity").cast("bigint") * col("price")
    )
