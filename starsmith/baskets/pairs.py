"""Compute exact co-occurrence counts for product pairs.

A small basket has a bounded number of pairs, which are counted locally within its task. Large
baskets are instead probed only for candidate pairs that could still reach the support threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from starsmith.baskets.contents import Baskets
from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.ordering import add_group_row_number
from starsmith.operators.staging import materialize

PAIR_COLUMNS = ["product_a", "product_b"]


def find_frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Find pairs (``product_a`` < ``product_b``) with ``pair_orders`` >= ``min_orders``."""
    frequent_products = baskets.product_orders.filter(col("orders") >= min_orders)
    frequent_products = LookupTable(frequent_products.select("product"), "product")
    pair_counts = _count_small_basket_pairs(baskets.small, frequent_products)
    if baskets.large_count:
        large_baskets = materialize(frequent_products.join(baskets.large, "left_semi"))
        large_counts = materialize(
            large_baskets.groupBy("product").agg(count("*").alias("large"))
        )
        candidates = materialize(
            _find_candidate_pairs(pair_counts, large_baskets, large_counts, min_orders)
        )
        pair_counts = _add_large_basket_counts(candidates, large_baskets, large_counts)
    return pair_counts.filter(col("pair_orders") >= min_orders)


def with_product_values(
    pairs: DataFrame, product_values: DataFrame, value_col: str
) -> DataFrame:
    """Left join each product's ``value_col`` as ``<value_col>_a`` and ``<value_col>_b``."""
    enriched = pairs
    for side in ("a", "b"):
        values = product_values.select(
            "product", col(value_col).alias(f"{value_col}_{side}")
        )
        enriched = LookupTable(values, {"product": f"product_{side}"}).join(
            enriched, keys_like=pairs
        )
    return enriched


def _count_small_basket_pairs(
    small_baskets: DataFrame, frequent_products: LookupTable
) -> DataFrame:
    def prune_infrequent(df: DataFrame) -> DataFrame:
        # Pruning is only an optimization, so skip it if it would require a shuffle.
        return (
            frequent_products.join(df, "left_semi")
            if frequent_products.is_small
            else df
        )

    first_items = prune_infrequent(
        small_baskets.select("products", posexplode("products").alias("at", "product"))
    )
    second_item = explode(F.slice("products", col("at") + 2, size("products")))
    pairs = prune_infrequent(
        first_items.select(col("product").alias("first"), second_item.alias("product"))
    )
    return (
        pairs.toDF(*PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("pair_orders"))
    )


def _find_candidate_pairs(
    pair_counts: DataFrame,
    large_baskets: DataFrame,
    large_counts: DataFrame,
    min_orders: int,
) -> DataFrame:
    """Return all pairs that could be frequent with large baskets, and their small-basket counts."""
    max_large_orders = least(zeroifnull("large_a"), zeroifnull("large_b"))
    small_candidates = with_product_values(pair_counts, large_counts, "large")
    small_candidates = small_candidates.filter(
        col("pair_orders") + max_large_orders >= min_orders
    )

    # Prefix filtering: a pair that is frequent in large baskets alone must share one outside each
    # product's min_orders - 1 largest, so those can be excluded from the self-join.
    ranked = add_group_row_number(
        large_baskets, ["product"], [desc("lines"), "basket"], "rank"
    )
    prefix_items = materialize(
        ranked.filter(col("rank") >= min_orders).select("basket", "product")
    )
    left, right = (prefix_items.toDF("basket", name) for name in PAIR_COLUMNS)
    large_candidates = LookupTable(right, "basket").multiply(
        left, expr("product_a < product_b")
    )
    return (
        small_candidates.select(*PAIR_COLUMNS, "pair_orders")
        .unionByName(
            large_candidates.select(*PAIR_COLUMNS, lit(0).alias("pair_orders"))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("pair_orders").alias("pair_orders"))
    )


def _add_large_basket_counts(
    candidates: DataFrame, large_baskets: DataFrame, large_counts: DataFrame
) -> DataFrame:
    """Add large-basket counts by probing the rarer product's baskets for the other product."""
    a, b = map(col, PAIR_COLUMNS)
    a_is_rarer = zeroifnull("large_a") <= zeroifnull("large_b")
    probes = with_product_values(candidates, large_counts, "large").select(
        *PAIR_COLUMNS,
        when(a_is_rarer, a).otherwise(b).alias("rarer"),
        when(a_is_rarer, b).otherwise(a).alias("product"),
    )
    basket_items = large_baskets.select("basket", "product")
    candidate_baskets = LookupTable(basket_items, {"product": "rarer"}).multiply(
        materialize(probes)
    )
    matched = lookup(candidate_baskets, basket_items, basket_items.columns, "left_semi")
    return (
        candidates.unionByName(
            matched.select(*PAIR_COLUMNS, lit(1).alias("pair_orders"))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("pair_orders").alias("pair_orders"))
    )
