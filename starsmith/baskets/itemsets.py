"""Level-wise (Apriori-style) frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    get,
    size,
    sort_array,
    when,
)

from starsmith.baskets.contents import Baskets
from starsmith.baskets.pairs import (
    PAIR_COLUMNS,
    find_frequent_pairs,
    with_product_values,
)
from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize, union_all


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` ``products`` with ``order_count`` >= ``min_orders``.

    Itemsets grow one product at a time, with candidates built from frequent subsets. A basket's
    subsets are never enumerated; a semi join checks whether it contains a candidate's next
    product. Items are ordered by ascending frequency, which limits the possible extensions.
    """
    pairs = materialize(
        _pairs_to_itemsets(
            materialize(find_frequent_pairs(baskets, min_orders)), baskets
        )
    )
    paired_products = pairs.select(explode("products").alias("product")).distinct()
    basket_items = materialize(
        lookup(baskets.entries(), paired_products, "product", "left_semi")
    )
    singletons = basket_items.select("basket", array("product").alias("products"))

    levels = [pairs]
    occurrences = _extend(singletons, pairs, basket_items)
    for _ in range(2, max_size):
        candidates = materialize(_generate_candidates(levels[-1], pairs))
        if candidates.isEmpty():
            break
        occurrences = materialize(_extend(occurrences, candidates, basket_items))
        itemset_counts = occurrences.groupBy("products").agg(
            count("*").alias("order_count")
        )
        levels.append(
            materialize(itemset_counts.filter(col("order_count") >= min_orders))
        )
    return union_all(levels).withColumn("products", sort_array("products"))


def _pairs_to_itemsets(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    a_is_rarer = col("orders_a") <= col("orders_b")
    products = when(a_is_rarer, array(*PAIR_COLUMNS)).otherwise(
        array(*reversed(PAIR_COLUMNS))
    )
    return with_product_values(pairs, baskets.product_orders, "orders").select(
        products.alias("products"), col("pair_orders").alias("order_count")
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets whose k-item prefix, k-item suffix and endpoint pair are frequent."""
    suffix = F.slice("products", 2, size("products"))
    joined = lookup(
        itemsets.select("products"),
        _split_prefix_and_last(itemsets),
        {"stem": suffix},
        "inner",
    )
    endpoints = array(get("products", 0), "product")
    candidates = lookup(
        joined, pairs.select("products"), {"products": endpoints}, "left_semi"
    )
    return candidates.select(array_append("products", col("product")).alias("products"))


def _extend(
    occurrences: DataFrame, candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets containing each candidate, given the baskets containing its prefix."""
    extensions = lookup(
        occurrences, _split_prefix_and_last(candidates), {"stem": "products"}, "inner"
    )
    matched = extensions.join(basket_items, ["basket", "product"], "left_semi")
    return matched.select(
        "basket", array_append("products", col("product")).alias("products")
    )


def _split_prefix_and_last(itemsets: DataFrame) -> DataFrame:
    prefix = F.slice("products", 1, size("products") - 1)
    return itemsets.select(
        prefix.alias("stem"), element_at("products", -1).alias("product")
    )
