"""Product affinity metrics: pair lift, PageRank and frequent bundles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, try_divide

from starsmith.baskets.contents import Baskets
from starsmith.baskets.itemsets import find_frequent_itemsets
from starsmith.baskets.pairs import find_frequent_pairs, with_product_values
from starsmith.operators.graph import page_rank
from starsmith.operators.staging import materialize

MIN_ORDERS = 5


def compute_pair_lift(baskets: Baskets, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return frequent pairs with their ``lift``, the ratio of observed to expected orders."""
    pairs = materialize(find_frequent_pairs(baskets, min_orders))
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return with_product_values(pairs, baskets.product_orders, "orders").withColumn(
        "lift", col("pair_orders").cast("double") * baskets.count / lift_denominator
    )


def compute_product_pagerank(
    baskets: Baskets,
    min_orders: int = MIN_ORDERS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute product PageRank on the frequent-pair graph, weighted by co-occurrence count."""
    edges = find_frequent_pairs(baskets, min_orders).toDF("a", "b", "weight")
    return page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "product_number"
    )


def find_product_bundles(
    baskets: Baskets, inverse_min_support: int = 2000, max_size: int = 4
) -> DataFrame:
    """Find itemsets with support >= 1 / ``inverse_min_support`` and count >= ``MIN_ORDERS``."""
    min_orders = max(
        MIN_ORDERS, (baskets.count + inverse_min_support - 1) // inverse_min_support
    )
    return find_frequent_itemsets(baskets, min_orders, max_size).select(
        *(
            get("products", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        "order_count",
        try_divide("order_count", lit(baskets.count)).alias("support"),
    )
