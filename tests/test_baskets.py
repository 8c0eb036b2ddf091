"""Tests that frequent pairs and itemsets match brute-force subset counts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit

from starsmith.baskets.contents import Baskets
from starsmith.baskets.itemsets import find_frequent_itemsets
from starsmith.baskets.pairs import find_frequent_pairs
from starsmith.operators.lookup import LookupTable
from starsmith.session import settings
from tests.support import assert_same_rows, make_df, largest_task_share, rows_of

ORDER_LINE_SCHEMA = "sls_ord_num string, sls_prd_key string"


def make_order_lines():
    rng = random.Random(0)
    lines = [(None, "P0"), ("O1", None), ("O1", " P0 "), ("O1 ", "p0"), ("", "")]
    for order in range(90):
        size = rng.choice([1, 2, 3, 3, 5, 14])
        lines += [(f"O{order}", f"P{int(rng.expovariate(0.2))}") for _ in range(size)]
    wholesale_only = [
        (f"W{order}", f"X{item}") for order in range(4) for item in range(order, 9)
    ]
    return lines + wholesale_only + [("ALL", f"P{item}") for item in range(30)]


def count_frequent_itemsets(size, min_orders):
    baskets = defaultdict(set)
    for order, product in make_order_lines():
        if order is not None and product is not None:
            baskets[order].add(product.strip(" "))
    counts = Counter(
        s for basket in baskets.values() for s in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize("large_order_lines", [0, 4, 1000])
def test_pair_counts_are_exact_for_any_large_basket_threshold(spark, large_order_lines):
    baskets = Baskets.of(
        make_df(spark, ORDER_LINE_SCHEMA, make_order_lines()), large_order_lines
    )
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(2, min_orders=3).items()
    ]
    assert baskets.count == 97
    assert_same_rows(find_frequent_pairs(baskets, min_orders=3), expected)


def test_finds_all_frequent_itemsets_up_to_size_four(spark):
    baskets = Baskets.of(
        make_df(spark, ORDER_LINE_SCHEMA, make_order_lines()), large_order_lines=8
    )
    expected = [
        (list(itemset), count)
        for size in (2, 3, 4)
        for itemset, count in count_frequent_itemsets(size, min_orders=4).items()
    ]
    assert_same_rows(
        find_frequent_itemsets(baskets, min_orders=4, max_size=4), expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    """Every product in the large basket is frequent, so it would yield over a billion pairs."""
    product = concat(lit("P"), col("id") % 50_000)
    large_basket_df = spark.range(50_000).select(lit("VAST"), product)
    single_item_df = spark.range(50_000).select(col("id").cast("string"), product)
    lines_df = (
        make_df(spark, ORDER_LINE_SCHEMA, [("A", "P1"), ("A", "P2")])
        .union(large_basket_df)
        .union(single_item_df)
    )
    assert rows_of(find_frequent_pairs(Baskets.of(lines_df), min_orders=2)) == [
        ("P1", "P2", 2)
    ]


def test_large_basket_pair_generation_avoids_skew(spark, at_either_size, monkeypatch):
    original_multiply = LookupTable.multiply
    task_shares = []

    def spy_multiply(table, *args):
        task_shares.append(
            largest_task_share(pairs_df := original_multiply(table, *args))
        )
        return pairs_df

    monkeypatch.setattr(LookupTable, "multiply", spy_multiply)
    lines = [
        (f"O{order}", f"P{product}") for order in range(6) for product in range(300)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        pairs_df = find_frequent_pairs(
            Baskets.of(make_df(spark, ORDER_LINE_SCHEMA, lines).coalesce(1)),
            min_orders=5,
        )
        assert pairs_df.filter("pair_orders = 6").count() == 300 * 299 // 2
    assert task_shares and max(task_shares) < 0.25
