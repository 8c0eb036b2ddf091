"""Build each order's basket of distinct products, handling skew from very large orders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array, trim

from starsmith.operators.lookup import LookupTable
from starsmith.operators.staging import materialize

# Orders with more lines than this are never collected into a single row.
LARGE_ORDER_LINES = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets for all orders, split by size.

    ``small`` has a sorted array of ``products`` per ``basket``. ``large`` has one row per
    ``basket`` and ``product``, with the basket's line count in ``lines``. ``product_orders`` has
    the number of ``orders`` per ``product``.
    """

    small: DataFrame
    large: DataFrame
    product_orders: DataFrame
    count: int
    large_count: int

    @classmethod
    def of(
        cls, sales: DataFrame, large_order_lines: int = LARGE_ORDER_LINES
    ) -> "Baskets":
        """Build and materialize baskets from raw or cleansed order lines."""
        lines = sales.select("sls_ord_num", trim("sls_prd_key")).toDF(
            "basket", "product"
        )
        lines = lines.dropna()
        line_counts = lines.groupBy("basket").agg(F.count("*").alias("lines"))
        large_orders = materialize(line_counts.filter(col("lines") > large_order_lines))
        large_orders = LookupTable(large_orders, "basket")

        small = materialize(
            large_orders.join(lines, "left_anti")
            .groupBy("basket")
            .agg(sort_array(collect_set("product")).alias("products"))
        )
        large = large_orders.join(lines, "inner").distinct()
        large_count = large_orders.row_count
        large = materialize(large) if large_count else large.filter(lit(False))
        order_counts = (
            _union_basket_items(small, large)
            .groupBy("product")
            .agg(F.count("*").alias("orders"))
        )
        return cls(
            small,
            large,
            materialize(order_counts),
            small.count() + large_count,
            large_count,
        )

    def entries(self) -> DataFrame:
        """Return one row per ``basket`` and ``product``."""
        return _union_basket_items(self.small, self.large)


def _union_basket_items(small: DataFrame, large: DataFrame) -> DataFrame:
    exploded = small.select("basket", explode("products").alias("product"))
    return exploded.unionByName(large.select("basket", "product"))
