"""Market basket queries over the warehouse or extract directory at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from starsmith.baskets import affinity
from starsmith.baskets.contents import Baskets
from starsmith.plans.layers import read_cleansed
from starsmith.schemas import SALES


def basket_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return affinity.compute_pair_lift(Baskets.of(read_cleansed(spark, location)[SALES]))


def product_basket_rank(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return affinity.compute_product_pagerank(
        Baskets.of(read_cleansed(spark, location)[SALES])
    )


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return affinity.find_product_bundles(
        Baskets.of(read_cleansed(spark, location)[SALES])
    )
