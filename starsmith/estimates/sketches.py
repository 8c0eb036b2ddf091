"""Single-pass approximate aggregations that shuffle only bounded-size sketches."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    when,
    xxhash64,
)

from starsmith.functions import codes
from starsmith.functions.dates import month_label, month_start
from starsmith.operators.staging import union_all
from starsmith.plans.star import Star
from starsmith.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS

PERCENTILES = (25, 50, 75, 90, 99)

# A distinct-count sketch of 2**14 entries has a standard error of 0.8%.
_SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def buyer_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month, each at most about 8 kB."""
    return (
        star.lines("category", "month", "customer_id")
        .dropna()
        .groupBy("category", "month")
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"))
        .select("category", month_label("month").alias("order_month"), "buyers")
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a category and month cube. A null dimension marks a total."""
    buyer_count = hll_sketch_estimate(hll_union_agg("buyers"))
    return sketches.cube("category", "order_month").agg(
        buyer_count.alias("approx_customers")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of order revenue per month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return (
        orders.dropna(subset=["order_date", "revenue"])
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            count("*").alias("order_count"),
            percentile_approx("revenue", probabilities, _RANK_ACCURACY).alias("values"),
        )
        .select("*", explode(by_percentile).alias("percentile", "order_value"))
        .select(
            month_label("month").alias("month"),
            "percentile",
            "order_count",
            "order_value",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find values in at least ``min_fraction`` of the rows, excluding any below half of that.

    A frequent-items sketch's error is inversely proportional to the number of items it tracks.
    Tracking 50 / ``min_fraction`` items keeps the error well within the margin on either side of
    a threshold set midway between the two bounds.
    """
    k = int(2 / min_fraction)
    max_tracked = int(50 / min_fraction)
    summary = df.select(
        (count("*") * min_fraction * 0.75).alias("cut"),
        *(
            expr(f"approx_top_k(`{name}`, {k}, {max_tracked})").alias(name)
            for name in columns
        ),
    )
    return (
        summary.unpivot("cut", list(columns), "column_name", "commonest")
        .select(
            "cut", "column_name", inline("commonest").alias("raw_value", "approx_rows")
        )
        .filter(isnotnull("raw_value") & (col("approx_rows") >= col("cut")))
        .drop("cut")
    )


def customer_number_overlap(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct and shared customer number counts for each pair of customer extracts."""
    key_exprs = {
        CUSTOMERS: col("cst_key"),
        DEMOGRAPHICS: codes.demographic_customer_number("cid"),
        LOCATIONS: codes.location_customer_number("cid"),
    }
    keys = union_all(
        raw[table]
        .select(lit(table).alias("table"), trim(key_expr).alias("key"))
        .dropna()
        for table, key_expr in key_exprs.items()
    )

    def build_sketch(table: str) -> Column:
        # Theta sketches ignore empty strings, so hash the keys first.
        key_hash = when(col("table") == table, xxhash64("key"))
        return theta_sketch_agg(key_hash, _SKETCH_BITS).alias(table)

    def estimate_overlap(a: str, b: str) -> Column:
        keys_a = theta_sketch_estimate(a)
        keys_b = theta_sketch_estimate(b)
        shared_keys = theta_sketch_estimate(theta_intersection(a, b))
        return struct(
            lit(a).alias("table_a"),
            lit(b).alias("table_b"),
            keys_a.alias("keys_a"),
            keys_b.alias("keys_b"),
            least(shared_keys, keys_a, keys_b).alias("shared_keys"),
        )

    overlaps = array(
        *(estimate_overlap(a, b) for a, b in combinations(sorted(key_exprs), 2))
    )
    return keys.select(*map(build_sketch, key_exprs)).select(inline(overlaps))
