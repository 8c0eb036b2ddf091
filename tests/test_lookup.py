"""Tests that lookups match a nested loop join and handle key skew in shuffle joins."""

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from starsmith.operators.lookup import (
    LookupTable,
    get_broadcast_threshold,
    find_hot_keys,
    lookup,
)
from starsmith.operators.staging import materialize, repeat_rows
from starsmith.session import settings
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    get_physical_plan,
    rows_of,
)

# Key 1 is hot on the left, 2 in the lookup table and 3 in both. Key types differ (int vs. bigint).
LEFT_ROWS = list(zip([1, 3, None] * 30 + [2, 2, *range(4, 14)], range(200)))
LOOKUP_ROWS = list(zip([2, 3] * 20 + [1, 1, None, *range(9, 19)], range(0, 400, 3)))


def nested_loop_join(how, predicate):
    for key, amount in LEFT_ROWS:
        matches = [
            limit
            for lookup_key, limit in LOOKUP_ROWS
            if predicate(key, lookup_key, amount, limit)
        ]
        if how in ("inner", "left"):
            yield from (
                (key, amount, limit) for limit in matches or [None] * (how == "left")
            )
        elif bool(matches) == (how == "left_semi"):
            yield key, amount


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("variant", ["plain", "nulls_match", "with_condition"])
def test_lookup_matches_nested_loop_join(spark, at_either_size, how, variant):
    def is_match(key, lookup_key, amount, limit):
        keys_match = key == lookup_key and (key is not None or variant == "nulls_match")
        return keys_match and (amount > limit or variant != "with_condition")

    left_df = make_df(spark, "key int, amount int", LEFT_ROWS)
    lookup_df = make_df(spark, "key bigint, limit int", LOOKUP_ROWS)
    condition = col("amount") > col("limit") if variant == "with_condition" else None
    joined_df = lookup(
        left_df, lookup_df, "key", how, condition, nulls_match=variant == "nulls_match"
    )
    assert_same_rows(joined_df, nested_loop_join(how, is_match))


@pytest.mark.parametrize("hot_side", ["rows", "table"])
def test_hot_key_is_distributed_across_tasks(spark, as_if_large, hot_side):
    ids_df = spark.range(0, 6000, 1, 4)
    skewed_df = ids_df.select(
        when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    )
    uniform_df = ids_df.toDF("key")
    left_df, lookup_df = (
        (skewed_df, uniform_df) if hot_side == "rows" else (uniform_df, skewed_df)
    )
    lookup_df = lookup_df.withColumn("found", lit(True))
    assert largest_task_share(left_df.join(lookup_df, "key")) > 0.6
    assert largest_task_share(lookup(left_df, lookup_df, "key", "inner")) < 0.6


def test_conditional_left_join_distributes_lookup_side_hot_key(spark, as_if_large):
    lookup_df = spark.range(6000).select(lit(0).alias("key"), col("id").alias("limit"))
    joined_df = lookup(
        spark.range(10).toDF("key"), lookup_df, "key", where=col("limit") > 5
    )
    assert largest_task_share(joined_df) < 0.5


def test_detects_thousands_of_hot_keys_and_scales_salt_buckets_by_row_count(spark):
    key_counts_df = spark.range(11_000).select(
        "id", when(col("id") < 3000, 4000).otherwise(1)
    )
    salt_buckets = find_hot_keys(
        key_counts_df.union(make_df(spark, "id bigint, rows int", [(-1, 8_000_000)])),
        20_000,
    )
    assert set(salt_buckets) == set(range(-1, 3000))
    assert 4 <= salt_buckets[0] < 100 < 8000 <= salt_buckets[-1]


def test_fan_out_join_on_small_input_is_distributed_across_tasks(spark, at_either_size):
    members_df = materialize(
        spark.range(0, 1500, 1, 1).withColumn("group", col("id") % 2)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        lookup_table = LookupTable(members_df.withColumnRenamed("id", "other"), "group")
        pairs_df = lookup_table.multiply(members_df, col("id") < col("other"))
        assert pairs_df.count() == 750 * 749
        assert largest_task_share(pairs_df) < 0.25


def test_broadcast_decision_uses_in_memory_size_not_file_size(spark):
    wide_df = materialize(spark.range(2000).withColumn("text", repeat(lit("x"), 1000)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert get_broadcast_threshold(spark) == 1 << 20
        assert "Broadcast" not in get_physical_plan(
            LookupTable(wide_df, "id").join(spark.range(10))
        )
        assert "Broadcast" in get_physical_plan(
            LookupTable(wide_df.limit(900), "id").join(spark.range(10))
        )


def test_repeat_rows_supports_counts_above_block_size(spark):
    counts = [("a", 1), ("b", 100_000), ("c", 200_001)]
    repeated_df = repeat_rows(
        make_df(spark, "name string, times bigint", counts), "times"
    )
    assert rows_of(repeated_df.groupBy("name").count()) == counts
