"""Tests comparing range-partitioned numbering and versioning with window functions and loops."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_sub, desc, lead, zeroifnull

from starsmith.operators.ordering import (
    add_row_number,
    add_group_row_number,
    compute_value_positions,
    with_preceding_aggregates,
)
from starsmith.operators.versions import derive_end_dates, get_latest_per_key
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    nulls_first,
    get_physical_plan,
)


def generate_skewed_rows(num_rows=600):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, None, "a", "b", "z"]
    return [
        (rng.choice(groups), rng.choice([None, *range(-5, 20)]), index)
        for index in range(num_rows)
    ]


@pytest.fixture
def rows(spark):
    return make_df(spark, "name string, value int, at int", generate_skewed_rows())


def test_row_numbers_are_ordered_and_consecutive_with_ties(rows, at_either_size):
    expected = sorted((row[:2] for row in generate_skewed_rows()), key=nulls_first)
    numbered_df = add_row_number(
        rows.drop("at"), ["name", "value"], "number", start=2**40
    )
    assert_same_rows(
        numbered_df, [(2**40 + index, *row) for index, row in enumerate(expected)]
    )


def test_add_row_number_handles_empty_input(rows):
    numbered_df = add_row_number(rows.limit(0), ["name"], "number")
    assert numbered_df.dtypes[0] == ("number", "bigint") and numbered_df.isEmpty()


@pytest.mark.parametrize("group_by", [["name"], []])
def test_running_aggregates_match_window_functions(rows, at_either_size, group_by):
    window = Window.partitionBy(*group_by).orderBy(desc("at"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*", zeroifnull(F.sum("value").over(window)), F.max("value").over(window)
    )
    result_df = with_preceding_aggregates(
        rows, group_by, [desc("at")], {"sum": "value"}, {"max": "value"}
    )
    assert_same_rows(result_df, expected_df)


def test_single_group_of_duplicates_is_distributed_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 8000, 1, 8).select((col("id") < 0).alias("name"))
    numbered_df = add_group_row_number(duplicates_df, ["name"], ["name"], "number")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert largest_task_share(numbered_df.filter("number > 0")) < 1
    assert numbered_df.select(count_distinct("number"), F.max("number")).first() == (
        8000,
        8000,
    )


def test_value_positions_match_sort_order_within_group(rows, as_if_large):
    expected = []
    for name, group_rows in groupby(
        sorted(generate_skewed_rows(), key=nulls_first), lambda row: row[0]
    ):
        values = [row[1] for row in group_rows]
        for value in set(values):
            first_index = values.index(value)
            expected.append(
                (
                    name,
                    value,
                    first_index + 1,
                    first_index + values.count(value),
                    len(values),
                )
            )
    assert_same_rows(compute_value_positions(rows, ["name"], "value"), expected)


def test_latest_per_key_returns_full_row_and_breaks_ties_on_remaining_columns(rows):
    expected = {row[0]: row for row in sorted(generate_skewed_rows(), key=nulls_first)}
    assert_same_rows(get_latest_per_key(rows, ["name"], ["value"]), expected.values())


def test_end_dates_match_lead_window_with_ties_and_duplicates(spark, at_either_size):
    version_rows = [
        (
            name,
            None if days is None else date(2024, 2, 20) + timedelta(days),
            index % 7 or None,
        )
        for name, days, index in generate_skewed_rows()
    ]
    versions_df = make_df(spark, "name string, start date, id int", version_rows)
    next_start = lead("start").over(Window.partitionBy("name").orderBy("start", "id"))
    result_df = derive_end_dates(versions_df, "name", "start", ["id"], "end")
    assert_same_rows(result_df, versions_df.select("*", date_sub(next_start, 1)))
