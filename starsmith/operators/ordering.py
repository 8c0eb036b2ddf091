"""Row numbers, running totals and percentiles that never sort a whole group in one task.

A window function sends each group to a single task, and an unpartitioned window does so with the
entire dataset. These operators use range partitioning instead. Each range is processed
independently, and only a small summary per range is exchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize

# Maps each output column name to an aggregate function and its input expression.
_Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]

_ROWS_BEFORE = (Window.unboundedPreceding, -1)
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless ``bigint`` row number column. Tied rows get consecutive numbers.

    The sorted rows are materialized, so the numbers are stable across all uses of the result.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    range_sizes = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = ", ".join(map(str, accumulate(range_sizes, initial=start)))
    return sorted_df.select(
        expr(f"array({offsets})[_range] + _position").alias(name), *df.columns
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    ``sums`` and ``maxima`` map output column names to the expressions to aggregate. For a group's
    first row, sums are 0 and maxima are null. Null keys form their own group.
    """
    maxima = maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    # Wrap the group keys in a struct to make the join null-safe.
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    sorted_df = sorted_df.withColumn("_group", struct(lit(0), *group_by))

    range_window = Window.partitionBy(*group_by, "_range").orderBy("_position")
    preceding = range_window.rowsBetween(*_ROWS_BEFORE)
    local_aggs = {
        name: agg_fn(value).over(preceding)
        for name, (agg_fn, value) in measures.items()
    }
    return (
        sorted_df.withColumns(local_aggs)
        .join(
            broadcast(_compute_range_offsets(sorted_df, measures)),
            ["_range", "_group"],
            "left",
        )
        .select(
            *df.columns,
            *(
                (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
                for name in sums
            ),
            *(greatest(name, f"_carried_{name}").alias(name) for name in maxima),
        )
    )


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a ``bigint`` row number that starts from 1 in each group."""
    indexed_df = with_preceding_aggregates(df, group_by, order_by, sums={name: lit(1)})
    return indexed_df.withColumn(name, col(name) + 1)


def compute_value_positions(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return each distinct value's positions within its sorted group, for exact percentiles.

    A value occupies positions ``first_position`` to ``last_position`` out of ``group_rows``.
    """
    counts_df = materialize(df.groupBy(*group_by, column).count())
    group_sizes_df = counts_df.groupBy(*group_by).agg(
        F.sum("count").alias("group_rows")
    )
    joined_df = lookup(counts_df, group_sizes_df, group_by, nulls_match=True)
    return with_preceding_aggregates(
        joined_df, group_by, [column], sums={"below": "count"}
    ).select(
        *group_by,
        column,
        (col("below") + 1).alias("first_position"),
        (col("below") + col("count")).alias("last_position"),
        "group_rows",
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize ``df``, adding each row's ``_range`` and its ``_position`` within it."""
    # Breaking ties by source partition lets a large run of equal rows span several ranges.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return materialize(
        sorted_df.select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias("_position"),
        )
    )


def _compute_range_offsets(sorted_df: DataFrame, measures: _Measures) -> DataFrame:
    """For each group and range, aggregate the measures over the group's preceding ranges.

    A group can span several ranges only if it holds the first row of one. So only one group key
    per range is broadcast, and the result has at most two rows per range.
    """
    boundary_groups_df = sorted_df.filter(col("_position") == 0).select("_group")
    range_aggs_df = (
        sorted_df.join(broadcast(boundary_groups_df), "_group", "left_semi")
        .groupBy("_group", "_range")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
    )
    preceding = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*_ROWS_BEFORE)
    )
    offsets = (
        agg_fn(name).over(preceding).alias(f"_carried_{name}")
        for name, (agg_fn, _) in measures.items()
    )
    return range_aggs_df.select("_group", "_range", *offsets)
