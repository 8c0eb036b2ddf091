"""Helpers to materialize intermediate results and to union, repeat and count rows."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    when,
)

from starsmith.storage.files import PARQUET_OPTIONS
from starsmith.storage.scratch import ScratchFolder, scratch_scope

_REPEAT_BLOCK_SIZE = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint directory and read it back.

    The result survives executor loss and truncates the lineage. Storing it as Parquet also enables
    column pruning in downstream reads.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete any intermediate data it staged."""
    path = ScratchFolder(spark, "stage") / "rows"
    with scratch_scope():
        df = job()
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive, and drop that column.

    Rows are exploded in blocks so that large counts don't exceed the array size limit.
    """
    blocks = sequence(col(count_col), lit(1), lit(-_REPEAT_BLOCK_SIZE))
    indices = sequence(lit(1), least(count_col, lit(_REPEAT_BLOCK_SIZE)))
    result_df = df.withColumn(count_col, explode(blocks)).withColumn(
        count_col, explode(indices)
    )
    return result_df.drop(count_col)


def aggregate_distinct_counts(
    df: DataFrame, key: str, distinct_cols: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Compute distinct counts of ``distinct_cols``, plus the ``measures``, per non-null ``key``.

    For multiple distinct counts in one aggregation, Spark expands every row once per count, at
    full width. Here each count reads only its two columns and deduplicates before its shuffle.
    Input already bucketed by key, with ``lot`` and ``is_split`` columns, is counted within its
    existing partitions.
    """
    df = df.filter(isnotnull(key))
    if {"lot", "is_split"} <= set(df.columns):
        return _count_distinct_by_partition(df, key, distinct_cols, *measures)
    grouped = df.groupBy(key)
    first, *rest = (
        count_distinct(column).alias(name) for name, column in distinct_cols.items()
    )
    totals_df = grouped.agg(first, *measures)
    joined_df = reduce(
        lambda acc, count: acc.join(grouped.agg(count), key), rest, totals_df
    )
    return joined_df.select(key, *distinct_cols, *totals_df.columns[2:])


def _count_distinct_by_partition(
    df: DataFrame, key: str, distinct_cols: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Count each value's first occurrence for single-bucket keys; shuffle only for split keys."""
    is_split, counts = col("is_split"), []
    for name, column in distinct_cols.items():
        value = col(column)
        bucket_window = Window.partitionBy(key, "lot").orderBy(column)
        # Nulls sort first, so they always equal their lag and are never counted.
        df = df.withColumn(
            name, ~is_split & ~value.eqNullSafe(lag(value).over(bucket_window))
        )
        counts.append(
            (count_if(name) + count_distinct(when(is_split, value))).alias(name)
        )
    return df.groupBy(key).agg(*counts, *measures)
