"""Deduplication and end-dating of records with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starsmith.session import get_shuffle_partitions


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` values for each key. Nulls rank lowest.

    The remaining columns break ties, so the result doesn't depend on input order. Partial
    aggregation reduces each task to one row per key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *precedence)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*precedence, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def derive_end_dates(
    df: DataFrame, key: str, start: str, tiebreakers: Sequence[str], end: str
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the last version.

    Versions are ordered by ``start`` and then ``tiebreakers``, nulls first. To avoid sorting a hot
    key in one task, versions with the same start date are first ranked within salt buckets derived
    from their source partition. All but the last in a bucket have a successor on the same date.
    Only the last version per bucket and date is compared across the whole key.
    """
    salt = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    salted_window = Window.partitionBy(key, start, "_heap").orderBy(
        *map(desc, tiebreakers)
    )
    is_last_in_bucket = col("_depth") == 1
    key_window = Window.partitionBy(key, "_buried_in").orderBy(start, *tiebreakers)
    next_start = when(is_last_in_bucket, lead(start).over(key_window)).otherwise(
        col(start)
    )
    return (
        df.withColumn("_heap", salt)
        .withColumn("_depth", row_number().over(salted_window))
        .withColumn("_buried_in", when(~is_last_in_bucket, struct(start, "_heap")))
        .withColumn(end, date_sub(next_start, 1))
        .drop("_heap", "_depth", "_buried_in")
    )
