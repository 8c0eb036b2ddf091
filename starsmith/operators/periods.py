"""Point-in-time joins between dated rows and validity periods.

A period has a key, a ``valid_from`` date and a ``valid_to`` date, which is null if open-ended.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    row_number,
    struct,
)

from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.staging import materialize

STARTS_PER_BUCKET = 64


def join_point_in_time(
    df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_col: str,
    starts_per_bucket: int = STARTS_PER_BUCKET,
) -> DataFrame:
    """Left join each row to the materialized periods of its ``key`` that contain ``date_col``.

    Joining on the key alone would compare a row with every period of that key. Keys with many
    periods are therefore split into time buckets, and rows are compared only within their bucket.
    """
    key_window = Window.partitionBy(key).orderBy("_era")
    buckets = materialize(
        periods_df.select(key, col("valid_from").alias("_era"))
        .distinct()
        .withColumn("_earlier", row_number().over(key_window) - 1)
        .filter(col("_earlier") % starts_per_bucket == 0)
        .withColumn("_era_end", date_sub(lead("_era").over(key_window), 1))
        .filter((col("_earlier") > 0) | isnotnull("_era_end"))
        .drop("_earlier")
    )
    in_period = _periods_overlap(date_col, date_col, "valid_from", "valid_to")
    buckets = LookupTable(buckets, key)
    if not buckets.row_count:
        return lookup(df, periods_df, key, where=in_period)

    def bucketize(input_df: DataFrame, start: str, end: str) -> DataFrame:
        bucketed_df = buckets.join(
            input_df, where=_periods_overlap(start, end, "_era", "_era_end")
        )
        # Keys with few periods have a null bucket; wrap it in a struct to make the join null-safe.
        return bucketed_df.withColumn("_era", struct("_era")).drop("_era_end")

    periods_df = materialize(bucketize(periods_df, "valid_from", "valid_to"))
    return lookup(
        bucketize(df, date_col, date_col), periods_df, [key, "_era"], where=in_period
    ).drop("_era")


def resolve_overlaps(
    periods_df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Split each key's periods into non-overlapping ones, keeping the highest ``precedence``.

    The result is materialized and contains the key, the ``precedence`` columns and the new bounds.
    """
    periods_df = materialize(
        periods_df.filter(
            isnotnull(key) & _starts_on_or_before("valid_from", "valid_to")
        )
        .groupBy(key, "valid_from", "valid_to")
        .agg(F.max(struct(*precedence)).alias("_values"))
    )
    # The effective period can change only on a start date or the day after an end date.
    boundary_dates = array_compact(array("valid_from", date_add("valid_to", 1)))
    boundaries_df = periods_df.select(
        key, explode(boundary_dates).alias("_day")
    ).distinct()
    next_boundary = lead("_day").over(Window.partitionBy(key).orderBy("_day"))
    return materialize(
        join_point_in_time(boundaries_df, periods_df, key, "_day")
        .groupBy(key, "_day")
        .agg(F.max("_values").alias("_values"))
        .withColumn("valid_to", date_sub(next_boundary, 1))
        .filter(isnotnull("_values"))
        .select(key, "_values.*", col("_day").alias("valid_from"), "valid_to")
    )


def _periods_overlap(start: str, end: str, other_start: str, other_end: str) -> Column:
    return _starts_on_or_before(start, other_end) & _starts_on_or_before(
        other_start, end
    )


def _starts_on_or_before(start: str, end: str) -> Column:
    """Check that ``start`` is non-null and not after ``end``. A null ``end`` is open-ended."""
    return col(start) <= coalesce(end, start)
