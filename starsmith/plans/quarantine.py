"""Quarantine rows with raw values that don't fit the silver schema.

Cleansing replaces invalid values with null and continues. The quarantine preserves the original
rows, and strict mode fails the load for teams that prefer failing fast to loading altered data.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    size,
    struct,
    when,
)

from starsmith import schemas
from starsmith.functions.parsing import compact_date, iso_date, whole_number
from starsmith.operators.staging import union_all
from starsmith.plans.cleansing import SALES_AMOUNTS, SALES_DATES
from starsmith.session import run_in_parallel
from starsmith.storage.warehouse import Warehouse

_NUMERIC_COLUMN_TYPES = {"sls_cust_id": "bigint"} | dict.fromkeys(
    ("prd_cost", *SALES_AMOUNTS), "int"
)
_ISO_DATE_COLUMNS = ("cst_create_date", "prd_start_dt", "bdate")


class UnreadableValuesError(ValueError):
    """Raised when a strict load finds raw values that don't fit the silver schema."""


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows that contain an invalid value, with an added ``problems`` array."""
    text_columns = [
        field.name for field in raw_df.schema if field.dataType == schemas.TEXT
    ]
    errors = F.filter(
        array(*map(_validation_error, text_columns)),
        lambda error: isnotnull(error["reason"]),
    )
    candidates_df = raw_df.filter(reduce(or_, map(_is_suspect, text_columns)))
    return candidates_df.withColumn("problems", errors).filter(size("problems") > 0)


def quarantine(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Write invalid rows to ``quarantine.<table>`` and return row counts per invalid value.

    With ``strict``, any invalid row raises ``UnreadableValuesError`` after all have been written.
    """

    def quarantine_table(name: str) -> DataFrame:
        invalid_df = warehouse.store("quarantine", name, find_invalid_rows(raw[name]))
        return invalid_df.select(lit(name).alias("table_name"), inline("problems"))

    errors_df = union_all(
        run_in_parallel(
            warehouse.spark, (partial(quarantine_table, name) for name in raw)
        )
    )
    if strict and (error := errors_df.first()):
        raise UnreadableValuesError(
            f"{error.table_name}.{error.column_name} holds {error.raw_value!r} "
            f"({error.reason}); all such rows are in {warehouse.folder / 'quarantine'}"
        )
    return errors_df.groupBy(*errors_df.columns).agg(count("*").alias("row_count"))


def _parse_column(name: str) -> Column:
    if name in _NUMERIC_COLUMN_TYPES:
        return whole_number(name, _NUMERIC_COLUMN_TYPES[name])
    if name in _ISO_DATE_COLUMNS:
        return iso_date(name)
    if name in SALES_DATES:
        return compact_date(name)
    return col(name)


def _is_suspect(name: str) -> Column:
    return _is_too_long(name) | (isnotnull(name) & isnull(_parse_column(name)))


def _is_too_long(name: str) -> Column:
    return length(name) > schemas.MAX_TEXT_LENGTH


def _validation_error(name: str) -> Column:
    """Build a struct of the column name, raw value and ``reason`` (null if the value is valid)."""
    is_invalid = _is_suspect(name)
    if name in SALES_DATES:
        # The source encodes missing dates as 0 or any non-8-digit number, so these aren't errors.
        number = whole_number(name)
        is_invalid &= isnull(number) | ((number != 0) & (length(rtrim(name)) == 8))
    parse_error = "bad_number" if name in _NUMERIC_COLUMN_TYPES else "bad_date"
    return struct(
        lit(name).alias("column_name"),
        col(name).alias("raw_value"),
        when(_is_too_long(name), "too_long")
        .when(is_invalid, parse_error)
        .alias("reason"),
    )
