"""Parse raw string columns into typed values. Malformed input returns null and never fails a job.

Spark's casts alone are too lenient for the feeds: they skip tabs and control characters, and accept
``2024-1`` as a date. Each parser therefore also validates the format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def whole_number(column: str, width: str = "int") -> Column:
    """Parse an ``int`` or ``bigint`` with optional sign and space padding. Overflow gives null."""
    col_sql = f"`{column}`"
    return expr(
        f"CASE WHEN {col_sql} NOT RLIKE '[^0-9 +-]' THEN try_cast({col_sql} AS {width}) END"
    )


def iso_date(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in the years 1 to 9999, allowing surrounding spaces."""
    text = col(column)
    return when(text.rlike(r"\A *(?!0000)\d{4}-\d\d-\d\d *\z"), text.try_cast("date"))


def compact_date(column: str) -> Column:
    """Parse a valid ``yyyyMMdd`` date in the years 1 to 9999, allowing trailing spaces.

    This runs three times per order line, so days 1 to 28, which are valid in every month, use an
    arithmetic fast path that is several times faster than string parsing.
    """
    col_sql = f"`{column}`"
    int_sql = f"try_cast({col_sql} AS int)"
    date_parts = (
        f"substr({col_sql}, 1, 4), substr({col_sql}, 5, 2), substr({col_sql}, 7, 2)"
    )
    return expr(rf"""
        CASE WHEN octet_length({col_sql}) = 8 AND {int_sql} >= 10000000
                  AND {int_sql} % 10000 >= 101 AND {int_sql} % 10000 <= 1228
                  AND {int_sql} % 100 >= 1 AND {int_sql} % 100 <= 28
             THEN make_date({int_sql} div 10000, {int_sql} div 100 % 100, {int_sql} % 100)
             WHEN {col_sql} RLIKE r'\A(?!0000)\d{{8}} *\z'
             THEN try_cast(concat_ws('-', {date_parts}) AS date)
        END
    """)
