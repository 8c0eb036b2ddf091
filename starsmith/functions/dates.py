"""Date arithmetic for cleansing and reports."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, day, lit, month, trunc, year

from starsmith.functions.parsing import as_column


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a string label."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return as_column(date_col).cast("string").substr(1, 7)


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def age_on(birthdate: Column | str, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    is_before_birthday = (
        month(birthdate) * 100 + day(birthdate) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birthdate) - is_before_birthday.cast("int")


def within_past_years(date_col: Column, years: int, as_of: datetime) -> Column:
    """Check that the date, at midnight, is within the ``years`` years up to ``as_of`` inclusive."""
    is_past_midnight = as_of.time() > time.min
    min_date = date_add(
        add_months(lit(as_of.date()), -12 * years), int(is_past_midnight)
    )
    return date_col.between(min_date, lit(as_of.date()))
