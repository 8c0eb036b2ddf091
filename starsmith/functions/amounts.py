"""Validate and repair order lines against the rule amount = quantity * price.

Multiplication uses 64 bits so that two 32-bit operands can't overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def amounts_are_consistent(sales: Column, quantity: Column, price: Column) -> Column:
    """Check that all three values are non-null and positive, and sales = quantity * price."""
    return holds(
        (quantity > 0) & (price > 0) & (sales == quantity.cast("bigint") * price)
    )


def repaired_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price) if both are non-null, else the source amount if positive."""
    computed_sales = quantity * F.abs(price.cast("bigint"))
    return coalesce(computed_sales, when(sales > 0, sales)).try_cast("int")


def repaired_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, else abs(sales) / quantity truncated toward zero."""
    nonzero_quantity = when(quantity != 0, quantity)
    unit_price = call_function("div", F.abs(sales.cast("bigint")), nonzero_quantity)
    return when(price > 0, price).otherwise(unit_price.try_cast("int"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))
