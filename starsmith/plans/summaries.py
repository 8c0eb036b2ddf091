"""Control totals for reconciling load output between runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
)

from starsmith.functions.amounts import total
from starsmith.operators.staging import union_all
from starsmith.plans.dimensions import CUSTOMER, PRODUCT
from starsmith.plans.star import Star
from starsmith.storage.audit import Load
from starsmith.storage.warehouse import Warehouse

# Output column -> (aggregate function, input column), applied to tables that have the input column.
_STAR_MEASURES = {
    "customer_keys": (count_distinct, "customer_key"),
    "product_keys": (count_distinct, "product_key"),
    "revenue": (F.sum, "sales_amount"),
}


def summarize_silver(load: Load, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the input and output row counts, null count and load duration per silver table."""
    input_dfs = (
        df.select(lit(name).alias("table_name"), lit(1).alias("rows_in"))
        for name, df in raw.items()
    )
    output_dfs = (
        df.select(
            lit(name).alias("table_name"), _count_null_cells(df).alias("null_cells")
        )
        for name, df in load.warehouse.read_layer("silver").items()
    )
    durations_df = (
        load.outcome().filter(col("layer") == "silver").select("table_name", "seconds")
    )
    return (
        union_all(input_dfs)
        .unionByName(union_all(output_dfs), allowMissingColumns=True)
        .unionByName(durations_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("rows_in").alias("rows_in"),
            count("null_cells").alias("rows_out"),
            total("null_cells").alias("null_cells"),
            F.max("seconds").alias("seconds"),
        )
    )


def summarize_gold(warehouse: Warehouse) -> DataFrame:
    """Return the row, null and distinct surrogate key counts and the revenue per gold table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        measures = {
            label: (
                aggregate(column) if column in df.columns else lit(None).cast("bigint")
            )
            for label, (aggregate, column) in _STAR_MEASURES.items()
        }
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total(_count_null_cells(df)).alias("null_cells"),
            *(measure.alias(label) for label, measure in measures.items()),
        )

    return union_all(
        summarize_table(*table) for table in warehouse.read_layer("gold").items()
    )


def sales_by_key(star: Star) -> DataFrame:
    """Return the business key, line count and revenue per dimension and surrogate key in the fact.

    A reload may reassign surrogate keys, but the totals for each business key must not change.
    """
    dimensions = {"customer": CUSTOMER, "product": PRODUCT}
    key_columns = [d.key for d in dimensions.values()]
    group_columns = ["position", "surrogate_key"]
    business_keys_df = union_all(
        star.dimension(dimension)
        .select(
            lit(position), dimension.key, col(dimension.business_key).cast("string")
        )
        .toDF(*group_columns, "business_key")
        for position, dimension in enumerate(dimensions.values())
    )
    label = lit(list(dimensions))[col("position")]
    return (
        star.lines(*key_columns, "sales_amount")
        .select(posexplode(array(*key_columns)).alias(*group_columns), "sales_amount")
        .groupBy(*group_columns)
        .agg(count("*").alias("line_count"), total("sales_amount").alias("revenue"))
        .join(business_keys_df, group_columns, "left")
        .select(
            label.alias("dimension"),
            "surrogate_key",
            "business_key",
            "line_count",
            "revenue",
        )
    )


def _count_null_cells(df: DataFrame) -> Column:
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))
