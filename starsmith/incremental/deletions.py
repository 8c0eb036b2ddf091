"""Audit records deleted in the source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, trim

from starsmith.incremental.journal import deletes_from, record_key
from starsmith.operators.lookup import LookupTable
from starsmith.operators.staging import materialize, union_all
from starsmith.schemas import DEMOGRAPHICS


def build_deletion_audit(
    source: str, deletions: DataFrame, received: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each deleted key's latest deletion date and its voided and remaining row counts.

    ``received`` holds the raw rows of the initial load and all changes, with ``extract_date``.
    """
    key_exprs = record_key(source)
    deleted_keys = materialize(
        deletions.filter(deletes_from(source))
        .groupBy(*(expr.alias(name) for name, expr in key_exprs.items()))
        .agg(F.max("extract_date").alias("deleted_on"))
    )
    deletion_lookup = LookupTable(deleted_keys, list(key_exprs))
    is_voided = isnull("extract_date") | (col("extract_date") <= col("deleted_on"))
    # Stored customer numbers already have their prefix stripped, so don't strip it again.
    stored_key_exprs = (
        {"record_key": trim("cid")} if source == DEMOGRAPHICS else key_exprs
    )
    rows_by_status = {
        "deleted": deleted_keys,
        "voided": deletion_lookup.join(
            received.withColumns(key_exprs), "inner", is_voided
        ),
        "left": deletion_lookup.join(stored.withColumns(stored_key_exprs), "inner"),
    }
    count_exprs = (
        count_if(col("fate") == status).alias(f"rows_{status}")
        for status in rows_by_status
    )
    counts = (
        union_all(
            df.select(*deleted_keys.columns, lit(status).alias("fate"))
            for status, df in rows_by_status.items()
        )
        .groupBy(*deleted_keys.columns)
        .agg(*count_exprs)
    )
    product_number = (
        col("product_number")
        if "product_number" in key_exprs
        else lit(None).cast("string")
    )
    return counts.select(
        lit(source).alias("feed"),
        col("record_key").cast("string"),
        product_number.alias("product_number"),
        "deleted_on",
        "rows_voided",
        "rows_left",
    )
