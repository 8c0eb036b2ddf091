"""Update a published star schema, preserving surrogate keys and unchanged month partitions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct

from starsmith.operators.lookup import allow_subset_co_partitioning, lookup
from starsmith.operators.ordering import add_row_number, add_group_row_number
from starsmith.operators.staging import materialize
from starsmith.plans.dimensions import DIMENSIONS, Dimension
from starsmith.plans.loads import loading
from starsmith.plans.star import (
    SALES_CHECKSUMS,
    SALES_VERSION,
    DerivedStar,
    PublishedStar,
    fact_partition_value,
    sales_checksums,
)
from starsmith.schemas import FACT_SALES, SALES
from starsmith.session import run_in_parallel
from starsmith.storage.audit import Load

# Metadata key for a dimension's previous surrogate key high-water mark, which prevents key reuse.
_HIGHEST_KEY = "highest_key"


def update_star(load: Load, cleansed: Mapping[str, DataFrame]) -> None:
    """Update the star schema to match a full rebuild from ``cleansed``, except for key numbering.

    Existing customers and products keep their surrogate keys; new ones get the next available keys.
    A monthly fact partition is rewritten only if its order lines have changed, or if one of them
    references a business key for which a dimension row was added or removed.
    """
    warehouse, sales = load.warehouse, cleansed[SALES]
    old_star = PublishedStar(warehouse)
    fact = warehouse.partitioned_table("gold", FACT_SALES)

    def update_dimension(dimension: Dimension) -> set[str]:
        table = warehouse.table("gold", dimension.name)
        old_rows = old_star.dimension(dimension)
        max_key = old_rows.select(F.max(dimension.key)).first()[0] or 0
        max_key = max(max_key, table.note(_HIGHEST_KEY, 0))

        def build() -> DataFrame:
            rows = dimension.describe(cleansed, old_star.ignore_case)
            return _with_stable_keys(dimension, rows, old_star, first_free=max_key + 1)

        load.refresh("gold", dimension.name, build, **{_HIGHEST_KEY: max_key})
        return _find_months_to_rekey(dimension, table.read(), old_star, sales)

    with loading(load, "gold"):
        tasks = [partial(sales_checksums, sales)]
        tasks += [partial(update_dimension, dimension) for dimension in DIMENSIONS]
        checksums, *months_to_rekey = run_in_parallel(warehouse.spark, tasks)
        changed_months = {
            month for month, _ in checksums.items() ^ fact.note(SALES_CHECKSUMS).items()
        }
        affected_months = changed_months.union(*months_to_rekey)

        tables = {d.name: warehouse.table("gold", d.name) for d in DIMENSIONS}
        notes = {name: table.version().number for name, table in tables.items()}
        dimension_snapshots = {
            name: table.read(notes[name]) for name, table in tables.items()
        }
        with load.step(
            "gold", FACT_SALES
        ) as audit_record, allow_subset_co_partitioning(warehouse.spark):
            fact_inputs = {
                **cleansed,
                SALES: sales.filter(
                    fact_partition_value().isin(sorted(affected_months))
                ),
            }
            fact_rows = DerivedStar(
                fact_inputs, dimension_snapshots, old_star.ignore_case
            ).fact(by_month=True)
            notes |= {SALES_CHECKSUMS: checksums, SALES_VERSION: None}
            fact.exchange(affected_months, fact_rows, gather=False, **notes)
            audit_record["row_count"] = fact.read().count()


def _with_stable_keys(
    dimension: Dimension, rows: DataFrame, old_star: PublishedStar, first_free: int
) -> DataFrame:
    """Reuse surrogate keys by business key and row number, assigning new keys to unmatched rows."""
    sort_columns = [
        *dimension.key_order,
        *(c for c in rows.columns if c not in dimension.key_order),
    ]
    # Wrap the business key in a struct to make the join null-safe.
    business_key = struct(
        dimension.comparable(dimension.business_key, old_star.ignore_case).alias("key")
    )

    def add_join_keys(df: DataFrame, order_by: list[str]) -> DataFrame:
        return add_group_row_number(
            df.withColumn("owner", business_key), ["owner"], order_by, "nth"
        )

    existing_keys = add_join_keys(
        old_star.dimension(dimension), [*sort_columns, dimension.key]
    )
    existing_keys = existing_keys.select("owner", "nth", dimension.key)
    joined = (
        add_join_keys(rows, sort_columns)
        .join(existing_keys, ["owner", "nth"], "left")
        .drop("owner", "nth")
    )
    joined = materialize(joined)
    unmatched = joined.filter(isnull(dimension.key)).drop(dimension.key)
    new_rows = add_row_number(unmatched, sort_columns, dimension.key, first_free)
    return new_rows.unionByName(joined.filter(isnotnull(dimension.key)))


def _find_months_to_rekey(
    dimension: Dimension, rows: DataFrame, old_star: PublishedStar, sales: DataFrame
) -> set[str]:
    """Return the months with sales that reference a business key whose surrogate keys changed."""
    business_key = dimension.comparable(
        dimension.business_key, old_star.ignore_case
    ).alias("owner")
    combined = old_star.dimension(dimension).union(rows)
    symmetric_diff = (
        combined.groupBy(business_key, dimension.key).count().filter("count = 1")
    )
    changed_keys = materialize(symmetric_diff.select("owner").distinct())
    join_keys = {
        "owner": dimension.comparable(dimension.sales_key, old_star.ignore_case)
    }
    months = (
        lookup(sales, changed_keys, join_keys, "left_semi")
        .select(fact_partition_value())
        .distinct()
    )
    return {month for (month,) in months.collect()}
