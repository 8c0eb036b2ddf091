"""Nightly job that merges source changes and deletions and updates the star schema."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starsmith.incremental.current import (
    CURRENT,
    MergedTable,
    merged_tables,
    apply_merged_tables,
)
from starsmith.incremental.journal import union_deletions
from starsmith.incremental.star import update_star
from starsmith.plans.cleansing import cleanse
from starsmith.plans.loads import load_gold, read_loaded_layer
from starsmith.plans.star import SALES_CHECKSUMS
from starsmith.schemas import FACT_SALES, SALES
from starsmith.session import run_in_parallel
from starsmith.storage.audit import Load
from starsmith.storage.warehouse import Warehouse


def update_warehouse(
    warehouse: Warehouse,
    changes: Mapping[str, DataFrame],
    as_of: datetime,
    raw: Mapping[str, DataFrame] | None = None,
    deletions: DataFrame | None = None,
) -> Load:
    """Merge new extracts from any of the six sources and update the star schema, with auditing.

    Tables are initialized from ``raw``, which defaults to the bronze layer. The job is safe to
    rerun after a failure because each table tracks the extracts it has processed.
    """
    raw = read_loaded_layer(warehouse, "bronze") if raw is None else raw
    load = Load(warehouse, job="nightly_update")
    if deletions is not None:
        changes = union_deletions(warehouse, changes, deletions)

    def update_table(target: MergedTable) -> None:
        with load.step(CURRENT, target.name):
            table = target.start(warehouse, raw)
            if target.source in changes:
                target.catch_up(warehouse, changes, batches=1)
            if target.source == SALES:
                # Updating the star schema reads the order lines several times.
                table.compact_if_costly()
            warehouse.publish(CURRENT, target.name)

    targets = [
        t
        for t in merged_tables(as_of)
        if t.source in changes or t.is_started(warehouse)
    ]
    run_in_parallel(
        warehouse.spark, (partial(update_table, target) for target in targets)
    )
    has_star = warehouse.table("gold", FACT_SALES).note(SALES_CHECKSUMS) is not None
    publish = update_star if has_star else load_gold
    publish(load, apply_merged_tables(warehouse, cleanse(raw, as_of)))
    return load
