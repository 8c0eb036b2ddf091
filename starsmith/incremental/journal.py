"""Change log of the raw changes and deletions received from a source since its last full load.

A record's state is always derived from all log entries for its key, so nightly extracts can be
processed out of order, in any batching, and more than once.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, trim, when

from starsmith import schemas
from starsmith.functions import codes
from starsmith.incremental.merging import merge_nights
from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize
from starsmith.session import run_in_parallel
from starsmith.sources.tables import Tables
from starsmith.storage.table import Table
from starsmith.storage.warehouse import Warehouse

# Metadata key identifying the full load that a change log or merged table is based on.
BASE_LOAD_KEY = "basis"


@dataclass(frozen=True)
class ChangeBatch:
    """Raw ``rows`` to insert after deleting all existing rows for the ``voided`` record keys."""

    voided: DataFrame
    rows: DataFrame


def record_key(source: str) -> dict[str, Column]:
    """Return a source's key expressions, which apply to its raw table, changes and deletions."""
    match source:
        case schemas.CUSTOMERS:
            return {"record_key": col("cst_id")}
        case schemas.PRODUCTS:
            return {"record_key": col("prd_id")}
        case schemas.SALES:
            return {
                "record_key": trim("sls_ord_num"),
                "product_number": trim("sls_prd_key"),
            }
        case schemas.DEMOGRAPHICS:
            return {"record_key": trim(codes.demographic_customer_number("cid"))}
        case schemas.LOCATIONS:
            return {"record_key": trim(codes.location_customer_number("cid"))}
        case schemas.CATEGORIES:
            return {"record_key": trim("id")}
    raise KeyError(source)


def has_key(source: str) -> Column:
    """Return a predicate matching records whose key columns are all non-null."""
    return reduce(and_, map(isnotnull, record_key(source).values()))


def deletes_from(source: str) -> Column:
    """Return a predicate matching this source's deletion log rows that have a complete key."""
    return col("feed").eqNullSafe(source) & has_key(source)


def union_deletions(
    warehouse: Warehouse, changes: Mapping[str, DataFrame], deletions: DataFrame
) -> Tables:
    """Return the changes for all six sources, with deletions as tombstones flagged ``deleted``.

    Deletions with an unknown feed or an incomplete key are quarantined.
    """
    invalid_deletions = deletions.filter(
        ~reduce(or_, map(deletes_from, schemas.BRONZE))
    )
    merge_nights(
        warehouse.table("quarantine", schemas.DELETIONS),
        invalid_deletions,
        Table.append,
        1,
    )

    def build_change_feed(source: str) -> DataFrame:
        schema = schemas.INPUTS[schemas.CHANGE_FEEDS[source]]
        tombstones = (
            deletions.filter(deletes_from(source))
            .to(schema)
            .withColumn("deleted", lit(True))
        )
        if source not in changes:
            return tombstones
        return tombstones.unionByName(changes[source].withColumn("deleted", lit(False)))

    return Tables(schemas.BRONZE, build_change_feed)


def get_last_full_load_id(warehouse: Warehouse, source: str) -> str:
    """Return the ID of a source's last full load. Appends and compactions don't change it."""
    layer = "bronze" if warehouse.is_loaded("bronze", source) else "silver"
    return f"{layer} {warehouse.table(layer, source).version().generation}"


class ChangeLog:
    """Change log for one source in a warehouse. A new full load of the source supersedes it."""

    def __init__(self, warehouse: Warehouse, source: str):
        self.basis = get_last_full_load_id(warehouse, source)
        self._source = source
        self._key = record_key(source)
        self._table = warehouse.table("journal", source)
        self._quarantine = warehouse.table("quarantine", schemas.CHANGE_FEEDS[source])

    @property
    def is_open(self) -> bool:
        """Whether changes have been submitted since the last full load."""
        return self._table.note(BASE_LOAD_KEY) == self.basis

    def record(self, changes: DataFrame) -> None:
        """Append new nightly extracts to the log, quarantining rows with an incomplete key."""
        invalid_changes = changes.filter(~has_key(self._source)).drop("deleted")
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        self._table.create(changes.schema, **{BASE_LOAD_KEY: self.basis})
        if not self.is_open:
            self._table.replace(changes.limit(0), **{BASE_LOAD_KEY: self.basis})
        outputs = (self._table, changes.filter(has_key(self._source))), (
            self._quarantine,
            invalid_changes,
        )
        append_tasks = (
            partial(merge_nights, table, df, Table.append, 1) for table, df in outputs
        )
        run_in_parallel(changes.sparkSession, append_tasks)

    def entries(self) -> DataFrame:
        """Return all log entries, each with its ``extract_date`` and ``deleted`` flag."""
        return self._table.read()

    def update(
        self, batch: DataFrame | None = None, until: date = date.max
    ) -> ChangeBatch:
        """Compute the net changes through ``until`` for the keys in ``batch`` (default: all keys).

        A deletion voids all rows for its key extracted on or before its date. Of the rest, the
        distinct rows from the key's latest extract replace all others. Customer records are the
        exception: they are all returned, to be resolved by their own dates during the merge.
        """
        key_columns = list(self._key)
        extract_date = col("extract_date")
        is_deleted = col("deleted")
        entries = (
            self.entries().filter(extract_date <= lit(until)).withColumns(self._key)
        )
        affected_entries = entries
        if batch is not None:
            affected_entries = entries.join(
                batch.withColumns(self._key).select(key_columns),
                key_columns,
                "left_semi",
            )
        deleted_on = F.max(when(is_deleted, extract_date)).alias("deleted_on")
        key_states = materialize(
            affected_entries.groupBy(key_columns).agg(
                deleted_on, F.max(extract_date).alias("last")
            )
        )

        rows = lookup(entries, key_states, key_columns, "inner")
        rows = rows.filter(isnull("deleted_on") | (extract_date > col("deleted_on")))
        columns = [*schemas.BRONZE[self._source].names, extract_date]
        if self._source == schemas.CUSTOMERS:
            return ChangeBatch(
                key_states.filter(isnotnull("deleted_on")).select(key_columns),
                rows.select(columns),
            )
        latest = rows.filter(extract_date == col("last")).select(columns).distinct()
        return ChangeBatch(key_states.select(key_columns), latest)

    def surviving(self, raw: DataFrame, update: ChangeBatch) -> DataFrame:
        """Return the full-load rows whose keys are not voided by ``update``."""
        return lookup(raw, update.voided, self._key, "left_anti")

    def applied_to(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows of a full load with all logged changes applied."""
        if not self.is_open:
            return raw
        update = self.update()
        return self.surviving(raw, update).unionByName(update.rows.drop("extract_date"))
