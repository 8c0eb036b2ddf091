"""Shared merge helpers for batching changes by extract date and rewriting the affected keys."""

from collections.abc import Callable
from itertools import batched
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.table import KeyedTable, Table

NIGHTS, LAST_NIGHT = "nights", "last_night"


def merge_nights(
    table: Table, changes: DataFrame, merge: Callable[..., None], batches: int = 2
) -> None:
    """Merge unprocessed nightly extracts into a table, oldest first, in up to ``batches`` steps.

    ``merge(table, batch, **notes)`` must commit ``notes`` with its result. This metadata lists each
    merged extract date and its row count, so an interrupted run resumes where it stopped, and an
    extract is merged even if it arrives out of order or is redelivered with more rows.
    """
    extract_date, processed = col("extract_date"), set(
        map(tuple, table.note(NIGHTS, []))
    )
    extract_counts = changes.groupBy(extract_date).count().collect()
    pending = sorted(
        (day, count)
        for day, count in extract_counts
        if (day.isoformat(), count) not in processed
    )
    for batch in batched(pending, max(1, ceil(len(pending) / batches))):
        processed |= {(day.isoformat(), count) for day, count in batch}
        notes = {NIGHTS: sorted(processed), LAST_NIGHT: max(processed)[0]}
        with scratch_scope():
            merge(
                table,
                changes.filter(extract_date.isin([day for day, _ in batch])),
                **notes
            )


def replace_rows_by_key(
    table: KeyedTable,
    keys: DataFrame,
    rebuild: Callable[[DataFrame], DataFrame],
    **notes: Any
) -> None:
    """Replace the rows matching ``keys`` with ``rebuild(rows)``, leaving other rows untouched."""
    keys = materialize(keys.distinct())
    existing = lookup(table.read(), keys, keys.columns, "left_semi", nulls_match=True)
    table.upsert(keys, rebuild(existing), **notes)
