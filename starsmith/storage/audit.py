"""Persistent audit log of load steps, with their timestamps, durations and errors."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from starsmith.storage.warehouse import Warehouse

_LOG_SCHEMA = """
    load_id bigint, job string, attempt int, layer string, table_name string, status string,
    started_at timestamp, ended_at timestamp, seconds double, row_count bigint,
    error_class string, error_message string
"""

_log = logging.getLogger(__name__)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit records for all loads of a warehouse.

    Each step logs a ``started`` record followed by ``done`` or ``failed``; ``started`` alone means
    the application was killed. A null ``table_name`` marks a layer-level step.
    """
    warehouse.folder.create("audit")
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(warehouse.folder / "audit")


class Load:
    """A single load attempt, tracked in the audit log.

    If ``resume`` is set and the latest load ran the same ``job``, this attempt continues that load.
    """

    def __init__(
        self, warehouse: Warehouse, resume: bool = False, job: str = "full_load"
    ):
        self.warehouse, self.job = warehouse, job
        self.attempt, self._complete = 1, set()
        load_ids = [
            int(name.split("=")[1])
            for name in warehouse.folder.names("audit/load_id=*")
        ]
        self.load_id = max(load_ids, default=0)

        # Safe to collect: there are only two records per table per attempt.
        steps = self.records().filter(col("job") == job).collect() if resume else []
        if steps:
            self.attempt = max(step.attempt for step in steps) + 1
            self._complete = {
                (s.layer, s.table_name) for s in steps if s.status == "done"
            }
        else:
            self.load_id += 1

    def records(self) -> DataFrame:
        """Return the audit records for all attempts of this load."""
        return read_load_log(self.warehouse).filter(col("load_id") == self.load_id)

    def outcome(self) -> DataFrame:
        """Summarize each table's successful attempt, failure count, row count and duration."""
        is_done = col("status") == "done"
        return (
            self.records()
            .filter(col("table_name").isNotNull())
            .groupBy("layer", "table_name")
            .agg(
                F.max(when(is_done, col("attempt"))).alias("finished_in"),
                count_if(col("status") == "failed").cast("int").alias("failures"),
                F.max("row_count").alias("row_count"),
                F.max(when(is_done, col("seconds"))).alias("seconds"),
            )
        )

    def has_completed(self, layer: str, name: str) -> bool:
        """Return whether a previous attempt already wrote the table."""
        return (layer, name) in self._complete

    def refresh(
        self, layer: str, name: str, build: Callable[[], DataFrame], **notes: Any
    ) -> None:
        """Overwrite a table with the result of ``build`` as an audited step.

        Skips tables completed by a previous attempt. Callable notes are evaluated within the step.
        """
        if self.has_completed(layer, name):
            return
        with self.step(layer, name) as record:
            table = self.warehouse.table(layer, name)
            df = build()
            notes |= {key: value() for key, value in notes.items() if callable(value)}
            table.replace(df, **notes)
            record["row_count"] = table.read().count()

    @contextmanager
    def step(self, layer: str, name: str | None = None) -> Iterator[dict[str, Any]]:
        """Log the start, end and any error of the enclosed block. Exceptions are re-raised."""
        record = {
            "layer": layer,
            "table_name": name,
            "status": "started",
            "started_at": _now(),
        }
        self._write(record)
        start_time = time.monotonic()
        try:
            yield record
        except BaseException as error:
            condition = (
                error.getCondition() if isinstance(error, PySparkException) else None
            )
            record.update(
                status="failed",
                error_class=condition or type(error).__name__,
                error_message=str(error),
            )
            raise
        else:
            record.update(status="done")
        finally:
            seconds = round(time.monotonic() - start_time, 3)
            self._write({**record, "ended_at": _now(), "seconds": seconds})
            _log.info(
                "%s %s: %s after %.1f s",
                layer,
                name or "layer",
                record["status"],
                seconds,
            )

    def _write(self, record: dict[str, Any]) -> None:
        # Write from the driver without a Spark job, so logging works even if all executors are lost.
        name = f"audit/load_id={self.load_id}/{uuid.uuid4().hex}.json"
        payload = json.dumps({"job": self.job, "attempt": self.attempt, **record})
        self.warehouse.folder.write_text(name, payload)


def _now() -> str:
    return datetime.now(UTC).isoformat()
