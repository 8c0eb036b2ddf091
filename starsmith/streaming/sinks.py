"""Exactly-once streaming sinks for warehouse tables.

Spark replays the last micro-batch after a crash. To make writes idempotent, each table commits the
last batch ID of each stream atomically with its rows and skips batches it has already committed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starsmith.storage.scratch import scratch_scope
from starsmith.storage.table import Table


def apply_once(
    table: Table, stream_name: str, batch_id: int, write_fn: Callable[..., None]
) -> None:
    """Call ``write_fn(**metadata)`` unless the table has already committed this batch.

    ``write_fn`` must persist the metadata, which records the batch ID.
    """
    metadata_key = f"last_batch_of_{stream_name}"
    if batch_id > table.note(metadata_key, -1):
        write_fn(**{metadata_key: batch_id})


def build_foreach_batch_writer(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer whose checkpoint is stored in the target table's directory."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", table.folder / "_stream"
    )
    return writer.foreachBatch(process_with_cleanup)


def into_table(
    stream_df: DataFrame, table: Table, write_fn: Callable[..., None]
) -> DataStreamWriter:
    """Build a writer that calls ``write_fn(batch_df, **metadata)`` once per micro-batch.

    The stream must be stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(table, "rows", batch_id, partial(write_fn, batch_df))

    return build_foreach_batch_writer(stream_df, table, process_batch)


def drain_streams(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
