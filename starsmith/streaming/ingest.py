"""Ingest CSV files into the bronze layer as they land."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from starsmith.functions.amounts import total
from starsmith.operators.staging import union_all
from starsmith.schemas import FILES, REJECTS
from starsmith.session import run_in_parallel
from starsmith.sources.csv_feed import CsvRules, ParsedFeed, read_lines
from starsmith.storage.table import Table
from starsmith.storage.warehouse import Warehouse
from starsmith.streaming.backfill import NO_FILE_AGE_LIMIT
from starsmith.streaming.sinks import apply_once, build_foreach_batch_writer


def ingest_feeds(
    warehouse: Warehouse, folders: Mapping[str, str], rules: CsvRules = CsvRules()
) -> list[DataStreamWriter]:
    """Build one stream writer per feed to append each new file's rows, rejects and audit record.

    Files must land atomically, e.g. via a rename. The three tables track progress independently,
    so a restart mid-batch runs only the missing appends. Files that already have an audit record,
    e.g. from a full load of the same folder, are skipped, so that record is always written last.
    """
    spark = warehouse.spark
    warehouse.create_layer("bronze", awaits_load=False)
    rejects = warehouse.table("bronze", REJECTS)
    file_audit = warehouse.table("bronze", FILES)

    def ingest_batch(feed: str, lines: DataFrame, batch_id: int) -> None:
        def append_once(table: Table, build: Callable[[], DataFrame]) -> None:
            apply_once(table, feed, batch_id, partial(table.append, build()))

        processed_files = (
            file_audit.read().filter(col("feed") == feed).select("file_uri")
        )
        parsed = ParsedFeed(lines, feed, rules, passing_over=processed_files)
        outputs = (warehouse.table("bronze", feed), parsed.rows), (
            rejects,
            parsed.rejects,
        )
        run_in_parallel(
            spark, (partial(append_once, table, build) for table, build in outputs)
        )
        append_once(file_audit, parsed.files)

    def build_writer(feed: str) -> DataStreamWriter:
        lines = read_lines(spark.readStream.options(**NO_FILE_AGE_LIMIT), folders[feed])
        return build_foreach_batch_writer(
            lines, warehouse.table("bronze", feed), partial(ingest_batch, feed)
        )

    return [build_writer(feed) for feed in folders]


def feed_totals(warehouse: Warehouse) -> DataFrame:
    """Count files, refused files, bad lines and loaded rows for each feed that received files."""
    row_counts = union_all(
        df.select(lit(feed).alias("feed"), count("*").alias("rows_loaded"))
        for feed, df in warehouse.read_layer("bronze").items()
    )
    return (
        warehouse.table("bronze", FILES)
        .read()
        .groupBy("feed")
        .agg(
            count("*").alias("file_count"),
            count_if(col("status") == "refused").alias("refused_files"),
            total("bad_lines").alias("bad_lines"),
        )
        .join(row_counts, "feed")
    )
