"""Tests for exactly-once processing when a stream crashes just before or after a commit."""

import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starsmith import schemas
from starsmith.plans.star import PublishedStar
from starsmith.sources.delivery import get_feed_folders
from starsmith.sources.tables import read_table
from starsmith.sql_definitions import get_definition
from starsmith.storage.table import Table
from starsmith.streaming import ingest, queries, sales
from starsmith.streaming.backfill import stream_files
from starsmith.streaming.sinks import drain_streams
from tests.example import write_landing
from tests.support import assert_matches_sql, make_df, rows_of


def inject_commit_failure_once(monkeypatch, predicate, after_commit):
    """Raise a simulated error on the first commit where ``predicate(table, notes)`` is true."""
    original_commit = Table._commit
    match_counter = count()

    def commit_with_failure(table, base, folders, schema, notes):
        should_fail = predicate(table, notes) and next(match_counter) == 0
        if after_commit or not should_fail:
            original_commit(table, base, folders, schema, notes)
        if should_fail:
            raise OSError("made-up crash")

    monkeypatch.setattr(Table, "_commit", commit_with_failure)


def create_three_file_stream(spark, data_dir, table_name, source_dir):
    read_table(spark, data_dir, table_name).repartition(3).write.parquet(
        str(source_dir)
    )
    return stream_files(
        spark, str(source_dir), schemas.INPUTS[table_name], batch_bytes=1
    )


@pytest.mark.parametrize(
    ("query", "source", "after_commit"),
    [
        (queries.stream_fact_sales, schemas.SALES, True),
        (queries.stream_daily_revenue, schemas.SALES, True),
        (queries.stream_quality_monitor, schemas.SALES_CHANGES, False),
        (queries.stream_buying_spells, schemas.SALES, True),
        (queries.stream_latest_customers, schemas.CUSTOMERS, True),
        (queries.stream_sales_dedup, schemas.SALES_CHANGES, True),
        (queries.stream_sales_dedup, schemas.SALES_CHANGES, False),
    ],
)
def test_restarted_stream_recovers_from_crash_in_second_batch(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, query, source, after_commit
):
    stream_df = create_three_file_stream(spark, awkward_dir, source, tmp_path / "inbox")
    inject_commit_failure_once(
        monkeypatch, lambda _, notes: notes.get("last_batch_of_rows") == 1, after_commit
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        query(spark, awkward_dir, warehouse, stream_df)
    result_df = query(spark, awkward_dir, warehouse, stream_df)
    assert_matches_sql(result_df, awkward_dir, get_definition(query.__name__))


def test_streamed_fact_is_published_with_dimensions(spark, awkward_dir, warehouse):
    for _ in range(2):
        queries.stream_fact_sales(spark, awkward_dir, warehouse)
    wide_df = PublishedStar(warehouse, queries.LAYER).wide()
    assert_matches_sql(wide_df, awkward_dir, get_definition("sales_wide"))
    assert_matches_sql(
        spark.table("live.dim_products"), awkward_dir, get_definition("dim_products")
    )


def test_redelivery_ingests_only_new_files(spark, awkward_dir, warehouse):
    initial_df = read_table(spark, awkward_dir, schemas.DELIVERY_LINES).filter(
        "file_name = 'plain.csv'"
    )
    queries.stream_bronze_ingest(spark, awkward_dir, warehouse, initial_df)
    totals_df = queries.stream_bronze_ingest(spark, awkward_dir, warehouse)
    assert_matches_sql(totals_df, awkward_dir, get_definition("stream_bronze_ingest"))


def test_files_are_ingested_exactly_once_after_crash_regardless_of_age(
    warehouse, tmp_path, monkeypatch
):
    folders = {schemas.SALES: get_feed_folders(write_landing(tmp_path))[schemas.SALES]}

    def is_file_audit_commit(table, notes):
        return notes and table.folder.path.endswith(schemas.FILES)

    inject_commit_failure_once(monkeypatch, is_file_audit_commit, after_commit=False)
    with pytest.raises(StreamingQueryException):
        drain_streams(*ingest.ingest_feeds(warehouse, folders))
    drain_streams(*ingest.ingest_feeds(warehouse, folders))

    late_file = tmp_path / schemas.SALES / "late.csv"
    late_file.write_text("header\nSO11,KITE,1,,,,,,\n")
    os.utime(late_file, (10**9, 10**9))
    drain_streams(*ingest.ingest_feeds(warehouse, folders))
    assert rows_of(ingest.feed_totals(warehouse)) == [(schemas.SALES, 2, 0, 1, 10)]
    assert warehouse.table("bronze", schemas.REJECTS).read().count() == 1


def test_multiple_files_are_streamed_in_micro_batches(
    spark, awkward_dir, warehouse, tmp_path
):
    stream_df = create_three_file_stream(
        spark, awkward_dir, schemas.CUSTOMERS, tmp_path / "history"
    )
    latest_df = queries.stream_latest_customers(
        spark, awkward_dir, warehouse, stream_df
    )
    table = warehouse.table(queries.LAYER, "customers")
    assert table.note("last_batch_of_rows") == 2
    assert table.version().folders_since(table.version(2)) is not None
    assert_matches_sql(
        latest_df, awkward_dir, get_definition("stream_latest_customers")
    )


def test_late_event_merges_sessions_only_within_gap_threshold(spark):
    def make_session(start, end, line_count):
        return 1, date(2024, *start), date(2024, *end), line_count, line_count

    sessions = [
        make_session((1, 1), (1, 31), 2),
        make_session((1, 2), (1, 2), 1),
        make_session((3, 31), (3, 31), 1),
    ]
    sessions += [make_session((5, 1), (5, 1), 1), make_session((3, 1), (3, 1), 1)]
    schema = (
        "customer_id int, first_date date, last_date date, line_count int, revenue int"
    )
    assert rows_of(
        sales.merge_sessions(make_df(spark, schema, sessions), gap_days=30)
    ) == [
        make_session((1, 1), (3, 31), 5),
        make_session((5, 1), (5, 1), 1),
    ]
