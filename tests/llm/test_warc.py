"""Tests that WARC archives round-trip and that scans decode only the selected payloads."""

import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from starsmith.llm import queries
from starsmith.llm.warc.pages import archive_pages, read_pages
from starsmith.llm.warc.records import encode_record, read_records
from starsmith.llm.warc.source import WarcSource, read_warc, write_warc
from tests.llm.corpora import with_clashing_columns
from tests.llm.statements import assert_matches_page_sql
from tests.support import assert_same_rows, make_df, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE = "é" * 500
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", LARGE),
    (2, None, LARGE),
    (3, "http://a.example/ü?x=1: y", LARGE),
    (4, "http://a.example/4", "x" * 999),
    (5, "http://a.example/5", "x" * 999),
    (6, "", None),
    (7, "http://a.example/7", NESTED * 50_000),
]


def record(number, record_type, block):
    return encode_record([("WARC-Type", record_type), ("Number", number)], block, 1)


def test_edge_case_pages_round_trip(spark, at_either_size, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[2], (None, "u", LARGE)]
    archive_dir = str(tmp_path / "a b%20")
    archive_pages(with_clashing_columns(make_df(spark, PAGE_SCHEMA, rows)), archive_dir)
    revisits = dict.fromkeys((None, 1, 2), ("revisit", 3))
    expected = [
        (page_id, url, *revisits.get(page_id, ("response", None)), html or "")
        for page_id, url, html in rows
    ]
    assert_same_rows(read_pages(spark, archive_dir), expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(LARGE.encode()) == 2
    )


@pytest.mark.parametrize("pages", [[*PAGES, (8, "a\r\nWARC-Type: revisit", "")], []])
def test_archived_pages_match_reference_sql(spark, tmp_path, pages):
    pages_df = make_df(spark, PAGE_SCHEMA, pages)
    assert_matches_page_sql(
        queries.archived_pages, queries.ARCHIVED_PAGES_SQL, pages_df, tmp_path
    )


@pytest.mark.parametrize("form", ["sized", "plain", "one_member"])
def test_reads_each_archive_format_and_rejects_truncated_input(form):
    blocks = [b"", NESTED.encode(), random.Random(0).randbytes(50_000), b"last"]
    data = b"".join(
        record(number, "resource", block) for number, block in enumerate(blocks)
    )
    if form != "sized":
        data = (
            gzip.decompress(data)
            if form == "plain"
            else gzip.compress(gzip.decompress(data))
        )
    records = read_records(
        io.BytesIO(data), lambda headers: headers["number"] != "2", True
    )
    assert [block for _, block in records] == [blocks[0], blocks[1], blocks[3]]
    for with_blocks in (True, False):
        with pytest.raises((EOFError, ValueError)):
            list(read_records(io.BytesIO(data[:30_000]), lambda _: True, with_blocks))


def test_filtered_out_payloads_are_not_decoded(spark, tmp_path):
    # This record is deliberately corrupted, well after its headers.
    corrupt_record = bytearray(
        record(2, "resource", random.Random(0).randbytes(50_000))
    )
    corrupt_record[-20] ^= 0xFF
    archive = record(1, "request", b"a") + corrupt_record + record(3, "metadata", b"c")
    (tmp_path / "a.warc.gz").write_bytes(archive)
    for predicate in (
        "record_type != 'resource'",
        "number IN ('1', '3')",
        "content_length < 5",
    ):
        filtered_df = read_warc(spark, str(tmp_path), predicate, {"number": "Number"})
        assert rows_of(filtered_df.select("payload")) == [(b"a",), (b"c",)]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 3
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    rows = [
        (record_type, uri)
        for record_type in ("request", "response")
        for uri in ("a/x", "b/y", "", None)
    ]
    records_df = make_df(spark, "record_type string, target_uri string", rows)
    write_warc(records_df, str(tmp_path), archive_bytes=1)
    for predicate in (
        "NOT target_uri LIKE 'a%' AND record_type LIKE '%se'",
        "target_uri IS NULL OR length(target_uri) = 0",
        "target_uri NOT IN ('a/x', '')",
    ):
        filtered_df = read_warc(spark, str(tmp_path), predicate).select(
            *records_df.columns
        )
        assert_same_rows(filtered_df, records_df.filter(predicate))
    assert (
        filtered_df.filter("record_type = 'request'").count(),
        filtered_df.count(),
    ) == (1, 2)
    assert read_warc(spark, str(tmp_path), task_bytes=1).rdd.getNumPartitions() == len(
        rows
    )


@pytest.mark.parametrize(("ending", "records"), [("commit", 1), ("abort", 0)])
def test_writer_cleans_up_only_its_own_temp_files(spark, tmp_path, ending, records):
    source = WarcSource({"path": str(tmp_path)})
    writer, other_writer = (source.writer(None, overwrite=False) for _ in range(2))
    batch = pa.record_batch({"record_type": ["resource"]})
    other_message, _lost_message, retry_message = (
        w.write(iter([batch])) for w in (other_writer, writer, writer)
    )
    getattr(writer, ending)([retry_message])
    assert [file.name[1:] for file in tmp_path.glob(".*")] == other_message.paths
    assert read_warc(spark, str(tmp_path)).count() == records
