"""Write crawled pages to WARC files, deduplicating large payloads, and read them back."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    when,
)

from starsmith.llm.corpus import null_to_empty, stage
from starsmith.llm.warc.source import read_warc, write_warc
from starsmith.operators.lookup import lookup

_PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to files under ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record, and the rest become revisit records that reference it and have no
    payload. Null html becomes an empty payload, a null url or id is omitted from the record, and a
    null id sorts lowest. Duplicate rows produce duplicate records, other columns are ignored, and
    empty input writes no files.
    """
    pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", sha1("payload"))
    duplicate_digests = stage(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = map_from_arrays(
        lit([_PAGE_ID_HEADER, "WARC-Profile"]),
        array(col("page_id").cast("string"), when(is_revisit, _REVISIT_PROFILE)),
    )
    records = lookup(pages, duplicate_digests, "digest", frequency="copies").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(warc_date).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        format_string(_HTTP_HEAD, length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(
    spark: SparkSession, path: str, payload_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read one row per page: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html``.

    A revisit takes its html from the response whose page id is in ``refers_to``. ``payload_exprs``
    maps column names to expressions over ``payload`` to return instead of ``html``. They are
    evaluated before revisits are resolved, which avoids shuffling the raw payloads.
    """
    payload_exprs = payload_exprs or {"html": col("payload").cast("string")}

    def read_by_type(record_type: str) -> DataFrame:
        predicate = col("record_type") == record_type
        df = read_warc(
            spark,
            path,
            predicate,
            {"page_id": _PAGE_ID_HEADER},
            record_type == "response",
        )
        page_id = col("page_id").try_cast("bigint")
        return df.withColumns({"page_id": page_id, "url": col("target_uri")})

    page_cols = ["page_id", "url", "record_type"]
    payload_cols = (
        expression.alias(name) for name, expression in payload_exprs.items()
    )
    responses = stage(
        read_by_type("response").select(*page_cols, "record_id", *payload_cols)
    )
    revisits = stage(
        read_by_type("revisit").select(*page_cols, col("refers_to").alias("record_id"))
    )

    revisit_counts = revisits.groupBy("record_id").count()
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    originals = stage(
        originals.dropDuplicates(["record_id"]).join(revisit_counts, "record_id")
    )
    resolved_revisits = lookup(revisits, originals, "record_id", frequency="count")
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(*page_cols, "refers_to", *payload_exprs)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
