"""Landing zone for incoming CSV files, with one subdirectory per feed.

A source file is either a regular file at any depth under its feed directory, or a set of chunks
written by ``land_delivery``. Chunking lets tasks write one large file in parallel. Each chunk is a
CSV file with its own header, in a directory named ``piece=<line offset>-<file name>``.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

from starsmith import schemas
from starsmith.session import get_shuffle_partitions
from starsmith.storage.files import Folder

_CHUNK_PATH_PATTERN = r"/piece=(-?\d+)-([^/]*)/[^/]+\z"
_CHUNKS_PER_TASK = 4
_MIN_CHUNK_LINES = 5_000


def get_feed_folders(landing_dir: str) -> dict[str, str]:
    """Return the landing directory for each of the six feeds."""
    return {feed: f"{landing_dir}/{feed}" for feed in schemas.BRONZE}


def land_delivery(
    lines: DataFrame, landing_dir: str, piece_lines: int | None = None
) -> None:
    """Write rows of feed, file_name, line_no and line_text to the landing zone as CSV files.

    Each feed's files are published atomically, so a stream can safely watch the directory. Unknown
    feeds are ignored. The chunk size, ``piece_lines``, defaults to a fraction of the rows per task.
    """
    spark = lines.sparkSession
    lines = lines.filter(col("feed").isin(*schemas.BRONZE))
    if piece_lines is None:
        num_chunks = _CHUNKS_PER_TASK * get_shuffle_partitions(spark)
        piece_lines = max(_MIN_CHUNK_LINES, lines.count() // num_chunks)

    # Stage files in an underscore-prefixed directory, which Spark readers ignore.
    folder = Folder(spark, landing_dir)
    delivery_id = uuid.uuid4().hex
    for feed in schemas.BRONZE:
        folder.create(feed)
    _split_into_chunks(lines, piece_lines).write.partitionBy("feed", "piece").text(
        folder / f"_{delivery_id}"
    )
    for name in folder.names(f"_{delivery_id}/feed=*"):
        folder.rename(
            f"_{delivery_id}/{name}", f"{name.removeprefix('feed=')}/{delivery_id}"
        )


def parse_file_uri(uri: Column) -> dict[str, Column]:
    """Extract the source file URI, file name and line offset from a regular file or chunk URI."""
    is_chunk = uri.rlike(_CHUNK_PATH_PATTERN)
    file_uri = regexp_replace(uri, _CHUNK_PATH_PATTERN, "/$2")
    name = url_decode(replace(substring_index(file_uri, "/", -1), lit("+"), lit("%2B")))
    line_offset = regexp_extract(uri, _CHUNK_PATH_PATTERN, 1).try_cast("bigint")
    return {
        "file_uri": file_uri,
        "file_name": when(is_chunk, _unescape_file_name(name)).otherwise(name),
        "lines_before": when(is_chunk, line_offset).otherwise(0),
    }


def _split_into_chunks(lines: DataFrame, piece_lines: int) -> DataFrame:
    """Return sorted ``feed``, ``piece`` and text rows, adding headers to chunks after the first."""
    headers = {feed: ",".join(schema.names) for feed, schema in schemas.BRONZE.items()}
    header_map = create_map(*(lit(text) for entry in headers.items() for text in entry))
    line_no = col("line_no")
    first_line = col("first_line")
    chunk_window = Window.partitionBy(
        "feed", "file_name", floor((line_no - 1) / piece_lines)
    )
    added_header = when(
        (line_no == first_line) & (first_line != 1), header_map[col("feed")]
    )
    # An added header takes up one line, so reduce the offset to preserve source line numbers.
    line_offset = when(first_line == 1, 0).otherwise(first_line - 2)
    return (
        lines.withColumn("first_line", F.min(line_no).over(chunk_window))
        .withColumn(
            "piece",
            concat_ws("-", line_offset.cast("string"), _escape_file_name("file_name")),
        )
        .sortWithinPartitions("feed", "piece", "line_no")
        .select("feed", "piece", concat_ws("\n", added_header, "line_text"))
    )


def _escape_file_name(column: str) -> Column:
    """Encode file names using filesystem-safe characters that Spark won't escape again."""
    return translate(url_encode(column), "%*", "~!")


def _unescape_file_name(escaped_name: Column) -> Column:
    return url_decode(translate(escaped_name, "~!", "%*"))
