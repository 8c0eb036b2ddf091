"""Parse and validate a CSV feed against its declared schema, with line-level auditing.

Spark's CSV reader silently skips empty lines and doesn't report line numbers for malformed records.
Files are therefore read as text, which is equally splittable, and parsed with column
expressions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    spark_partition_id,
    split,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starsmith import schemas
from starsmith.functions.parsing import whole_number
from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize
from starsmith.sources.delivery import parse_file_uri

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match's end.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


@dataclass(frozen=True)
class CsvRules:
    """Parsing and validation options for a CSV feed.

    With ``quoted``, double-quoted fields may contain commas and doubled quotes; otherwise every
    comma is a delimiter. A file exceeding ``max_bad_lines`` is rejected; None disables the limit.
    """

    quoted: bool = False
    max_bad_lines: int | None = 10


class ParsedFeed:
    """Parsing and validation results for a feed's complete files, as read by ``read_lines``.

    Files are scanned once, in blocks that may go to different tasks. File-level logic, such as
    header handling and file rejection, is then applied using per-block summaries.
    Files whose ``file_uri`` is in ``passing_over`` produce no rows, rejects or audit records.
    """

    def __init__(
        self,
        lines: DataFrame,
        feed: str,
        rules: CsvRules = CsvRules(),
        passing_over: DataFrame | None = None,
    ):
        self._schema = schemas.BRONZE[feed]
        # Each block is read sequentially by one task, so its line IDs are consecutive.
        position_cols = {
            "task": spark_partition_id(),
            "line_id": monotonically_increasing_id(),
        }
        parsed = parse_lines(
            lines.withColumns(position_cols), self._schema, rules.quoted
        )
        rejected_text = when(isnotnull("reason"), col("line_text"))
        self._lines = materialize(parsed.withColumn("line_text", rejected_text))
        blocks = _summarize_blocks(self._lines, rules)
        if passing_over is not None:
            known_files = passing_over.distinct().withColumn("known", lit("known"))
            blocks = blocks.join(known_files, "file_uri", "left")
            blocks = blocks.withColumn("status", coalesce("known", "status"))
        self._all_blocks = materialize(blocks.withColumn("feed", lit(feed)))
        self._blocks = self._all_blocks.filter(col("status") != "known")

    def rows(self) -> DataFrame:
        """Return the valid data rows from accepted files, in the feed's declared schema."""
        is_excluded = col("status") != "loaded"
        skip_ranges = self._all_blocks.filter(is_excluded | col("has_header")).select(
            "task",
            "first_id",
            when(is_excluded, col("lines")).otherwise(1).alias("lines"),
        )
        is_skipped = (col("line_id") - col("first_id")).between(0, col("lines") - 1)
        valid_lines = self._lines.filter(isnull("reason"))
        return lookup(valid_lines, skip_ranges, "task", "left_anti", is_skipped).select(
            *self._schema.names
        )

    def rejects(self) -> DataFrame:
        """Return the invalid data lines from all files, with line numbers and rejection reasons."""
        line_in_block = col("line_id") - col("first_id")
        return (
            self._lines.filter(isnotnull("reason"))
            .join(self._blocks, ["uri", "block", "task"])
            .filter(~col("has_header") | (line_in_block > 0))
            .withColumn("line_no", col("lines_before") + line_in_block + 1)
            .select(*schemas.DELIVERY_AUDIT_SCHEMAS[schemas.REJECTS].names)
        )

    def files(self) -> DataFrame:
        """Return one audit row per file: status, URI, and data, invalid and loaded line counts."""
        valid_count = col("data_lines") - col("bad_lines")
        return (
            self._blocks.groupBy("feed", "file_uri", "file_name", "status")
            .agg(
                F.sum("data_lines").alias("data_lines"),
                F.sum("bad_lines").alias("bad_lines"),
            )
            .withColumn(
                "rows_loaded", when(col("status") == "loaded", valid_count).otherwise(0)
            )
            .select(*schemas.DELIVERY_AUDIT_SCHEMAS[schemas.FILES].names)
        )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text lines from a file or recursively from a directory, in batch or streaming mode."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def parse_lines(
    lines: DataFrame, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Add the schema's columns, ``field_count`` and a rejection ``reason`` (null if valid).

    Strips a trailing carriage return. Empty fields become null; other text keeps its whitespace.
    """
    text = col("line_text")
    fields = col("_fields")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    values = {
        name: _value(get(fields, index), quoted)
        for index, name in enumerate(schema.names)
    }
    parsed_ids = {
        column.name: whole_number(column.name, column.dataType.simpleString())
        for column in schema
        if column.dataType != schemas.TEXT
    }
    invalid_id_checks = [
        isnotnull(name) & isnull(value) for name, value in parsed_ids.items()
    ]
    reason = (
        when(lit(quoted) & (array_join(fields, ",") != text), "bad_quoting")
        .when(size(fields) != len(schema), "field_count")
        .when(reduce(or_, invalid_id_checks, lit(False)), "bad_id")
        .when(
            greatest(*map(length, schema.names)) > schemas.MAX_TEXT_LENGTH, "too_long"
        )
    )
    return (
        lines.withColumn("line_text", text_without_cr)
        # explode() blocks predicate pushdown, which would re-split the line for every field.
        .withColumn("_fields", explode(array(_split_fields(text, quoted))))
        .withColumns(values)
        .withColumns({"reason": reason, "field_count": size(fields), **parsed_ids})
        .drop("_fields")
    )


def _split_fields(line: Column, quoted: bool) -> Column:
    """Split a line into raw fields. With ``quoted``, stop before the first misquoted field."""
    if quoted:
        return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    return split(line, ",")


def _value(field: Column, quoted: bool) -> Column:
    if quoted:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        field = when(field.startswith('"'), unquoted).otherwise(field)
    return when(field != "", field)


def _summarize_blocks(parsed: DataFrame, rules: CsvRules) -> DataFrame:
    """Return one row per file block and task, with line counts, line offset and file status."""
    has_header = col("has_header")
    has_bad_header = has_header & col("first_bad_id").eqNullSafe(col("first_id"))
    file_error_count = F.sum("bad_lines").over(Window.partitionBy("file_uri"))
    status = when(file_error_count > lit(rules.max_bad_lines), "refused").otherwise(
        "loaded"
    )
    block_window = Window.partitionBy("file_uri", "uri").orderBy("block")
    line_offset = F.sum("lines").over(block_window) - col("lines")
    return (
        parsed.groupBy("uri", "block", "task")
        .agg(
            count("*").alias("lines"),
            count("reason").alias("bad_lines"),
            F.min("line_id").alias("first_id"),
            F.min(when(isnotnull("reason"), col("line_id"))).alias("first_bad_id"),
        )
        .withColumns({"has_header": col("block") == 0, **parse_file_uri(col("uri"))})
        .withColumn("data_lines", col("lines") - has_header.cast("int"))
        .withColumn("bad_lines", col("bad_lines") - has_bad_header.cast("int"))
        .withColumn("status", status)
        .withColumn("lines_before", col("lines_before") + line_offset)
    )
