"""The ``warc`` data source: one row per record, with predicate pushdown on header columns.

Files are accessed through Arrow file systems, so local, HDFS, S3 and GCS paths are supported.
"""

import heapq
import io
import json
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmith.llm.batches import rows
from starsmith.llm.warc.records import Headers, encode_record, read_records, split_block
from starsmith.storage.files import Folder

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_OTHER_COLUMNS = (
    "content_length bigint, headers map<string, string>, "
    "http_head string, payload binary, archive string"
)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
_ARCHIVE_BYTES = 1 << 30
_GZIP_LEVEL = 3


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    header_columns: Mapping[str, str] | None = None,
    payloads: bool = True,
    task_bytes: int = _TASK_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or recursively from a directory.

    ``header_columns`` exposes additional headers as columns. Predicates on header columns are
    evaluated before a record's content block is read, and ``payloads=False`` skips all blocks.
    The remaining headers are in the ``headers`` map. Missing headers are null, a directory without
    archives yields no rows, and a corrupt archive fails the job with its path in the error.
    """
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).options(
        header_columns=json.dumps(dict(header_columns or {})),
        payloads=payloads,
        task_bytes=task_bytes,
        min_tasks=spark.sparkContext.defaultParallelism,
        pushdown=where is not None,
    )
    records = reader.load(Folder(spark, path).path)
    if where is None:
        return records
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark 4.1 reuses the filters last pushed into a Python source whenever the DataFrame is used.
    # A nondeterministic filter acts as a pushdown barrier, so only ``where`` is ever pushed down.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, path: str, archive_bytes: int = _ARCHIVE_BYTES
) -> None:
    """Append records to a directory as archives of about ``archive_bytes`` each.

    Rows follow the ``read_warc`` schema. Missing and null columns are omitted from a record, and
    unknown columns are ignored. Archives are staged as hidden files until every task has finished,
    so task retries don't create duplicates. Any staging files that this write's failed tasks have
    left by the time it commits or aborts are deleted.
    """
    spark = records.sparkSession
    spark.dataSource.register(WarcSource)
    folder = Folder(spark, path)
    folder.create()
    supported_columns = [*HEADER_COLUMNS, "headers", "http_head", "payload"]
    writer = records.select(
        *(name for name in supported_columns if name in records.columns)
    ).write
    writer.save(folder.path, WarcSource.name(), "append", archive_bytes=archive_bytes)


class WarcSource(api.DataSource):
    """Data source that reads and appends WARC files.

    See ``read_warc`` and ``write_warc`` for the options.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        header_fields = (
            f"`{column}` string" for column in _get_header_columns(self.options)
        )
        return ", ".join([*header_fields, _OTHER_COLUMNS])

    def reader(self, schema: StructType) -> api.DataSourceReader:
        reader_cls = (
            _FilteringReader if self.options.get("pushdown") == "true" else _Reader
        )
        return reader_cls(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added; write to a new folder instead"
            )
        return _Writer(self.options)


@dataclass
class _ArchivePartition(api.InputPartition, api.WriterCommitMessage):
    paths: list[str]


class _Reader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._options = options
        self._schema = schema
        self._headers = {
            name: header.lower()
            for name, header in _get_header_columns(options).items()
        }
        self._headers["content_length"] = "content-length"
        self._filters: list[api.Filter] = []

    def partitions(self) -> list[_ArchivePartition]:
        """Pack whole archives into size-balanced partitions, since WARC files aren't splittable."""
        filesystem, root = _open(self._options["path"])
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                entry
                for entry in listing
                if entry.is_file and _is_visible(entry.path, root)
            ]
        task_bytes = int(self._options.get("task_bytes", _TASK_BYTES))
        required_tasks = sum(entry.size for entry in files) // task_bytes + 1
        num_tasks = min(
            max(required_tasks, int(self._options.get("min_tasks", 1))), len(files)
        )
        task_heap = [(0, index, []) for index in range(max(num_tasks, 1))]
        for entry in sorted(files, key=lambda entry: (-entry.size, entry.path)):
            size, index, paths = task_heap[0]
            paths.append(entry.path)
            heapq.heapreplace(task_heap, (size + entry.size, index, paths))
        return [_ArchivePartition(paths) for _, _, paths in task_heap]

    def read(self, partition: _ArchivePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        batch, batch_bytes = [], 0
        for path in partition.paths:
            for record in self._records(path):
                batch.append(record | {"archive": path})
                batch_bytes += len(record["payload"] or b"") + 1024
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(batch, schema)
                    batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, schema)

    def _records(self, path: str) -> Iterator[dict]:
        filesystem, _ = _open(self._options["path"])
        with_blocks = self._options.get("payloads", "true") == "true"
        mapped_headers = set(self._headers.values())
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), 1 << 20
            ) as archive:
                for headers, block in read_records(
                    archive, self._is_wanted, with_blocks
                ):
                    head, payload = (
                        (None, None) if block is None else split_block(headers, block)
                    )
                    unmapped = [
                        pair
                        for pair in headers.items()
                        if pair[0] not in mapped_headers
                    ]
                    record = {
                        name: self._value(name, headers) for name in self._headers
                    }
                    yield dict(
                        record, headers=unmapped, http_head=head, payload=payload
                    )
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"unreadable archive {path}: {error}") from error

    def _value(self, column: str, headers: Headers) -> str | int | None:
        value = headers.get(self._headers[column])
        return int(value) if column == "content_length" else value

    def _is_wanted(self, headers: Headers) -> bool:
        return all(self._holds(predicate, headers) for predicate in self._filters)

    def _holds(self, predicate: api.Filter, headers: Headers) -> bool | None:
        """Evaluate a predicate with SQL null semantics: comparing a missing header returns None."""
        if isinstance(predicate, api.Not):
            result = self._holds(predicate.child, headers)
            return None if result is None else not result
        value = self._value(predicate.attribute[0], headers)
        if isinstance(predicate, api.IsNull | api.IsNotNull):
            return (value is None) == isinstance(predicate, api.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )


class _FilteringReader(_Reader):
    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if self._can_test(predicate)
        ]
        return [predicate for predicate in filters if not self._can_test(predicate)]

    def _can_test(self, predicate: api.Filter) -> bool:
        if isinstance(predicate, api.Not):
            return self._can_test(predicate.child)
        if isinstance(predicate, api.In) and None in predicate.value:
            return False
        is_supported = isinstance(predicate, (api.IsNull, api.IsNotNull, *_COMPARISONS))
        return is_supported and predicate.attribute[0] in self._headers


class _Writer(api.DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]):
        self._folder = options["path"]
        self._archive_bytes = int(options.get("archive_bytes", _ARCHIVE_BYTES))
        self._mark = uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ArchivePartition:
        filesystem, folder = _open(self._folder)
        records = (
            dict(zip(batch.schema.names, row))
            for batch in iterator
            for row in rows([batch])
        )
        names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for record in records:
                if remaining_bytes <= 0:
                    stack.close()
                    names.append(f"{self._mark}-{uuid.uuid4().hex}.warc.gz")
                    stream = filesystem.open_output_stream(
                        f"{folder}/.{names[-1]}", None, 1 << 20
                    )
                    archive, remaining_bytes = (
                        stack.enter_context(stream),
                        self._archive_bytes,
                    )
                remaining_bytes -= archive.write(_encode_row(record))
        return _ArchivePartition(names)

    def commit(self, messages: list[_ArchivePartition]) -> None:
        filesystem, folder = _open(self._folder)
        for name in (name for message in messages for name in message.paths):
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")
        self._remove_drafts()

    def abort(self, messages: list[_ArchivePartition | None]) -> None:
        self._remove_drafts()

    def _remove_drafts(self) -> None:
        """Delete this write's staging files by prefix, as failed tasks send no commit message."""
        filesystem, folder = _open(self._folder)
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            if entry.base_name.startswith(f".{self._mark}-"):
                filesystem.delete_file(entry.path)


def _encode_row(record: dict) -> bytes:
    headers = [
        (header, record.get(column)) for column, header in HEADER_COLUMNS.items()
    ]
    headers += record.get("headers") or []
    block = record.get("payload") or b""
    if record.get("http_head") is not None:
        block = record["http_head"].encode("latin-1", "replace") + b"\r\n\r\n" + block
    return encode_record(
        (pair for pair in headers if pair[1] is not None), block, _GZIP_LEVEL
    )


def _get_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    return HEADER_COLUMNS | json.loads(options.get("header_columns", "{}"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to (file system, path). Unlike a URI, it is not percent-encoded."""
    uri = path if path.startswith("/") else quote(path, safe="/:@")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _is_visible(path: str, root: str) -> bool:
    return not any(part.startswith((".", "_")) for part in path[len(root) :].split("/"))
