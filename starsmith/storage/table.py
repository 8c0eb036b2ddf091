"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data exists. Instead, each write
goes to a new folder and then commits a small version file listing the table's folders. A failed
write leaves the previous version current, and readers keep the snapshot they started with. Data is
never deleted here; ``unused_folders`` lists what a retention job can remove.

Each table supports a single writer at a time.
"""

import dataclasses
import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from starsmith.operators.lookup import get_broadcast_threshold, estimate_table_size
from starsmith.storage.files import PARQUET_OPTIONS, Folder

NULL_PARTITION = "none"

# In a keyed table, each row and each tombstone stores the number of the version that wrote it.
_WRITTEN_IN = "dwh_written_in"
_REPLACED_IN = "dwh_replaced_in"
_UPSERTS_BETWEEN_COMPACTIONS = 100


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that has never been written.

    ``notes`` is metadata committed atomically with the data and carried over to later versions.
    Jobs store their progress there, such as the last merged batch, to make replays idempotent.
    ``generation`` is the version of the last full overwrite, and ``replaced`` lists the tombstone
    folders, which hold the keys replaced by upserts.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    generation: int = 0
    replaced: list[str] = field(default_factory=list)

    def folders_since(self, base: "Version") -> list[str] | None:
        """Return the folders added since ``base``, or None if any of its folders were rewritten."""
        existing = self.folders[: len(base.folders)]
        added = self.folders[len(base.folders) :]
        return (
            added
            if (self.generation, existing) == (base.generation, base.folders)
            else None
        )


class Table:
    """A versioned table. If ``schema`` is given, writes must match its columns and types exactly.

    ``pin`` can return the number of an earlier version that another table still depends on.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        pin: Callable[[], int | None] = lambda: None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.pin = pin
        self._appending = threading.Lock()

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of the given version, defaulting to the current one."""
        version_number = (
            self._last_number() if version_number is None else version_number
        )
        if version_number == 0:
            return Version()
        return Version(
            **json.loads(self.folder.read_text(_version_file(version_number)))
        )

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return _version_file(1) in self.folder

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the current version's notes."""
        return self.version().notes.get(name, default)

    def create(self, schema: StructType | str | None = None, **notes: Any) -> None:
        """Create an empty table with the given or declared schema if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(Version(), [], schema or self.schema, notes)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the current version. Later writes don't affect it."""
        version = self.version(version_number)
        return self._scan(version, version.folders)

    def appended_between(
        self, start_version: int, end_version: int
    ) -> DataFrame | None:
        """Return the rows appended between two versions, or None if data was rewritten."""
        version = self.version(end_version)
        added = version.folders_since(self.version(start_version))
        return None if added is None else self._scan(version, added)

    def replace(
        self, rows: DataFrame, *partition_by: str, gather: bool = True, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows``, partitioned by the ``partition_by`` columns.

        Set ``gather=False`` to skip the shuffle if the rows are already clustered by partition.
        """
        base = Version(self.version().number, notes=notes)
        rows = self._conform(rows)
        folders = self._store(rows, base, *partition_by, gather=gather)
        self._commit(base, folders, rows.schema, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` without rewriting existing data. Thread-safe on a shared instance."""
        current = self.version()
        rows = self._conform(rows, current)
        new_folders = self._store(rows, current)
        with self._appending:
            current = self.version()
            self._commit(current, current.folders + new_folders, rows.schema, notes)

    def compact(self) -> None:
        """Compact the small files left by appends and upserts, preserving rows and notes."""
        current = self.version()
        folder_counts = Counter(map(_parse_partition_value, current.folders))
        unchanged = (
            []
            if current.replaced
            else [
                f
                for f in current.folders
                if folder_counts[_parse_partition_value(f)] == 1
            ]
        )
        if to_compact := sorted(set(current.folders) - set(unchanged)):
            rows = self._scan(current, to_compact)
            base = dataclasses.replace(current, replaced=[])
            self._commit(base, unchanged + self._store(rows, current), rows.schema, {})

    def unused_folders(self) -> list[str]:
        """List data folders that neither the current nor the pinned version references.

        These are left behind by earlier versions and failed writes.
        """
        active_versions = self.version(), self.version(self.pin())
        used = {
            name.split("/")[0]
            for v in active_versions
            for name in v.folders + v.replaced
        }
        return [
            self.folder / name
            for name in self.folder.names("rows-*")
            if name not in used
        ]

    def select_statement(self, version_number: int | None = None) -> str:
        """Build a view's SELECT statement for the given version, defaulting to the current one."""

        def to_parquet_source(folders: list[str]) -> str:
            pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
            return f"parquet.`{self.folder / pattern}`"

        version = self.version(version_number)
        fields = StructType.fromJson(version.schema).fields
        if not version.folders:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in fields
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        source = to_parquet_source(version.folders)
        if version.replaced:
            source += f" ANTI JOIN {to_parquet_source(version.replaced)} ON {_replaced_condition(version)}"
        return f"SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM {source}"

    def _last_number(self) -> int:
        """Find the latest version number by exponential search.

        This avoids listing the version files, since streaming jobs add one per micro-batch.
        """

        def is_missing(version_number: int) -> bool:
            return _version_file(version_number) not in self.folder

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        schema = StructType.fromJson(version.schema)
        if not version.replaced:
            return self._files(schema, folders)
        rows = self._files(schema.add(_WRITTEN_IN, "long"), folders)
        keys = self._replaced_keys(version, version.replaced)
        # Spark broadcasts the tombstones while they are small, and otherwise splits skewed partitions.
        return rows.join(keys, expr(_replaced_condition(version)), "left_anti").drop(
            _WRITTEN_IN
        )

    def _replaced_keys(self, version: Version, folders: list[str]) -> DataFrame:
        empty_df = self._files(StructType.fromJson(version.schema), [])
        empty_tombstones = _to_tombstones(
            empty_df.selectExpr(*version.notes["key"]), version
        )
        return self._files(empty_tombstones.schema, folders)

    def _files(
        self, schema: StructType, folders: list[str], **options: Any
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*(self.folder / name for name in folders))

    def _conform(self, rows: DataFrame, version: Version = Version()) -> DataFrame:
        schema = self.schema or (version.schema and StructType.fromJson(version.schema))
        if not schema:
            return rows
        expected = {column.name: column.dataType.simpleString() for column in schema}
        if dict(rows.dtypes) != expected:
            raise TypeError(
                f"{self.folder.path} holds {expected}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected)

    def _store(
        self, rows: DataFrame, base: Version, *partition_by: str, gather: bool = True
    ) -> list[str]:
        """Write the next version's rows using the layout of ``base`` and return the new folders."""
        if "key" in base.notes:
            rows = rows.withColumn(_WRITTEN_IN, lit(base.number + 1).cast("bigint"))
        if "part_expression" in base.notes:
            new_folder = self._write(
                _with_partition_column(rows, base), "part", gather=gather
            )
            return [
                f"{new_folder}/{name}"
                for name in self.folder.names(f"{new_folder}/part=*")
            ]
        new_folder = self._write(rows, *partition_by, gather=gather)
        # An empty partitioned write produces no file from which a view could infer its schema.
        return [new_folder] if self.folder.names(f"{new_folder}/[!_.]*") else []

    def _write(self, rows: DataFrame, *partition_by: str, gather: bool = True) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        if partition_by and gather:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by)
        writer.parquet(self.folder / name, compression="zstd")
        return name

    def _commit(
        self, base: Version, folders: list[str], schema: StructType, notes: dict
    ) -> None:
        number = base.number + 1
        notes = {**base.notes, **notes}
        generation = base.generation or number
        version = Version(
            number, folders, schema.jsonValue(), notes, generation, base.replaced
        )
        self.folder.write_text(_version_file(number), json.dumps(asdict(version)))


class PartitionedTable(Table):
    """A partitioned table that lets jobs read and rewrite only the partitions they need.

    Each row's partition value comes from ``part_expression``, a SQL expression passed to ``load``
    or ``create`` and stored with the table. Use simple, low-cardinality values such as months.
    """

    def load(
        self, rows: DataFrame, part_expression: str, gather: bool = True, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows``, partitioned by ``part_expression``.

        With ``gather=False`` there is no shuffle, and every task writes a file to every partition.
        This suits tables with very few partitions.
        """
        base = Version(
            self.version().number, notes={"part_expression": part_expression}
        )
        rows = self._conform(rows)
        self._commit(base, self._store(rows, base, gather=gather), rows.schema, notes)

    def exchange(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        gather: bool = True,
        **notes: Any,
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``, which may belong to any partition."""
        current = self.version()
        rows = self._conform(rows, current)
        unchanged = [
            name
            for name in current.folders
            if _parse_partition_value(name) not in partitions
        ]
        self._commit(
            current,
            unchanged + self._store(rows, current, gather=gather),
            rows.schema,
            notes,
        )

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of the current version without listing files in the others."""
        current = self.version()
        return self._scan(
            current,
            [
                name
                for name in current.folders
                if _parse_partition_value(name) in partitions
            ],
        )

    def read_labelled(self, version_number: int | None = None) -> DataFrame:
        """Read a version with its ``part`` column. Filtering on it enables partition pruning."""
        version = self.version(version_number)
        schema = StructType.fromJson(version.schema).add("part", "string")
        options = {"basePath": self.folder.path, "ignoreInvalidPartitionPaths": True}
        return self._files(schema, version.folders, **options)

    def parts_changed_since(self, version_number: int) -> set[str]:
        """Return the values of the partitions that changed since the given version."""
        return set(
            map(
                _parse_partition_value,
                set(self.version(version_number).folders) ^ set(self.version().folders),
            )
        )


class KeyedTable(Table):
    """A merge-on-read table, where upserts write only new rows and tombstones for replaced keys.

    ``key`` is a list of SQL expressions over the columns, passed to ``load`` or ``create``. Keys
    need not be unique and are compared with null-safe equality. Reads filter out replaced rows
    with an anti join until compaction removes them.
    """

    def load(self, rows: DataFrame, key: Sequence[str], **notes: Any) -> None:
        """Overwrite the table with ``rows`` and set its merge key."""
        self.replace(rows, key=list(key), **notes)

    def upsert(self, keys: DataFrame, rows: DataFrame, **notes: Any) -> None:
        """Delete all rows matching ``keys`` and insert ``rows``.

        The columns of ``keys`` must be in the same order as the table's key.
        """
        if len(self.version().replaced) >= _UPSERTS_BETWEEN_COMPACTIONS:
            self.compact()
        current = self.version()
        rows = self._conform(rows, current)
        tombstones = [*current.replaced, self._write(_to_tombstones(keys, current))]
        folders = current.folders + self._store(rows, current)
        self._commit(
            dataclasses.replace(current, replaced=tombstones),
            folders,
            rows.schema,
            notes,
        )

    def compact_if_costly(self) -> None:
        """Compact if tombstones exceed the broadcast threshold, to avoid shuffling on every read."""
        current = self.version()
        if current.replaced:
            _, size_bytes = estimate_table_size(
                self._replaced_keys(current, current.replaced)
            )
            if size_bytes > get_broadcast_threshold(self.spark):
                self.compact()

    def changes_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the ``(deleted, inserted)`` rows between the given version and the current one.

        After a compaction, all old rows are reported as deleted and all current rows as inserted.
        """
        base = self.version(version_number)
        current = self.version()
        base_df = self._scan(base, base.folders)
        added = current.folders_since(base)
        if added is None:
            return base_df, self._scan(current, current.folders)
        keys = self._replaced_keys(current, current.replaced[len(base.replaced) :])
        return base_df.join(
            keys, expr(_key_match_condition(current)), "semi"
        ), self._scan(current, added)


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _with_partition_column(rows: DataFrame, version: Version) -> DataFrame:
    partition_value = expr(version.notes["part_expression"]).cast("string")
    return rows.withColumn("part", coalesce(partition_value, lit(NULL_PARTITION)))


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/part=")[2]


def _to_tombstones(keys: DataFrame, base: Version) -> DataFrame:
    renamed_keys = keys.toDF(*(f"dwh_key_{i}" for i in range(len(keys.columns))))
    return renamed_keys.withColumn(_REPLACED_IN, lit(base.number + 1).cast("bigint"))


def _key_match_condition(version: Version) -> str:
    return " AND ".join(
        f"{key} <=> dwh_key_{i}" for i, key in enumerate(version.notes["key"])
    )


def _replaced_condition(version: Version) -> str:
    return f"{_key_match_condition(version)} AND {_REPLACED_IN} > {_WRITTEN_IN}"
