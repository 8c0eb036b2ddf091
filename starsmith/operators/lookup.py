"""Skew-aware joins against a lookup table of unknown size, with hot keys on either side.

The table's size is estimated first. A small table is broadcast, which avoids a shuffle. Otherwise
both sides are shuffled, and each hot key is salted into a number of buckets proportional to its
size. Adaptive query execution alone isn't enough: it can't split the right side of a left join or
a join that feeds an aggregation on the same key, and it detects skew from a task's input size
rather than its output size.

A row's salt is a hash of its values and its source partition id. Unlike a random salt, this is
deterministic: a retried task reads the same rows and assigns the same salts.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starsmith.functions.parsing import as_column
from starsmith.session import settings, get_shuffle_partitions

# Join key columns with the same name on both sides, or a mapping from each lookup table key column
# to the left-side expression it must equal.
JoinKeys = str | Sequence[str] | Mapping[str, Column | str]
# A function that repartitions a DataFrame, given a partition count and a column.
Partitioner = Callable[[DataFrame, int, str], DataFrame]
# Maps the hash of a hot key to its number of salt buckets.
_SaltCounts = dict[int, int]

_HASH_TABLE_BYTES = 64 << 20
_SALTS_PER_TASK = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_FILTERING_JOINS = ("left_semi", "left_anti")


class LookupTable:
    """A lookup table whose size is estimated once and reused across joins.

    The table is scanned for the estimate and again for each join, so materialize it first if it is
    expensive to compute. Null keys never match unless ``nulls_match`` is set. If the table has one
    row per key and a column with that key's left-side row count, pass the column as ``frequency``
    to skip the aggregation that detects hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        on: JoinKeys,
        nulls_match: bool = False,
        frequency: str | None = None,
    ):
        if not isinstance(on, Mapping):
            on = {name: name for name in ([on] if isinstance(on, str) else on)}
        self._keys = [f"_lookup_{name}" for name in on]
        self._row_keys = [as_column(expression) for expression in on.values()]
        self._nulls_match = nulls_match
        self._frequency = frequency
        self._table = table.withColumnsRenamed(dict(zip(on, self._keys)))
        if not nulls_match:
            self._table = self._table.dropna(subset=self._keys)

        self._tasks = get_shuffle_partitions(table.sparkSession)
        self.row_count, self._bytes = estimate_table_size(self._table)
        self.is_small = self._bytes <= get_broadcast_threshold(table.sparkSession)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        where: Column | None = None,
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table and drop the table's key columns from the result.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; ``where`` is an extra join
        condition. If the table is large, hot keys are detected in an extra pass over ``df``, or
        over ``keys_like``: a cheaper DataFrame with a similar key distribution.
        """
        conditions = self._conditions(where)
        if self.is_small:
            return df.join(broadcast(self._table), conditions, how).drop(*self._keys)
        if how == "left" and where is not None and self._hot_in_table:
            # A single salt bucket can't determine that a row has no match in any bucket.
            matched_df = self.join(df, "inner", where, keys_like)
            matched_left_df = matched_df.select(*df.columns).distinct()
            unmatched_df = lookup(
                df, matched_left_df, df.columns, "left_anti", nulls_match=True
            )
            return matched_df.unionByName(unmatched_df, allowMissingColumns=True)

        left_salts = self._hot_in(df if keys_like is None else keys_like)
        right_salts = {
            key: n for key, n in self._hot_in_table.items() if key not in left_salts
        }
        table = self._table
        if how in _FILTERING_JOINS and self._hot_in_table:
            table, right_salts = table.distinct(), {}
        if left_salts or right_salts:
            df, table = self._salted(df, table, left_salts, right_salts)
            conditions.append(col("_row_salt") == col("_table_salt"))
        joined_df = df.join(table.hint(self._shuffled_strategy()), conditions, how)
        if right_salts:
            joined_df = joined_df.filter(isnull("_copied") | isnotnull("_table_salt"))
        return joined_df.drop(*self._keys, "_row_salt", "_table_salt", "_copied")

    def join_in_place(
        self,
        df: DataFrame,
        source_df: DataFrame,
        bucket_col: str,
        num_partitions: int,
        partitioner: Partitioner = DataFrame.repartition,
    ) -> DataFrame:
        """Run a co-partitioned left join, sending each bucket only the table rows it needs.

        ``df`` must derive from ``partitioner(source_df, num_partitions, bucket_col)``, where
        ``bucket_col`` is non-null and determined by a row's values. With ``repartitionById``,
        ``df`` isn't reshuffled. With ``repartition``, avoiding that shuffle requires
        ``allow_subset_co_partitioning`` and ``num_partitions`` of at least the session's shuffle
        partition count. Buckets should be small and the table free of hot keys, because each task
        builds a hash table from the rows it receives.
        """
        if self.is_small:
            return self.join(df)
        key_cols = [f"_asked{name}" for name in self._keys]
        keys_df = source_df.select(bucket_col, *self._row_keys).toDF(
            "_asking_lot", *key_cols
        )
        # Collecting each key's buckets also partitions by key, so the join can reuse this shuffle.
        keys_df = keys_df.groupBy(*key_cols).agg(
            collect_set("_asking_lot").alias("_asking_lot")
        )
        on = self._equalities([col(name) for name in key_cols])
        lookup_df = keys_df.join(self._table.hint(self._shuffled_strategy()), on).drop(
            *key_cols
        )
        lookup_df = lookup_df.withColumn("_asking_lot", explode("_asking_lot"))
        lookup_df = partitioner(lookup_df, num_partitions, "_asking_lot").hint(
            "shuffle_hash"
        )
        conditions = self._conditions(col(bucket_col) == col("_asking_lot"))
        return df.join(lookup_df, conditions, "left").drop("_asking_lot", *self._keys)

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key in the table has too many rows for a single task."""
        return bool(self._hot_in_table)

    def multiply(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Run a high fan-out inner join, balancing the output across tasks."""
        conditions = self._conditions(where)
        if self.is_small:
            df = df.repartition(self._tasks, _salt_hash(df))
            table = broadcast(self._table)
        else:
            probes_df = df.groupBy(self._row_hash.alias("key")).agg(
                count("*").alias("probes")
            )
            matches_df = self._table.groupBy(self._table_hash.alias("key")).count()
            pairs_df = probes_df.join(matches_df, "key").selectExpr(
                "key", "double(probes) * count"
            )
            df, table = self._salted(
                df, self._table, find_hot_keys(pairs_df, self._tasks), {}
            )
            df = df.repartition(self._tasks, *self._row_keys, "_row_salt")
            table = table.repartition(self._tasks, *self._keys, "_table_salt").hint(
                "merge"
            )
            conditions.append(col("_row_salt") == col("_table_salt"))
        return df.join(table, conditions).drop(*self._keys, "_row_salt", "_table_salt")

    @cached_property
    def _table_hash(self) -> Column:
        return xxhash64(*self._keys)

    @cached_property
    def _row_hash(self) -> Column:
        # Cast to the table's key types, since equal numbers of different widths hash differently.
        dtypes = dict(self._table.dtypes)
        key_pairs = zip(self._row_keys, self._keys)
        return xxhash64(*(key.try_cast(dtypes[name]) for key, name in key_pairs))

    @cached_property
    def _hot_in_table(self) -> _SaltCounts:
        if self._frequency:
            return {}
        return find_hot_keys(self._table.groupBy(self._table_hash).count(), self._tasks)

    def _hot_in(self, df: DataFrame) -> _SaltCounts:
        if self._frequency:
            return find_hot_keys(
                self._table.select(self._table_hash, self._frequency), self._tasks
            )
        return find_hot_keys(df.groupBy(self._row_hash).count(), self._tasks)

    def _shuffled_strategy(self) -> str:
        """Return the join hint: shuffle hash if each table partition fits in memory, else merge.

        A hash join avoids a sort but can't spill. Either hint prevents Spark from broadcasting a
        large table that merely compresses well.
        """
        fits_in_memory = (
            self._bytes <= self._tasks * _HASH_TABLE_BYTES and not self._hot_in_table
        )
        return "shuffle_hash" if fits_in_memory else "merge"

    def _conditions(self, where: Column | None = None) -> list[Column]:
        key_conditions = self._equalities(self._row_keys)
        return key_conditions if where is None else [*key_conditions, where]

    def _equalities(self, keys: Sequence[Column]) -> list[Column]:
        return [
            key.eqNullSafe(col(name)) if self._nulls_match else key == col(name)
            for key, name in zip(keys, self._keys)
        ]

    def _salted(
        self,
        df: DataFrame,
        table: DataFrame,
        left_salts: _SaltCounts,
        right_salts: _SaltCounts,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each hot key on its skewed side and replicate its rows on the other side."""
        hot_df = _build_hot_keys_df(df.sparkSession, left_salts, right_salts)
        df = df.join(hot_df, self._row_hash == col("_hot_key"), "left")
        table = table.join(hot_df, self._table_hash == col("_hot_key"), "left")
        on_left = col("_hot_in_rows")
        replicate_left = lit(False)
        if right_salts:
            # Replicate only rows known to have a match, so unmatched replicas are safe to drop.
            right_keys_df = table.filter(~on_left).select(*self._keys).distinct()
            right_keys_df = broadcast(right_keys_df.withColumn("_copied", lit(True)))
            df = df.join(right_keys_df, self._conditions(), "left").drop(*self._keys)
            replicate_left = col("_copied")
        return (
            _with_salt(df, "_row_salt", spread=on_left, copied=replicate_left).drop(
                *hot_df.columns
            ),
            _with_salt(table, "_table_salt", spread=~on_left, copied=on_left).drop(
                *hot_df.columns
            ),
        )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    frequency: str | None = None,
) -> DataFrame:
    """Run a one-off join of ``df`` to ``table``; see ``LookupTable``."""
    return LookupTable(table, on, nulls_match, frequency).join(df, how, where)


def allow_subset_co_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which joins accept inputs co-partitioned on a subset of the join keys."""
    return settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and in-memory bytes: 8 per row and value, plus variable-width data."""
    cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    lengths = (
        f"zeroifnull(sum(octet_length(CAST({quoted(name)} AS string))))"
        for name in cols
    )
    row_count, *variable_bytes = table.selectExpr("count(*)", *lengths).first()
    return row_count, row_count * 8 * (len(table.columns) + 1) + sum(variable_bytes)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes (64 MiB if unset). Negative disables broadcasting."""
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", str(_HASH_TABLE_BYTES)
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def find_hot_keys(weights_df: DataFrame, num_tasks: int) -> _SaltCounts:
    """Return salt counts for repeated keys that exceed half of the average task load.

    ``weights_df`` holds (key, weight) rows. There are at most ``2 * num_tasks`` hot keys, which
    bounds the data collected here and broadcast later.
    """
    weights_df = weights_df.toDF("key", "weight")
    task_load = num_tasks * try_divide(
        "weight", weights_df.select(F.sum("weight")).scalar()
    )
    hot_df = weights_df.withColumn("filled", task_load).filter(
        "filled > 0.5 AND weight > 1"
    )
    num_salts = least(ceil(col("filled") * _SALTS_PER_TASK), "weight").cast("int")
    return dict(hot_df.select("key", num_salts).collect())


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _build_hot_keys_df(
    spark: SparkSession, left: _SaltCounts, right: _SaltCounts
) -> DataFrame:
    salt_counts = left | right
    columns = {
        "_hot_key": pa.array(list(salt_counts), pa.int64()),
        "_hot_pieces": pa.array(list(salt_counts.values()), pa.int32()),
        "_hot_in_rows": pa.array([key in left for key in salt_counts], pa.bool_()),
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))


def _with_salt(df: DataFrame, name: str, spread: Column, copied: Column) -> DataFrame:
    row_salt = when(spread, pmod(_salt_hash(df), "_hot_pieces")).otherwise(0)
    all_salts = sequence(lit(0), col("_hot_pieces") - 1)
    salts = when(copied, all_salts).otherwise(array(name))
    return df.withColumn(name, row_salt).withColumn(name, explode(salts))


def _salt_hash(df: DataFrame) -> Column:
    hash_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    return F.hash(spark_partition_id(), *hash_cols)
