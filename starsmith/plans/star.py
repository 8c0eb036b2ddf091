"""The star schema (gold layer): the sales fact table and the customer and product dimensions.

Reports request columns from a ``Star``, which handles the joins, so the same report runs against
either a published star or one derived on the fly.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from starsmith.functions.dates import month_label, month_start
from starsmith.functions.parsing import as_column
from starsmith.operators.lookup import Partitioner, LookupTable, lookup
from starsmith.operators.staging import materialize, repeat_rows
from starsmith.plans.dimensions import DIMENSIONS, PRODUCT, Dimension
from starsmith.schemas import CLEANSED, FACT_SALES, GOLD, PRODUCTS, SALES
from starsmith.session import (
    ROWS_PER_TASK,
    run_in_parallel,
    get_shuffle_partitions,
    estimate_task_count,
)
from starsmith.storage.table import NULL_PARTITION
from starsmith.storage.warehouse import Warehouse

FACT_COLUMNS = tuple(GOLD[FACT_SALES].names)
BY_ORDER_MONTH = "substring(CAST(order_date AS STRING), 1, 7)"
# Fact table metadata keys: join key case sensitivity, and monthly checksums of the source lines.
IGNORE_CASE = "ignore_case"
SALES_CHECKSUMS = "sales_checksums"
# Metadata key for the sales table version that those checksums were computed from, if known.
SALES_VERSION = "sales_version"

# Order lines with a ``lot`` partition key, and the partition count; or None if none is suitable.
_Partitioning = tuple[DataFrame, int] | None

_ORDER_BUCKETS = 1024
_LARGEST_BUCKET = 4 * ROWS_PER_TASK
# The fraction of ROWS_PER_TASK above which a hash partition is considered skewed and is split.
_SKEW_THRESHOLD = 0.5
_FACT_COLUMN_RENAMES = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}
_WIDE_ATTRIBUTES = (
    *("customer_id", "country", "gender", "marital_status", "birthdate"),
    *("product_number", "category", "sub_category", "product_line", "product_cost"),
)


@dataclass(frozen=True)
class DimensionJoin:
    """A prepared join on ``column`` that adds a dimension's ``attributes`` to order lines."""

    column: str
    attributes: Sequence[str]
    table: LookupTable
    how: str


class Star(ABC):
    """The query interface for reports, whether the star is published or derived on the fly."""

    ignore_case: bool

    def __init__(self, spark: SparkSession):
        self._spark = spark

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the ``CUSTOMER`` or ``PRODUCT`` dimension table."""

    def lines(
        self,
        *columns: str,
        linked_to: Collection[Dimension] = (),
        lots_by: Column | str | None = None,
    ) -> DataFrame:
        """Return the requested fact and dimension columns at the fact table's grain.

        ``month``, the first day of the order month, is also available. Request only the columns you
        need, as they determine the joins. Dimensions in ``linked_to`` are inner-joined, so
        unmatched rows are dropped.

        ``lots_by`` is an order line expression that the caller will group by. If it avoids shuffles
        for large dimensions, the lines are repartitioned by it and joined in place. The result then
        also has ``lot`` (the partition ID) and ``is_split`` (whether a group may span partitions).
        """
        joins = self._links(columns, linked_to)
        lines = self._order_lines()
        if lots_by is not None and joins and not linked_to:
            assign_partitions = partial(
                self._keyed_lots, lots_by, ["order_number", joins[0].column]
            )
            joined_df = _join_dimensions_partitioned(
                joins, lines, DataFrame.repartitionById, assign_partitions
            )
            if joined_df is not None:
                return joined_df.select(*columns, "lot", "is_split")
        return _join_dimensions(joins, lines).select(*columns)

    def totals(
        self, *by: str, linked_to: Collection[Dimension] = (), **measures: Column | str
    ) -> DataFrame:
        """Sum ``measures`` (fact table expressions), grouped by any columns ``lines`` accepts.

        If a dimension is too large to broadcast, the lines are pre-aggregated by join key before
        joining the dimension with the most attributes, to avoid shuffling those with every line.
        """

        def sum_measures(df: DataFrame, group_columns: Iterable[str]) -> DataFrame:
            return df.groupBy(*group_columns).agg(
                *(F.sum(name).alias(name) for name in measures)
            )

        joins = self._links(by, linked_to)
        lines = self._order_lines().withColumns(
            {n: as_column(m) for n, m in measures.items()}
        )
        if not all(join.table.is_small for join in joins):
            last_join = max(
                joins, key=lambda join: (len(join.attributes), not join.table.is_small)
            )
            lines = _join_dimensions(
                [join for join in joins if join is not last_join], lines
            )
            other_keys = (
                name
                for name in by
                if name not in (last_join.column, *last_join.attributes)
            )
            lines, joins = materialize(
                sum_measures(lines, [last_join.column, *other_keys])
            ), [last_join]
        return sum_measures(_join_dimensions(joins, lines), by)

    def fact(self, by_month: bool = False, by_product: bool = False) -> DataFrame:
        """Return the sales fact table.

        With ``by_month``, each partition holds few months, ready for a write partitioned by month.
        Under ``allow_subset_co_partitioning``, this shuffles the lines once regardless of dimension
        size. With ``by_product`` instead, the rows may be partitioned by product; see ``lines``.
        """
        if by_month:
            return self._lines_by_month(*FACT_COLUMNS)
        partition_key = (
            PRODUCT.comparable(PRODUCT.sales_key, self.ignore_case)
            if by_product
            else None
        )
        return self.lines(*FACT_COLUMNS, lots_by=partition_key)

    def line_count(self) -> int:
        """Return the number of order lines before any join, for sizing partitions."""
        return self._line_count

    def fact_of_orders(self, orders_df: DataFrame) -> DataFrame:
        """Return fact rows for the materialized ``order_number`` values, filtering before joins."""
        lines = materialize(
            lookup(self._order_lines(), orders_df, "order_number", "left_semi")
        )
        return _join_dimensions(self._links(FACT_COLUMNS, linked_to=()), lines).select(
            *FACT_COLUMNS
        )

    def wide(self, by_month: bool = False) -> DataFrame:
        """Return ``fact`` denormalized with the order month and common dimension attributes."""
        get_lines = self._lines_by_month if by_month else self._flat_lines
        return get_lines(*FACT_COLUMNS, *_WIDE_ATTRIBUTES).select(
            *FACT_COLUMNS,
            month_label("order_date").alias("order_month"),
            *_WIDE_ATTRIBUTES,
        )

    @abstractmethod
    def _order_lines(self) -> DataFrame:
        """Return the order lines before any join, using the fact table's column names."""

    @abstractmethod
    def link(
        self, dimension: Dimension, columns: Sequence[str], how: str = "left"
    ) -> DimensionJoin | None:
        """Prepare the dimension join that provides ``columns``, or return None if not needed."""

    @cached_property
    def _line_count(self) -> int:
        return self._order_lines().count()

    def _lines_by_month(self, *columns: str) -> DataFrame:
        joins = self._links(columns, linked_to=())
        lines = self._order_lines()
        joined_df = _join_dimensions_partitioned(
            joins, lines, DataFrame.repartition, _assign_monthly_partitions
        )
        if joined_df is None:
            joined_df = (
                _join_dimensions(joins, lines)
                .select(*columns, "month")
                .hint("rebalance", "month")
            )
        return joined_df.select(*columns)

    def _flat_lines(self, *columns: str) -> DataFrame:
        """Like ``lines``, but avoid shuffling one dimension's attributes when joining the other."""
        joins = self._links(columns, linked_to=())
        lines = self._order_lines()
        all_large = not any(join.table.is_small for join in joins)
        # The caller executes these joins later, so they can't rely on a temporary Spark config.
        partitioner = DataFrame.repartitionById
        joined_df = (
            _join_dimensions_partitioned(
                joins, lines, partitioner, _assign_monthly_partitions
            )
            if all_large
            else None
        )
        return (
            _join_dimensions(joins, lines) if joined_df is None else joined_df
        ).select(*columns)

    def _keyed_lots(
        self, key: Column | str, salt_columns: Sequence[str], lines: DataFrame
    ) -> _Partitioning:
        """Hash ``key`` into a ``lot`` partition ID, and return the lines and the partition count.

        Rows in a skewed partition are redistributed across all partitions and flagged ``is_split``.
        Partitions are sized to be a third full, for headroom. Returns None if duplicates would
        still cause skew after redistribution.
        """
        num_partitions = max(
            estimate_task_count(self._spark, 3 * self.line_count()),
            get_shuffle_partitions(self._spark),
        )
        key_partition = pmod(F.hash(key), num_partitions)
        salt_partition = pmod(F.hash(*salt_columns), num_partitions)
        candidates_df = lines.select(
            posexplode(array(key_partition, salt_partition)).alias("spread", "lot")
        )
        sizes_df = candidates_df.groupBy("spread", "lot").count()
        skewed_partitions = sizes_df.filter(
            col("count") > _SKEW_THRESHOLD * ROWS_PER_TASK
        ).collect()
        if any(row.spread for row in skewed_partitions):
            return None
        is_split = key_partition.isin([row.lot for row in skewed_partitions])
        partition_id = when(is_split, salt_partition).otherwise(key_partition)
        return (
            lines.withColumns({"lot": partition_id, "is_split": is_split}),
            num_partitions,
        )

    def _links(
        self, columns: Sequence[str], linked_to: Collection[Dimension]
    ) -> list[DimensionJoin]:
        join_builders = (
            partial(
                self.link,
                dimension,
                columns,
                "inner" if dimension in linked_to else "left",
            )
            for dimension in DIMENSIONS
        )
        return [join for join in run_in_parallel(self._spark, join_builders) if join]


class DerivedStar(Star):
    """A star derived from cleansed tables, reusing any prebuilt ``dimensions``.

    A single join per dimension handles both the key lookup and the attributes. Surrogate keys are
    generated only when requested. ``lines`` also exposes the business keys ``sls_cust_id`` and
    ``sls_prd_key``.
    """

    def __init__(
        self,
        cleansed: Mapping[str, DataFrame],
        dimensions: Mapping[str, DataFrame] | None = None,
        ignore_case: bool = False,
    ):
        super().__init__(cleansed[PRODUCTS].sparkSession)
        self._cleansed = cleansed
        self._built = dict(dimensions or {})
        self.ignore_case = ignore_case

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension.name not in self._built:
            self._built[dimension.name] = dimension.build(
                self._cleansed, self.ignore_case
            )
        return self._built[dimension.name]

    def link(
        self, dimension: Dimension, columns: Sequence[str], how: str = "left"
    ) -> DimensionJoin:
        attributes = dimension.columns_among(columns)
        is_materialized = dimension.key in attributes or dimension.name in self._built
        if is_materialized:
            dim_df = self.dimension(dimension)
        else:
            dim_df = dimension.describe(self._cleansed, self.ignore_case)
        normalize_key = partial(dimension.comparable, ignore_case=self.ignore_case)
        dim_df = dim_df.select(
            normalize_key(dimension.business_key).alias("key"), *attributes
        )
        if not attributes and how == "left":
            # This join can only fan out rows, so just the few duplicate keys are needed.
            dim_df = repeat_rows(
                materialize(dim_df.groupBy("key").count().filter("count > 1")), "count"
            )
        elif not is_materialized:
            dim_df = materialize(dim_df)
        table = LookupTable(dim_df, {"key": normalize_key(dimension.sales_key)})
        return DimensionJoin(dimension.sales_key, attributes, table, how)

    def fact_builder(self) -> Callable[[DataFrame], DataFrame]:
        """Prepare the joins once and return a function mapping cleansed sales to fact rows."""
        joins = self._links(FACT_COLUMNS, linked_to=())
        return lambda sales: _join_dimensions(
            joins, _rename_to_fact_columns(sales)
        ).select(*FACT_COLUMNS)

    def _order_lines(self) -> DataFrame:
        return _with_month(_rename_to_fact_columns(self._cleansed[SALES]))


class PublishedStar(Star):
    """A star stored in a warehouse.

    Each dimension is read at the version that the fact table was built from, so surrogate keys stay
    consistent even while a load is running or after one has failed.
    """

    def __init__(self, warehouse: Warehouse, layer: str = "gold"):
        super().__init__(warehouse.spark)
        warehouse.require(layer, *GOLD)
        self._table = partial(warehouse.partitioned_table, layer)
        self._fact_version = self._table(FACT_SALES).version()
        self.ignore_case = self._fact_version.notes.get(IGNORE_CASE, False)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._table(dimension.name).read(
            self._fact_version.notes.get(dimension.name)
        )

    def link(
        self, dimension: Dimension, columns: Sequence[str], how: str = "left"
    ) -> DimensionJoin | None:
        attributes = [
            name for name in dimension.columns_among(columns) if name != dimension.key
        ]
        if not attributes and how == "left":
            return None
        dim_df = self.dimension(dimension).select(dimension.key, *attributes)
        return DimensionJoin(
            dimension.key, attributes, LookupTable(dim_df, dimension.key), how
        )

    def _order_lines(self) -> DataFrame:
        return self._stored_fact

    @cached_property
    def _stored_fact(self) -> DataFrame:
        """The fact table. If it is partitioned by month, filters on ``month`` prune partitions."""
        fact_table = self._table(FACT_SALES)
        version = self._fact_version
        if version.notes.get("part_expression") != BY_ORDER_MONTH:
            return _with_month(fact_table.read(version.number))
        month = col("part").try_cast("date")
        return (
            fact_table.read_labelled(version.number)
            .withColumn("month", month)
            .drop("part")
        )


def fact_partition_value() -> Column:
    """Return the fact table partition value for a cleansed order line."""
    return coalesce(month_label("sls_order_dt"), lit(NULL_PARTITION))


def sales_checksums(sales: DataFrame) -> dict[str, str]:
    """Compute a checksum per fact partition by summing the hashes of its cleansed order lines."""
    row_hash = xxhash64(
        *(
            expr
            for name in CLEANSED[SALES].names
            for expr in _null_safe_hash_inputs(name)
        )
    )
    # High-precision decimals are slow, so sum the high and low 32 bits as longs within each task.
    partial_sums_df = (
        sales.select(
            "sls_order_dt", row_hash.alias("hash"), spark_partition_id().alias("task")
        )
        .groupBy("sls_order_dt", "task")
        .agg(
            F.sum(shiftright("hash", 32)).alias("high"),
            F.sum(col("hash").bitwiseAND((1 << 32) - 1)).alias("low"),
        )
    )
    checksum = F.sum(col("high").cast("decimal(20)") * (1 << 32) + col("low"))
    return dict(
        partial_sums_df.groupBy(fact_partition_value())
        .agg(checksum.cast("string"))
        .collect()
    )


def _null_safe_hash_inputs(name: str) -> tuple[Column, Column]:
    # Spark's hashes skip nulls, so (x, null) and (null, x) would collide without the null flag.
    return isnull(name), col(name)


def _join_dimensions(joins: Iterable[DimensionJoin], lines: DataFrame) -> DataFrame:
    # Joins add columns and may fan out rows, so run shuffle joins before broadcast joins.
    joined_df = lines
    for join in sorted(joins, key=lambda join: join.table.is_small):
        joined_df = join.table.join(joined_df, join.how, keys_like=lines)
    return joined_df


def _join_dimensions_partitioned(
    joins: Sequence[DimensionJoin],
    lines: DataFrame,
    partitioner: Partitioner,
    assign_partitions: Callable[[DataFrame], _Partitioning],
) -> DataFrame | None:
    """Repartition the lines and join in place; return None if this has no benefit or is skewed."""
    large_tables = [join.table for join in joins if not join.table.is_small]
    can_co_partition = large_tables and not any(
        table.has_hot_keys for table in large_tables
    )
    if not (can_co_partition and (partitioning := assign_partitions(lines))):
        return None
    lines, num_partitions = partitioning
    joined_df = partitioner(lines, num_partitions, "lot")
    for join in joins:
        joined_df = join.table.join_in_place(
            joined_df, lines, "lot", num_partitions, partitioner
        )
    return joined_df


def _assign_monthly_partitions(lines: DataFrame) -> _Partitioning:
    """Add a ``lot`` partition key, and return the lines and the partition count.

    Each key covers about one task's worth of a single month, packed from hash buckets of order
    numbers. Returns None if the input is empty or a bucket is too large for one task.
    """
    bucket_keys = {
        "_month": xxhash64("month"),
        "_bucket": pmod(F.hash("order_number"), _ORDER_BUCKETS),
    }
    lines = lines.withColumns(bucket_keys)
    running_count = F.sum("count").over(Window.partitionBy("_month").orderBy("_bucket"))
    buckets_df = (
        lines.groupBy(*bucket_keys)
        .count()
        .withColumn("lot", ceil(running_count / ROWS_PER_TASK))
    )
    buckets_df = materialize(buckets_df)
    row_count, max_bucket_size = buckets_df.select(
        F.sum("count"), F.max("count")
    ).first()
    if not row_count or max_bucket_size > _LARGEST_BUCKET:
        return None
    # Only months that span multiple partitions have buckets to broadcast.
    overflow_df = broadcast(buckets_df.filter("lot > 1").drop("count"))
    lines = lines.join(overflow_df, list(bucket_keys), "left").withColumn(
        "lot", F.hash("_month", "lot")
    )
    # With fewer partitions than spark.sql.shuffle.partitions, a join would reshuffle by its keys.
    spark = lines.sparkSession
    return lines.drop(*bucket_keys), max(
        estimate_task_count(spark, row_count), get_shuffle_partitions(spark)
    )


def _rename_to_fact_columns(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(_FACT_COLUMN_RENAMES)


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start("order_date"))
