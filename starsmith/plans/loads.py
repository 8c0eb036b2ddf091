"""Audited, restartable full refreshes of the bronze, silver and gold layers.

Each function takes the ``Load`` that it is part of. Independent tables in a layer load in parallel,
and a failure in one doesn't stop the others. A layer's catalog entries are updated to point to the
new data only after all of its tables have been written.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from starsmith.incremental.current import (
    CURRENT,
    CURRENT_SALES,
    MergedTable,
    merged_tables,
    apply_merged_tables,
)
from starsmith.operators.lookup import allow_subset_co_partitioning
from starsmith.operators.staging import union_all
from starsmith.plans.cleansing import cleanse
from starsmith.plans.dimensions import DIMENSIONS, Dimension
from starsmith.plans.quarantine import quarantine
from starsmith.plans.star import (
    BY_ORDER_MONTH,
    IGNORE_CASE,
    SALES_CHECKSUMS,
    SALES_VERSION,
    DerivedStar,
    PublishedStar,
    sales_checksums,
)
from starsmith.schemas import BRONZE, FACT_SALES, FILES, REJECTS, SALES, SILVER
from starsmith.session import in_background, run_in_parallel
from starsmith.sources.csv_feed import CsvRules, ParsedFeed, read_lines
from starsmith.sources.tables import Tables
from starsmith.storage.audit import Load
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.warehouse import LAYERS, Warehouse


def load_bronze(
    load: Load, paths: Mapping[str, str], rules: CsvRules = CsvRules()
) -> None:
    """Overwrite bronze tables from the CSV files at ``paths``: a file, directory or glob per feed.

    Malformed lines go to ``bronze.rejected_lines``; ``bronze.delivered_files`` audits each file.
    Feeds not in ``paths`` keep their existing rows, rejected lines and audit records.
    """
    warehouse = load.warehouse
    audit_builders = {REJECTS: ParsedFeed.rejects, FILES: ParsedFeed.files}

    @cache
    def parse_feed(feed: str) -> ParsedFeed:
        return ParsedFeed(read_lines(warehouse.spark.read, paths[feed]), feed, rules)

    def get_valid_rows(feed: str) -> DataFrame:
        return parse_feed(feed).rows()

    def build_audit_table(name: str) -> DataFrame:
        other_feeds = [feed for feed in BRONZE if feed not in paths]
        retained_df = (
            warehouse.table("bronze", name).read().filter(col("feed").isin(other_feeds))
        )
        return union_all(
            [retained_df, *(audit_builders[name](parse_feed(feed)) for feed in paths)]
        )

    with loading(load, "bronze", [*paths, *audit_builders]):
        _refresh_tables(
            load, "bronze", {feed: partial(get_valid_rows, feed) for feed in paths}
        )
        _refresh_tables(
            load,
            "bronze",
            {name: partial(build_audit_table, name) for name in audit_builders},
        )


def load_silver(
    load: Load,
    as_of: datetime,
    raw: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
    sources: Collection[str] = tuple(SILVER),
) -> None:
    """Overwrite the silver tables for ``sources`` from ``raw`` (default: the bronze layer).

    Incremental merge targets also reapply the files ingested since. With ``strict``, a raw value
    that doesn't fit the silver schema fails the load before any table is overwritten.
    """
    warehouse = load.warehouse
    raw = read_loaded_layer(warehouse, "bronze") if raw is None else raw
    cleansed = cleanse(raw, as_of)

    def with_load_timestamp(name: str) -> DataFrame:
        return cleansed[name].withColumn("dwh_create_date", current_timestamp())

    def refresh_merged_table(table: MergedTable) -> None:
        if table.is_started(warehouse):
            table.start(warehouse, raw)
            warehouse.publish(CURRENT, table.name)

    with loading(load, "silver", sources):
        if strict:
            quarantine(warehouse, raw, strict=True)
        _refresh_tables(
            load,
            "silver",
            {name: partial(with_load_timestamp, name) for name in sources},
        )
        targets = (table for table in merged_tables(as_of) if table.source in sources)
        run_in_parallel(
            warehouse.spark, (partial(refresh_merged_table, table) for table in targets)
        )


def load_gold(
    load: Load,
    cleansed: Mapping[str, DataFrame] | None = None,
    ignore_case: bool = False,
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> None:
    """Overwrite ``dimensions``, then the fact table, from ``cleansed`` (default: stored tables).

    The fact table takes its surrogate keys from the stored dimensions, records which versions it
    used, and is partitioned by order month. With ``ignore_case``, string join keys are matched
    case-insensitively.
    """
    warehouse, sales_version = load.warehouse, None
    if cleansed is None:
        cleansed = apply_merged_tables(
            warehouse, read_loaded_layer(warehouse, "silver")
        )
        layer = CURRENT if CURRENT_SALES.is_started(warehouse) else "silver"
        sales_version = [layer, warehouse.table(layer, SALES).version().number]

    def get_monthly_checksums() -> dict[str, str]:
        fact_metadata = warehouse.table("gold", FACT_SALES).version().notes
        if sales_version and fact_metadata.get(SALES_VERSION) == sales_version:
            return fact_metadata[SALES_CHECKSUMS]
        return (
            {}
            if load.has_completed("gold", FACT_SALES)
            else sales_checksums(cleansed[SALES])
        )

    with loading(load, "gold"), in_background(
        warehouse.spark, get_monthly_checksums
    ) as checksums:
        builders = {d.name: partial(d.build, cleansed, ignore_case) for d in dimensions}
        _refresh_tables(load, "gold", builders)
        tables = {d.name: warehouse.table("gold", d.name) for d in DIMENSIONS}
        metadata = {name: table.version().number for name, table in tables.items()}
        dim_dfs = {name: table.read(metadata[name]) for name, table in tables.items()}
        metadata |= {IGNORE_CASE: ignore_case, "part_expression": BY_ORDER_MONTH}
        metadata |= {SALES_CHECKSUMS: checksums, SALES_VERSION: sales_version}
        build_fact = partial(
            DerivedStar(cleansed, dim_dfs, ignore_case).fact, by_month=True
        )
        with allow_subset_co_partitioning(warehouse.spark):
            load.refresh("gold", FACT_SALES, build_fact, gather=False, **metadata)


def build_staging_star(cleansed: Mapping[str, DataFrame]) -> PublishedStar:
    """Write the rows that ``load_gold`` would publish to scratch storage for validation.

    Incremental loads are never merged into this star, so its fact table skips the repartition by
    month and the checksum scan.
    """
    staging = Warehouse.scratch(cleansed[SALES].sparkSession)

    def write_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        table = staging.table("gold", dimension.name)
        table.replace(dimension.build(cleansed))
        return dimension.name, table.read()

    with scratch_scope():
        dim_dfs = dict(
            run_in_parallel(
                staging.spark, (partial(write_dimension, d) for d in DIMENSIONS)
            )
        )
        staging.table("gold", FACT_SALES).replace(DerivedStar(cleansed, dim_dfs).fact())
    return PublishedStar(staging)


def reload_dimensions(
    load: Load,
    dimensions: Collection[Dimension],
    cleansed: Mapping[str, DataFrame] | None = None,
) -> None:
    """Rebuild ``dimensions`` of a published star, then its fact table to keep the keys consistent.

    Preserves the existing ``ignore_case`` setting. Also rebuilds any dimension that a failed load
    left at a newer version than the fact table references.
    """
    warehouse = load.warehouse
    warehouse.require("gold", FACT_SALES)
    fact_metadata = warehouse.table("gold", FACT_SALES).version().notes

    def is_out_of_sync(dimension: Dimension) -> bool:
        return (
            warehouse.table("gold", dimension.name).version().number
            != fact_metadata[dimension.name]
        )

    to_rebuild = [d for d in DIMENSIONS if d in dimensions or is_out_of_sync(d)]
    load_gold(load, cleansed, fact_metadata.get(IGNORE_CASE, False), to_rebuild)


def refresh_source(
    warehouse: Warehouse,
    source: str,
    df_or_path: DataFrame | str,
    as_of: datetime,
    rules: CsvRules = CsvRules(),
) -> Load:
    """Reload one source from a raw DataFrame or a CSV path, and rebuild its downstream tables.

    No other table is rewritten. Readers see the previous star until the new fact table is written.
    """
    load = Load(warehouse, job="source_refresh")
    raw = None
    if isinstance(df_or_path, str):
        load_bronze(load, {source: df_or_path}, rules)
    elif warehouse.has_layer("bronze"):
        with loading(load, "bronze", [source]):
            load.refresh("bronze", source, lambda: df_or_path)
    else:
        raw = {source: df_or_path}
    load_silver(load, as_of, raw, sources=[source])
    reload_dimensions(load, [d for d in DIMENSIONS if source in d.sources])
    return load


def load_from_raw(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: datetime,
    resume: bool = False,
) -> Load:
    """Load silver and gold from external raw tables.

    With ``resume``, only the tables that the latest load didn't complete are built.
    """
    load = Load(warehouse, resume)
    load_silver(load, as_of, raw)
    load_gold(load)
    return load


def read_loaded_layer(warehouse: Warehouse, layer: str) -> Tables:
    """Read the tables of a layer, all of which must have been loaded."""
    tables = warehouse.read_layer(layer)
    warehouse.require(layer, *tables)
    return tables


@contextmanager
def loading(
    load: Load, layer: str, names: Iterable[str] | None = None
) -> Iterator[None]:
    """Audit the load of a layer or a subset of its tables, and publish them on success."""
    warehouse, names = load.warehouse, set(names or LAYERS[layer])
    with load.step(layer), scratch_scope():
        warehouse.create_layer(layer, names)
        yield
        run_in_parallel(
            warehouse.spark, (partial(warehouse.publish, layer, name) for name in names)
        )


def _refresh_tables(
    load: Load, layer: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    refreshes = (
        partial(load.refresh, layer, name, build) for name, build in builders.items()
    )
    run_in_parallel(load.warehouse.spark, refreshes)
