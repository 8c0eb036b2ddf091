"""Warehouse layout (one folder per layer, one subfolder per table) and catalog registration."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from starsmith import schemas
from starsmith.sources.tables import Tables
from starsmith.storage.files import Folder
from starsmith.storage.scratch import ScratchFolder
from starsmith.storage.table import KeyedTable, PartitionedTable, Table

LAYERS = {
    "bronze": schemas.BRONZE | schemas.DELIVERY_AUDIT_SCHEMAS,
    "silver": schemas.SILVER,
    "gold": schemas.GOLD,
}

# Metadata key marking a table that has been created but not yet loaded.
_AWAITS_LOAD = "awaits_load"


class IncompleteLayerError(RuntimeError):
    """Raised when a layer is read before all of its tables have been loaded."""


class Warehouse:
    """Tables under ``location``, published in the catalog as ``<prefix><layer>.<table>``.

    Each dimension is pinned to the version its layer's fact table was built against. Reads,
    catalog views and retention all respect that pin.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse, with a catalog prefix to avoid name collisions."""
        return cls(spark, ScratchFolder(spark, "warehouse").path, prefix="scratch_")

    def table(self, layer: str, name: str) -> Table:
        """Open a table, enforcing its declared schema if it has one."""
        return self._open(Table, layer, name)

    def partitioned_table(self, layer: str, name: str) -> PartitionedTable:
        """Open a table that is updated by overwriting partitions."""
        return self._open(PartitionedTable, layer, name)

    def keyed_table(self, layer: str, name: str) -> KeyedTable:
        """Open a table that is updated by upserting on its key."""
        return self._open(KeyedTable, layer, name)

    def stored_tables(self) -> Iterator[tuple[str, str]]:
        """Yield ``(layer, name)`` for every existing table."""
        for layer in self.folder.names("[!_.]*"):
            names = self.folder.names(f"{layer}/*")
            yield from (
                (layer, name) for name in names if self.table(layer, name).exists()
            )

    def create_layer(
        self, layer: str, names: Iterable[str] | None = None, awaits_load: bool = True
    ) -> None:
        """Create a layer with some or all of its declared tables, skipping any that exist.

        With ``awaits_load``, a new table is treated as not loaded until its first overwrite.
        """
        self._create_schema(layer)
        for name in names or LAYERS[layer]:
            self.table(layer, name).create(
                **({_AWAITS_LOAD: True} if awaits_load else {})
            )

    def is_loaded(self, layer: str, name: str) -> bool:
        """Return whether a table has been loaded, even if the load produced no rows."""
        version = self.table(layer, name).version()
        return version.number > 0 and _AWAITS_LOAD not in version.notes

    def has_layer(self, layer: str) -> bool:
        """Return whether a layer exists. Raise if it does but its initial load never finished."""
        tables_exist = all(
            self.table(layer, name).exists() for name in _list_business_tables(layer)
        )
        if tables_exist:
            self.require(layer, *_list_business_tables(layer))
        return tables_exist

    def require(self, layer: str, *names: str) -> None:
        """Raise ``IncompleteLayerError`` unless all of the given tables are loaded."""
        if missing := [
            f"{layer}.{name}" for name in names if not self.is_loaded(layer, name)
        ]:
            raise IncompleteLayerError(
                f"{self.folder.path} has no load of {', '.join(missing)}"
            )

    def read_layer(self, layer: str) -> Tables:
        """Return a layer's business tables, keyed by name."""

        def read_pinned(name: str) -> DataFrame:
            table = self.table(layer, name)
            return table.read(table.pin())

        return Tables(_list_business_tables(layer), read_pinned)

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, publish it and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        self.publish(layer, name)
        return table.read()

    def publish(self, layer: str, name: str) -> None:
        """Point the table's catalog view at its pinned version, or the current one if unpinned."""
        table = self.table(layer, name)
        view = f"`{self.prefix}{layer}`.`{name}`"
        self._create_schema(layer)
        # CREATE OR REPLACE drops the old view first, so a concurrent reader could find it missing.
        ddl = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{ddl} {view} AS {table.select_statement(table.pin())}")

    def publish_all(self) -> None:
        """Publish every loaded table, for sessions where they are not yet in the catalog."""
        for layer, name in self.stored_tables():
            if self.is_loaded(layer, name):
                self.publish(layer, name)

    def _open[T: Table](self, table_cls: type[T], layer: str, name: str) -> T:
        def get_pinned_version() -> int | None:
            is_dimension = name in (schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCTS)
            return (
                self.table(layer, schemas.FACT_SALES).note(name)
                if is_dimension
                else None
            )

        return table_cls(
            self.spark,
            self.folder / f"{layer}/{name}",
            _get_layer_schemas(layer).get(name),
            get_pinned_version,
        )

    def _create_schema(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.prefix}{layer}` LOCATION :location",
            {"location": self.folder / layer},
        )


def _get_layer_schemas(layer: str) -> dict:
    return LAYERS.get(layer, {})


def _list_business_tables(layer: str) -> list[str]:
    return [
        name
        for name in _get_layer_schemas(layer)
        if name not in schemas.DELIVERY_AUDIT_SCHEMAS
    ]
