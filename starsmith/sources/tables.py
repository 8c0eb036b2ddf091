"""Read extracts stored in a directory as ``<table>.parquet``."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starsmith import schemas


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping of table names to DataFrames, so a job only requires the tables it reads."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._names = tuple(dict.fromkeys(names))
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._open(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __or__(self, other: Mapping[str, DataFrame]) -> "Tables":
        """Merge two table mappings, with ``other`` taking precedence on duplicate names."""
        return Tables(
            [*self, *other], lambda name: (other if name in other else self)[name]
        )


def extract_path(data_dir: str, name: str) -> str:
    """Return the path to an extract's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(extract_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> Tables:
    """Return a lazy mapping of the six raw CRM and ERP tables."""
    return Tables(schemas.BRONZE, partial(read_table, spark, data_dir))


def read_changes(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = tuple(schemas.BRONZE)
) -> Tables:
    """Return the nightly change feeds for ``sources``, keyed by source table name."""
    return Tables(
        sources, lambda name: read_table(spark, data_dir, schemas.CHANGE_FEEDS[name])
    )
