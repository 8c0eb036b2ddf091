"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmith import schemas
from starsmith.sql_definitions import expand_macros

# Exercise large-data code paths by disabling auto-broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame; ``schema`` may be a StructType, a DDL string or an input table name."""
    if isinstance(schema, str):
        schema = schemas.INPUTS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_extracts(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write one Parquet extract per input table. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in ``data_dir``."""
    conn = duckdb.connect()
    for name in schemas.INPUTS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Expand the library's SQL macros, run the query on the extracts and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(expand_macros(query)).fetchall()


def rows_of(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, in an order that tolerates nulls and rounding errors."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row: tuple) -> list:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        return nulls_first([*exact_values, *row])

    return sorted(map(tuple, result), key=sort_key)


def nulls_first(values: Iterable) -> list[tuple]:
    """Return a sort key matching Spark's default ascending, nulls-first order."""
    return [(False, 0) if value is None else (True, value) for value in values]


def assert_same_rows(actual, expected) -> None:
    """Compare two results as multisets, allowing for rounding in floating-point columns."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match a DuckDB query on the same extracts."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def get_physical_plan(result: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()


def largest_task_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [size for _, size in result.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
