"""DataFrame utilities shared by the operators: reading, staging and deduplicating documents."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnotnull, lit, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from starsmith.llm.batches import rows_to_batches
from starsmith.operators.lookup import quoted
from starsmith.operators.staging import materialize_result
from starsmith.session import settings
from starsmith.sources.tables import extract_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(extract_path(data_dir, name))


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which can be as large as the corpus."""
    return stage_result(df.sparkSession, lambda: df)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and clean up any intermediate data it staged."""
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, job)


def map_partitions_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it must yield rows matching ``schema``."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches), schema),
        from_arrow_schema(schema),
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as ``bigint`` and ``text`` with nulls replaced by empty strings."""
    return documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out by id checksum. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the lexicographically greatest text for each id.

    The duplicate check reads only ids, so texts are not shuffled if the ids are already unique.
    """
    non_null_df = documents.where(isnotnull("doc_id"))
    if not non_null_df.groupBy("doc_id").count().where("count > 1").count():
        return non_null_df
    row = max_by(struct(*map(quoted, documents.columns)), null_to_empty("text"))
    return non_null_df.groupBy("doc_id").agg(row.alias("row")).select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
