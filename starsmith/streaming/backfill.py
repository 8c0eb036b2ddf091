"""Read historical data as a stream to backfill a streaming job's tables and state."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 30
# By default, the file source ignores files modified more than a week before the newest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a folder.

    Each micro-batch reads as many whole files as fit in ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **NO_FILE_AGE_LIMIT
    )
    # The file source only accepts a single file if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
