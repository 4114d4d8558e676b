"""Streaming reads of raw extract folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.raw import apply_null_tokens


def raw_stream(spark: SparkSession, folder: str, schema: StructType,
               files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of one raw table as a stream, oldest file first.

    Missing-value markers become null, as in batch reads.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return apply_null_tokens(reader.parquet(folder))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
