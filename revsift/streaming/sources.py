"""Reading collections as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revsift.sources.collections import REVIEW_SCHEMA


def review_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = REVIEW_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files under ``path`` as a stream of stored rows, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Drops rows whose ``_id`` already arrived, however long ago.

    There is no watermark, so nothing is dropped for being late. The state holds one id for
    each document ever seen; keep it in the RocksDB state store on large streams.
    """
    return stream.dropDuplicates(["_id"])


def run(query_builder, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer with its checkpoint; with ``available_now`` it processes what
    has arrived and stops."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
