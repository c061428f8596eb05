"""Helpers for reading the payment stream and starting ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.tables import SCHEMAS


def read_payment_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream live payments from Parquet files, which arrive in the order they were recorded."""
    reader = spark.readStream.schema(SCHEMAS["live_payments"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch(df, batch_id)`` with each batch's new or updated rows."""
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()
