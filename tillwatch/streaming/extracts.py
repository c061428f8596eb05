"""Exactly-once ingestion of the groups' extract files from a landing folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import extracts
from tillwatch.operators.joins import aggregate_measures
from tillwatch.session import cached, run_concurrently
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.stored import TransactionalTable
from tillwatch.streaming import runs


def watch_extracts(
    spark: SparkSession,
    folder: str,
    output: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming extracts to ``payments``, ``quarantine`` and ``log``, and return the log.

    Files must appear atomically, for example by being renamed into place. The call blocks until
    the stream terminates, because it periodically exposes the hidden files that Spark's file
    listing skips.
    """
    payments_table, quarantine_table, log_table = (
        TransactionalTable(spark, f"{output}/{name}")
        for name in ("payments", "quarantine", "log")
    )

    def process_batch(lines: DataFrame, batch_id: int | None) -> None:
        with cached(lines):
            run_concurrently(
                spark,
                lambda: payments_table.append(
                    extracts.get_group_payments(lines), batch_id
                ),
                lambda: quarantine_table.append(
                    extracts.filter_malformed_lines(lines), batch_id
                ),
                lambda: log_table.append(extracts.build_load_log(lines), batch_id),
            )

    source = CsvFolder(spark, folder, extracts.EXTRACT_SUFFIX)
    lines, expose_hidden_files = source.watch(f"{output}/copies", files_per_batch)
    query = runs.start(extracts.parse_lines(lines), process_batch, output, every)
    while every is not None and not query.awaitTermination(every.total_seconds()):
        expose_hidden_files()
    query.awaitTermination()

    if not log_table.exists():
        process_batch(
            extracts.parse_lines(spark.createDataFrame([], lines.schema)), None
        )
    return aggregate_measures(log_table.read(), ["file_name"], extracts.LOG_MEASURES)
