"""Maintenance jobs for the tables persisted between runs: forecast history and group series."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.text import remove_suffix
from tillwatch.functions.times import BucketRule, timestamp_ntz_literal
from tillwatch.operators import history, payments, series
from tillwatch.session import cached, new_scratch_path
from tillwatch.sources.csv_folder import CsvFolder
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable
from tillwatch.sources.tables import InputTables

LOAD_MEASURES = {**payments.VOLUME_AND_COUNT_MEASURES, "last_recorded_at": F.max}
BAND_FILE_SCHEMA = """
    txn_date TIMESTAMP_NTZ, tpv_predict DOUBLE, lim_inf DOUBLE, lim_sup DOUBLE, tpv_real DOUBLE,
    floor_value DOUBLE, in_flag BOOLEAN"""


def import_band_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Initialize a forecast history from band histories stored as one ``<group>.csv`` per group.

    The columns are timestamp, prediction, both limits, actual, floor and flag. Only predictions and
    actuals are imported. For duplicate timestamps, the last line takes precedence.
    """
    raw_df = CsvFolder.newest(spark, folder).read(BAND_FILE_SCHEMA)
    indexed_df = raw_df.withColumn("row_id", F.monotonically_increasing_id()).dropna(
        subset="txn_date"
    )
    history_df = indexed_df.select(
        "row_id",
        remove_suffix("file_name", ".csv").alias("series_id"),
        "txn_date",
        *history.VALUE_COLUMNS,
        F.col("txn_date").alias("run_at"),
    )
    return TransactionalTable(spark, output).replace(history_df).read()


def compact_history(tables: InputTables, output: str) -> DataFrame:
    """Deduplicate overlapping scoring runs, keeping the last row written per group and timestamp.

    The full history is written, so ``output`` may be the input table's own folder.
    """
    compacted_df = history.compacted(tables.forecast_history)
    return (
        TransactionalTable(tables.spark, output)
        .replace(compacted_df)
        .read()
        .drop("row_id")
    )


def update_actuals(tables: InputTables, output: str) -> DataFrame:
    """Write the history with provisional actuals overwritten by recomputed payment volumes.

    The full history is written, so ``output`` may be the input table's own folder.
    """
    payments_df = payments.filter_counted_live(tables.live_payments)
    actuals_df = series.aggregate_group_volumes(
        payments_df, tables.merchants, tables.registry, BucketRule.NEAREST
    )
    updated_df = history.with_updated_actuals(
        history.compacted(tables.forecast_history), actuals_df
    )
    return (
        TransactionalTable(tables.spark, output)
        .replace(updated_df)
        .read()
        .drop("row_id", "run_at")
    )


def merge_daily_loads(
    tables: InputTables, output: str, first_day: datetime = defaults.FIRST_DAILY_LOAD
) -> DataFrame:
    """Upsert payments into the stored group series, with one load per ``recorded_at`` date.

    Everything recorded before ``first_day`` forms the initial load. A late payment updates its
    original bucket. Each load commits its last arrival as a watermark, and later runs read only
    newer payments, so nothing is double-counted and a partially loaded day is completed.
    """
    series_table = WeekPartitionedTable(tables.spark, output)
    initial_load_date = F.lit(first_day.date() - timedelta(days=1))
    payments_df = payments.filter_counted_live(tables.live_payments)
    if series_table.mark() is not None:
        payments_df = _filter_after_watermark(payments_df, *series_table.mark())
    loads_df = payments_df.withColumn(
        "load", F.greatest(F.col("recorded_at").cast("date"), initial_load_date)
    )
    last_arrival = F.max(F.struct("recorded_at", "txn_id"))
    watermarks_df = loads_df.groupBy("load").agg(
        last_arrival["recorded_at"].cast("string"), last_arrival["txn_id"]
    )

    renamed_df = loads_df.withColumnRenamed("recorded_at", "last_recorded_at")
    bucketed_df = series.assign_time_buckets(renamed_df, BucketRule.NEAREST)
    grain = ["txn_date", "load"]
    volumes_df = payments.aggregate_by_group(
        bucketed_df, tables.merchants, tables.registry, grain, LOAD_MEASURES
    )
    with cached(volumes_df):
        for load_date, *watermark in sorted(watermarks_df.collect()):
            changes_df = volumes_df.where(F.col("load") == load_date).drop("load")
            series_table.merge(
                changes_df, partial(series.added, measures=LOAD_MEASURES), watermark
            )
    return (
        series_table.read()
        if series_table.exists()
        else series_table.replace(volumes_df.drop("load")).read()
    )


def expired_versions(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """List the version folders not referenced by the last ``keep`` commits, for cleanup."""
    return spark.createDataFrame(
        zip(TransactionalTable(spark, folder).superseded(keep)), "path STRING"
    )


def compact_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row written for each group and timestamp, with its version count."""
    return compact_history(
        InputTables(spark, data_dir), new_scratch_path(spark, "history")
    )


def update_stored_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with actuals recomputed wherever payments are available."""
    return update_actuals(
        InputTables(spark, data_dir), new_scratch_path(spark, "history")
    )


def upsert_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every daily load into the stored group series and return the result."""
    return merge_daily_loads(
        InputTables(spark, data_dir), new_scratch_path(spark, "group-series")
    )


def _filter_after_watermark(
    payments_df: DataFrame, recorded_at: str, txn_id: int
) -> DataFrame:
    watermark_time = datetime.fromisoformat(recorded_at)
    is_after_watermark = (
        F.col("recorded_at") > timestamp_ntz_literal(watermark_time)
    ) | (F.col("txn_id") > txn_id)
    return payments.filter_by_recorded_at(payments_df, start=watermark_time).where(
        is_after_watermark
    )
