"""Backfill and refresh jobs that apply the same rules used to train the models.

Both jobs maintain three tables in one output folder: ``series``, ``bands`` and ``unscored``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import defaults
from tillwatch.forecasting.serving import GroupModels, compute_bands_by_training_rules
from tillwatch.functions.times import (
    in_period,
    timestamp_ntz_literal,
    get_open_bucket_start,
)
from tillwatch.operators import payments, registry, series
from tillwatch.session import run_concurrently, new_scratch_path
from tillwatch.sources.stored import TransactionalTable, WeekPartitionedTable
from tillwatch.sources.tables import InputTables


def write_group_series(
    tables: InputTables,
    output: str,
    start: datetime = defaults.BACKFILL_START,
    recorded_before: datetime | None = None,
) -> DataFrame:
    """Write each group's series since ``start``, optionally as of ``recorded_before``."""
    recorded_df = payments.filter_by_recorded_at(
        tables.live_payments, end=recorded_before
    )
    payments_df = payments.filter_counted_live(recorded_df, start)
    volumes_df = series.aggregate_group_volumes(
        payments_df, tables.merchants, tables.registry
    )
    return (
        WeekPartitionedTable(tables.spark, f"{output}/series")
        .replace(volumes_df)
        .read()
    )


def consistent_backfill(
    tables: InputTables, output: str, start: datetime = defaults.BACKFILL_START
) -> DataFrame:
    """Rebuild the series and band history since ``start`` using the training rules."""
    models = GroupModels.for_training_rules(tables)
    series_df = write_group_series(tables, output, start)
    return _write_bands(
        compute_bands_by_training_rules(series_df, models), series_df, models, output
    )


def consistent_refresh(
    tables: InputTables, output: str, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Rebuild and rescore the last three days of the stored series, and re-flag all rows.

    The window starts on a bucket boundary, so only the buckets still open at ``clock`` are
    incomplete, and they are marked ``is_partial``. Earlier lags come from the stored series, and
    earlier forecasts from the stored bands, unless the group's model or scaler has changed.
    """
    spark = tables.spark
    models = GroupModels.for_training_rules(tables)
    cutoff = get_open_bucket_start(clock - defaults.REFRESH_WINDOW)
    open_bucket_start = get_open_bucket_start(clock)
    recent_payments_df = payments.filter_counted_live(tables.live_payments, cutoff)
    rebuilt_df = series.with_placeholders(
        series.aggregate_group_volumes(
            recent_payments_df, tables.merchants, tables.registry
        ),
        registry.get_distinct_groups(tables.registry),
        timestamp_ntz_literal(open_bucket_start),
    )
    series_table = WeekPartitionedTable(spark, f"{output}/series")
    series_df = series_table.replace_since(
        cutoff, rebuilt_df.drop("is_placeholder")
    ).read()

    bands_table = TransactionalTable(spark, f"{output}/bands")
    previous_bands_df = (
        bands_table.read().where(in_period(None, cutoff))
        if bands_table.exists()
        else None
    )
    bands_df = compute_bands_by_training_rules(series_df, models, previous_bands_df)
    bands_with_partial_df = bands_df.withColumn(
        "is_partial", in_period(open_bucket_start)
    )
    return _write_bands(bands_with_partial_df, series_df, models, output)


def backfill_bands_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new band history using floored bucket times, training lags and the saved scalers."""
    return consistent_backfill(
        InputTables(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def refresh_anomalies_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series as of the last run, refresh it by the training rules and return the bands."""
    tables = InputTables(spark, data_dir)
    output = new_scratch_path(spark, "refresh")
    write_group_series(tables, output, recorded_before=defaults.LAST_RUN)
    return consistent_refresh(tables, output)


def _write_bands(
    bands_df: DataFrame, series_df: DataFrame, models: GroupModels, output: str
) -> DataFrame:
    spark = bands_df.sparkSession
    bands_table, _ = run_concurrently(
        spark,
        lambda: TransactionalTable(spark, f"{output}/bands").replace(bands_df),
        lambda: TransactionalTable(spark, f"{output}/unscored").replace(
            models.unscored(series_df)
        ),
    )
    return bands_table.read().drop("made_by")
