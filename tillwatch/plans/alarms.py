"""The dashboard feed and alarm reports, all built from the stored forecast history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.times import BucketRule, in_period
from tillwatch.operators import alarms, bands, history, payments, registry, series
from tillwatch.operators.series import SERIES_KEY
from tillwatch.session import new_scratch_path
from tillwatch.sources.stored import WeekPartitionedTable
from tillwatch.sources.tables import InputTables


def build_banded_history(tables: InputTables) -> DataFrame:
    """Return the current rows of the forecast history with their band limits and flags."""
    return bands.with_bands(history.get_current_forecasts(tables.forecast_history))


def publish_feed(
    tables: InputTables,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Publish the actual, prediction, limits and colour per group and bucket in ``[start, end)``.

    Limits are always computed from a group's full history, so the range never affects row values.
    """
    feed = alarms.feed(build_banded_history(tables)).where(in_period(start, end))
    return WeekPartitionedTable(tables.spark, output).replace(feed).read()


def publish_alarm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard feed for the full history to a scratch directory."""
    return publish_feed(
        InputTables(spark, data_dir), new_scratch_path(spark, "alarm-feed")
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's buckets that are in band, out of band, and clamped to the floor."""
    return bands.compute_coverage(
        build_banded_history(InputTables(spark, data_dir)), "series_id"
    )


def band_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's coverage at several band widths, for tuning the width."""
    forecasts = history.get_current_forecasts(
        InputTables(spark, data_dir).forecast_history
    )
    return alarms.compute_coverage_by_width(forecasts)


def calibrated_band_widths(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Calibrate each group's band width to a 10% alarm rate and test it on the last two weeks."""
    forecasts = history.compacted(InputTables(spark, data_dir).forecast_history)
    return alarms.calibrate_band_widths(forecasts, clock - timedelta(weeks=2))


def nonpositive_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets with a non-positive lower limit, where a drop to zero raises no low alarm."""
    nonpositive_buckets = build_banded_history(InputTables(spark, data_dir)).where(
        F.col("lim_inf") <= 0
    )
    return nonpositive_buckets.select(
        *SERIES_KEY, "tpv_predict", "lim_inf", "lim_sup", "tpv_real", "in_flag"
    )


def past_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands from the trailing three days of errors, so later runs never change old flags."""
    forecasts = history.get_complete_forecasts(
        InputTables(spark, data_dir).forecast_history
    )
    banded = bands.with_error_bands(forecasts)
    return banded.select(*forecasts.columns, "n_past", "lim_inf", "lim_sup", "in_flag")


def latest_group_status(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Return each registered group's latest status and alarm count for the last three days."""
    tables = InputTables(spark, data_dir)
    groups = registry.get_distinct_groups(tables.registry)
    return alarms.get_latest_status(
        build_banded_history(tables), groups, clock - defaults.REFRESH_WINDOW
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alarm buckets into episodes, so that operators see one alarm per event."""
    return alarms.find_alarm_episodes(
        build_banded_history(InputTables(spark, data_dir))
    )


def alarm_rate_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's alarm rate by weekday and hour to reveal seasonality its model misses."""
    return alarms.alarm_rate_by_weekday_and_hour(
        build_banded_history(InputTables(spark, data_dir))
    )


def simultaneous_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count groups alarming at once, to distinguish platform incidents from single-client ones."""
    return alarms.count_alarms_across_groups(
        build_banded_history(InputTables(spark, data_dir))
    )


def alarm_merchant_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by volume for every alarm bucket."""
    tables = InputTables(spark, data_dir)
    live = series.assign_time_buckets(
        payments.filter_counted_live(tables.live_payments), BucketRule.NEAREST
    )
    grain = ["txn_date", "merchant_id"]
    measures = payments.VOLUME_AND_COUNT_MEASURES
    volumes = payments.aggregate_by_group(
        live, tables.merchants, tables.registry, grain, measures
    )
    return alarms.get_top_merchants(build_banded_history(tables), volumes)


def flag_changes_after_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms that the latest run raised or cleared, including through band width changes."""
    return alarms.get_last_run_changes(InputTables(spark, data_dir).forecast_history)
