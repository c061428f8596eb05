"""Baseline anomaly detection and forecasting jobs that do not use a neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.forecasting import baselines
from tillwatch.operators import bands, changes, payments, series
from tillwatch.plans.features import build_client_examples, client_series
from tillwatch.sources.tables import InputTables


def detect_client_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies from raw lake payments in one query plan, using a three-lag mean forecast."""
    tables = InputTables(spark, data_dir)
    watchlist_merchants_df = payments.filter_watchlist_merchants(
        tables.merchants, tables.watchlist
    )
    volumes_df = series.aggregate_client_volumes(
        payments.filter_counted(tables.lake_payments), watchlist_merchants_df
    )
    return bands.build_band_table(
        baselines.forecast_lag_mean(volumes_df, "client"), "client"
    )


def weekly_slot_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes that are outliers for their client, weekday and hour."""
    return baselines.find_weekly_slot_outliers(
        client_series(InputTables(spark, data_dir)), "client"
    )


def unflagged_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each client's usual trading hours, which have no rows for a band to flag."""
    series_df = client_series(InputTables(spark, data_dir), series.gap_filled_length())
    return changes.detect_outages(series_df, "client")


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's largest daily volume shift, before which history is unrepresentative."""
    return changes.detect_level_shifts(
        client_series(InputTables(spark, data_dir)), "client"
    )


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline volume per client and hour of day, sigma-clipping past incidents."""
    return baselines.compute_sigma_clipped_stats(
        client_series(InputTables(spark, data_dir)), "client"
    )


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bucket one step ahead by exponential smoothing with hour-of-day seasonality."""
    return baselines.forecast_exponential_smoothing(
        client_series(InputTables(spark, data_dir)), "client"
    )


def linear_lag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression per client on the network's three inputs and report its test error."""
    return baselines.fit_ridge_regressions(
        build_client_examples(InputTables(spark, data_dir)), "client"
    )
