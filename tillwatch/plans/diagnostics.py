"""Diagnostic reports on how well the stored models perform for their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.forecasting import diagnostics
from tillwatch.forecasting.scoring import NetworkScorer
from tillwatch.forecasting.serving import GroupModels
from tillwatch.operators import history, payments, series
from tillwatch.sources.tables import InputTables


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's forecast error in currency and in the scaled units used for training."""
    tables = InputTables(spark, data_dir)
    return history.compute_forecast_errors(
        history.get_complete_forecasts(tables.forecast_history), tables.saved_scalers
    )


def lag_order_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by feeding lags 1, 8, 14 to a model that expects 14, 7, 1."""
    tables = InputTables(spark, data_dir)
    models = GroupModels.with_saved_scalers(tables)
    return diagnostics.compare_lag_orders(_build_live_series(tables), models)


def bucket_rule_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's two-hour volumes under the training and serving bucket rules."""
    tables = InputTables(spark, data_dir)
    payments_df = payments.filter_counted_live(tables.live_payments)
    return diagnostics.compare_bucket_rules(
        payments_df, tables.merchants, tables.registry
    )


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each group's volume drift outside its scaler's range, as a signal to retrain."""
    tables = InputTables(spark, data_dir)
    return diagnostics.measure_scaler_drift(
        _build_live_series(tables), tables.saved_scalers
    )


def rank_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored models on each group, to select one for new or poorly forecast groups."""
    tables = InputTables(spark, data_dir)
    scorer = NetworkScorer(tables.forecast_models)
    return diagnostics.rank_models(
        tables.prepared_features, scorer, tables.saved_scalers
    )


def _build_live_series(tables: InputTables) -> DataFrame:
    payments_df = payments.filter_counted_live(tables.live_payments)
    return series.aggregate_group_volumes(
        payments_df, tables.merchants, tables.registry
    )
