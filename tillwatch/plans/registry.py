"""Registry maintenance: resolve the registry, audit it, and find unregistered clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import payments, registry, volumes
from tillwatch.session import new_scratch_path
from tillwatch.sources.csv_files import publish_csv
from tillwatch.sources.tables import InputTables


def publish_registry(tables: InputTables, output: str) -> DataFrame:
    """Write the cleaned registry as CSV, with one row per group and model."""
    resolved_df = registry.resolved(tables.registry, tables.forecast_models)
    return publish_csv(resolved_df, output, byte_order_mark=True)


def resolve_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's model names, with client counts and whether each model is stored."""
    return publish_registry(
        InputTables(spark, data_dir), new_scratch_path(spark, "registry")
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find problems that would leave a group unscored or double-count a client in the next run."""
    tables = InputTables(spark, data_dir)
    return registry.find_registry_problems(
        tables.registry,
        tables.merchants,
        tables.watchlist,
        tables.forecast_models,
        tables.saved_scalers,
    )


def unmonitored_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clients that belong to no group by volume, to prioritize them for monitoring."""
    tables = InputTables(spark, data_dir)
    live_payments_df = payments.filter_counted_live(tables.live_payments)
    return volumes.find_unregistered_clients(
        live_payments_df, tables.merchants, tables.registry
    )
