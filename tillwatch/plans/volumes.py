"""Reports on payment volume by merchant, client, group and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import payments, profiles, series, volumes
from tillwatch.session import materialize, new_scratch_path
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables


def cluster_clients(tables: InputTables, output: str, n_clusters: int = 4) -> DataFrame:
    """Cluster clients by daily volume profile and store the cluster centroids."""
    buckets_df = series.deduplicate(tables.client_series)
    profiles_df = materialize(profiles.build_daily_profiles(buckets_df, "client"))
    clustered_df = profiles.with_cluster(profiles_df, n_clusters)
    centroids_df = (
        TransactionalTable(tables.spark, output)
        .replace(profiles.compute_centroids(clustered_df))
        .read()
    )
    distances_df = profiles.with_centroid_distance(clustered_df, centroids_df)
    return distances_df.select("client", "peak_hour", "cluster", "distance")


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's daily profile cluster, to identify clients that could share a model."""
    return cluster_clients(
        InputTables(spark, data_dir), new_scratch_path(spark, "cluster-means")
    )


def tpv_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales, refunds and volume by merchant, client and group for drill-down."""
    tables = InputTables(spark, data_dir)
    payments_df = payments.filter_counted(tables.lake_payments)
    return volumes.build_monthly_rollup(payments_df, tables.merchants, tables.registry)


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of all clients' two-hour volumes by month and hour of day."""
    buckets_df = series.deduplicate(InputTables(spark, data_dir).client_series)
    return volumes.compute_quartiles_by_month_and_hour(buckets_df)


def approx_payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale percentiles per client, to check whether one payment explains a spike."""
    tables = InputTables(spark, data_dir)
    return volumes.compute_sale_percentiles(tables.lake_payments, tables.merchants)


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active merchant counts per group, to distinguish churn from lower spending."""
    tables = InputTables(spark, data_dir)
    payments_df = payments.filter_counted(tables.lake_payments)
    return volumes.active_merchants(payments_df, tables.merchants, tables.registry)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter merchants by monthly payment count, whose outage would affect volume."""
    return volumes.find_heavy_hitter_merchants(
        payments.filter_counted(InputTables(spark, data_dir).lake_payments)
    )
