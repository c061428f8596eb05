"""Feature engineering for the clients' training series, from stored buckets to model inputs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch import defaults
from tillwatch.functions.scaling import MODEL_INPUTS
from tillwatch.operators import features, series
from tillwatch.session import new_scratch_path
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables

CALENDAR_SUMMARY_COLUMNS = [
    "dayofweek",
    "month",
    "year",
    "dayofyear",
    "dayofmonth",
    "weekofyear",
]


def client_series(tables: InputTables, size_expr: Column | None = None) -> DataFrame:
    """Return the training table, deduplicated and repartitioned by client.

    Jobs that expand a client's rows pass the resulting row count as the aggregate ``size_expr``.
    """
    return series.deduplicate_and_repartition(tables.client_series, "client", size_expr)


def build_client_lags(
    tables: InputTables,
    lags: Iterable[str] = MODEL_INPUTS,
    size_expr: Column | None = None,
) -> DataFrame:
    """Add lag features to each client's series, dropping its first 14 rows."""
    return features.with_lags(client_series(tables, size_expr), "client", lags=lags)


def build_client_examples(
    tables: InputTables, train_until: datetime = defaults.TRAIN_UNTIL
) -> DataFrame:
    """Build scaled training and test examples for every client that has training rows."""
    return features.build_scaled_examples(
        features.with_train_test_split(build_client_lags(tables), train_until), "client"
    )


def store_scalers(
    tables: InputTables, output: str, train_until: datetime = defaults.TRAIN_UNTIL
) -> DataFrame:
    """Fit each client's min-max scalers on its training rows and store them for scoring."""
    split_df = features.with_train_test_split(build_client_lags(tables), train_until)
    return (
        TransactionalTable(tables.spark, output)
        .replace(features.compute_scalers(split_df, "client"))
        .read()
    )


def buckets_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by row count to show which series have enough data to train a model."""
    return series.rank_by_length(InputTables(spark, data_dir).client_series, "client")


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five buckets for each client."""
    return series.get_head_and_tail(
        client_series(InputTables(spark, data_dir)), "client"
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features and 14 volume lags for every bucket with enough history."""
    features_df = features.with_calendar_features(
        build_client_lags(InputTables(spark, data_dir), features.LAGS)
    )
    return features_df.select(*features_df.drop(*features.LAGS).columns, *features.LAGS)


def serving_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags for every row using the serving rules: reversed order and zero padding."""
    series_df = client_series(InputTables(spark, data_dir))
    return features.with_serving_lags(series_df, "client", lags=features.LAGS)


def zero_filled_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill gaps before adding day lags, so that outages have rows and lags span whole days."""
    series_df = client_series(InputTables(spark, data_dir), series.gap_filled_length())
    gap_filled_df = series.with_gaps_filled(series_df, "client")
    return features.with_day_lags(gap_filled_df, "client")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per client and feature."""
    features_df = features.with_calendar_features(
        build_client_lags(InputTables(spark, data_dir), features.LAGS)
    )
    return features.describe_series(
        features_df, "client", ["tpv", *features.LAGS, *CALENDAR_SUMMARY_COLUMNS]
    )


def split_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of each client's training and test splits."""
    split_df = features.with_train_test_split(
        build_client_lags(InputTables(spark, data_dir))
    )
    return features.get_split_date_ranges(split_df, "client")


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's min-max scalers, fitted on its training rows."""
    return store_scalers(
        InputTables(spark, data_dir), new_scratch_path(spark, "scalers")
    )


def scaled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's feature vectors and labels, scaled using training ranges only."""
    examples_df = build_client_examples(InputTables(spark, data_dir))
    return examples_df.select(
        "client", "txn_date", features.split_name(), "features", "label"
    )
