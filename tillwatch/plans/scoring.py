"""Batch scoring of prepared features, multi-step forecasting, and model store publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.forecasting import serving
from tillwatch.forecasting.scoring import probe_models
from tillwatch.forecasting.serving import GroupModels
from tillwatch.forecasting.weights import ModelTable, check_shapes, weight_count
from tillwatch.functions.scaling import inverse_scale
from tillwatch.functions.times import get_open_bucket_start
from tillwatch.operators import bands, payments, series
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.operators.series import SERIES_KEY
from tillwatch.session import cached, run_concurrently, new_scratch_path
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables

# Scaled inputs used to verify that a reloaded model still gives the same prediction.
PROBE_FEATURES = [0.25, 0.5, 0.75]


def score_features(tables: InputTables, output: str) -> DataFrame:
    """Compute predictions, bands and flags for the prepared features, with no history or floor.

    Writes the result to the ``bands`` table, and groups missing a model or scaler to ``unscored``.
    """
    spark = tables.spark
    models = GroupModels.with_saved_scalers(tables).resolved()
    features_df = join_dimension(
        serving.to_feature_rows(tables.prepared_features),
        models.assigned(),
        "series_id",
    )
    forecasts_df = models.networks.with_prediction(features_df).select(
        "row_id",
        *SERIES_KEY,
        inverse_scale("prediction").alias("tpv_predict"),
        "tpv_real",
    )
    unscored_df = models.unscored_among(tables.prepared_features)
    with cached(forecasts_df):
        bands_df = bands.with_limits(
            bands.with_joined_sigma(forecasts_df), floor=False
        ).select(
            "row_id",
            *SERIES_KEY,
            "tpv_predict",
            "lim_inf",
            "lim_sup",
            "tpv_real",
            "in_flag",
        )
        bands_table, _ = run_concurrently(
            spark,
            lambda: TransactionalTable(spark, f"{output}/bands").replace(bands_df),
            lambda: TransactionalTable(spark, f"{output}/unscored").replace(
                unscored_df
            ),
        )
    return bands_table.read()


def publish_models(tables: InputTables, output: str) -> DataFrame:
    """Store each group's network and scaler, then run a probe prediction on the reloaded models.

    Entries are upserted by group, so republishing leaves other groups unchanged.
    """
    assignments_df = GroupModels.with_saved_scalers(tables).assigned()
    check_shapes(tables.forecast_models.join(assignments_df, "model_name", "left_semi"))
    groups_df = repartition_by_keys(assignments_df, "series_id")
    entries_df = join_dimension(
        groups_df, tables.forecast_models, "model_name", wide=True
    )
    stored_models_df = (
        ModelTable(tables.spark, output).upsert(entries_df, ["series_id"]).read()
    )
    return probe_models(
        stored_models_df.withColumn("n_weights", weight_count()), PROBE_FEATURES
    ).select(
        "series_id",
        "model_name",
        "n_weights",
        inverse_scale("prediction").alias("probe_tpv"),
    )


def score_prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions, limits and flags for prepared rows of groups with a model and scaler."""
    return score_features(
        InputTables(spark, data_dir), new_scratch_path(spark, "scored-features")
    )


def publish_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and return each group's weight count and probe prediction after reload."""
    return publish_models(
        InputTables(spark, data_dir), new_scratch_path(spark, "model-store")
    )


def predict_with_routed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared row's scaled prediction from its group's network, or why it has none."""
    tables = InputTables(spark, data_dir)
    models = GroupModels.without_scalers(tables)
    features_df = serving.to_feature_rows(tables.prepared_features)
    routed_df = join_dimension(features_df, models.assigned(), "series_id", how="left")
    outcome = (
        F.when(F.col("model_name").isNull(), "no_model")
        .when(serving.has_all_inputs(), "scored")
        .otherwise("missing_input")
    )
    scored_df = models.networks.with_prediction(routed_df).withColumn(
        "outcome", outcome
    )
    return scored_df.select(
        "row_id", "series_id", "model_name", "outcome", "prediction"
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CURRENT_TIME
) -> DataFrame:
    """Recursively forecast each group's next twelve buckets from its complete buckets."""
    tables = InputTables(spark, data_dir)
    forecast_start = get_open_bucket_start(clock)
    payments_df = payments.filter_counted_live(tables.live_payments, end=forecast_start)
    buckets_df = series.aggregate_group_volumes(
        payments_df, tables.merchants, tables.registry
    )
    return serving.forecast_ahead(
        buckets_df, GroupModels.with_saved_scalers(tables), forecast_start
    )
