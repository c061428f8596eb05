"""Diagnostics for evaluating stored models, scalers and serving rules on current data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.forecasting.scoring import NetworkScorer
from tillwatch.forecasting.serving import (
    GroupModels,
    to_labelled_examples,
    to_feature_rows,
)
from tillwatch.functions.money import TOTAL_TYPE, null_to_zero
from tillwatch.functions.numbers import mean_square
from tillwatch.functions.scaling import (
    MODEL_INPUTS,
    feature_vector,
    range_width,
    min_max_scale,
    inverse_scale,
)
from tillwatch.functions.times import BucketRule
from tillwatch.operators.features import mirror_lag, with_lags
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.payments import aggregate_by_group
from tillwatch.operators.series import SERIES_KEY


def compare_lag_orders(series: DataFrame, models: GroupModels) -> DataFrame:
    """Compare each group's RMSE using the training lags and the serving lags."""
    serving_lags = {name: mirror_lag(name) for name in MODEL_INPUTS}
    lagged = with_lags(
        series, "series_id", lags={*MODEL_INPUTS, *serving_lags.values()}
    )
    rows = lagged.join(models.assigned(), "series_id")
    paired_features = (
        rows.withColumn("_trained", feature_vector())
        .withColumns({name: F.col(lag) for name, lag in serving_lags.items()})
        .withColumn("features", F.concat("_trained", feature_vector()))
        .select(*SERIES_KEY, "model_name", "features", "tpv", "tpv_min", "tpv_max")
    )

    def predict_both(network, inputs):
        return network.predict(inputs.reshape(-1, len(MODEL_INPUTS))).reshape(-1, 2)

    scored = models.networks.with_outputs(paired_features, predict_both)
    outputs = scored.withColumns(
        {"_trained": F.get("outputs", 0), "_served": F.get("outputs", 1)}
    )
    training_pred = inverse_scale("_trained")
    serving_pred = inverse_scale("_served")
    return outputs.groupBy("series_id").agg(
        F.count("*").alias("n_rows"),
        F.sqrt(mean_square(training_pred - F.col("tpv"))).alias("rmse_trained"),
        F.sqrt(mean_square(serving_pred - F.col("tpv"))).alias("rmse_served"),
        F.avg(F.abs(training_pred - serving_pred)).alias("mean_abs_gap"),
    )


def compare_bucket_rules(
    payments: DataFrame, merchants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare each group's volumes under both bucket rules, using one hourly aggregation."""
    rules = {"tpv_floor": BucketRule.FLOOR, "tpv_nearest": BucketRule.NEAREST}
    for name, rule in rules.items():
        payments = payments.withColumn(name, rule.label())
    hourly = aggregate_by_group(payments, merchants, registry, list(rules))
    by_rule = hourly.unpivot(["series_id", "tpv"], list(rules), "rule", "txn_date")
    sums = [
        F.sum(F.when(F.col("rule") == name, F.col("tpv"))).cast(TOTAL_TYPE)
        for name in rules
    ]
    gap = (null_to_zero(sums[1]) - null_to_zero(sums[0])).cast(TOTAL_TYPE)
    return by_rule.groupBy(*SERIES_KEY).agg(
        *[total.alias(name) for name, total in zip(rules, sums)], gap.alias("gap")
    )


def measure_scaler_drift(series: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return the out-of-range bucket counts and maximum scaled volume for each saved scaler."""
    volume = F.col("tpv").cast("double")
    return (
        scalers.join(series, "series_id", "left")
        .groupBy("series_id")
        .agg(
            F.count("tpv").alias("n_buckets"),
            F.count_if(volume < F.col("tpv_min")).alias("n_below"),
            F.count_if(volume > F.col("tpv_max")).alias("n_above"),
            F.max(min_max_scale("tpv")).alias("max_scaled"),
        )
    )


def rank_models(
    prepared: DataFrame, networks: NetworkScorer, scalers: DataFrame
) -> DataFrame:
    """Rank all networks for each group by RMSE in currency units. ``position`` is the rank."""
    examples = to_labelled_examples(
        join_dimension(to_feature_rows(prepared), scalers, "series_id")
    )
    errors = networks.squared_errors(
        examples.select("row_id", "series_id", "features", "label")
    )
    rmse = F.sqrt(F.col("squared_error") / F.col("n_rows")) * range_width()
    rank_window = Window.partitionBy("series_id").orderBy("rmse", "model_name")
    return (
        errors.join(scalers, "series_id")
        .select("series_id", "model_name", "n_rows", rmse.alias("rmse"))
        .withColumn("position", F.row_number().over(rank_window))
    )
