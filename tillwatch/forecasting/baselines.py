"""Statistical forecasts and normal ranges used as baselines for the neural network."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.forecasting.batches import to_matrix
from tillwatch.functions.money import null_to_zero
from tillwatch.functions.scaling import MODEL_INPUTS
from tillwatch.functions.times import hour_of_week
from tillwatch.operators.features import with_lags


def lag_mean() -> Column:
    """Return the mean of the network's three lag features, in unscaled currency units."""
    return sum(F.col(name) for name in MODEL_INPUTS).cast("double") / len(MODEL_INPUTS)


def forecast_lag_mean(series_df: DataFrame, key: str) -> DataFrame:
    """Forecast each bucket after the first 14 using :func:`lag_mean`."""
    actual = F.col("tpv").alias("tpv_real")
    predicted = lag_mean().alias("tpv_predict")
    return with_lags(series_df, key).select(key, "txn_date", actual, predicted)


def find_weekly_slot_outliers(series_df: DataFrame, key: str) -> DataFrame:
    """Return rows more than 1.5 IQR outside the quartiles for their series, weekday and hour."""
    slot_window = Window.partitionBy(key, "_slot")
    ranked_df = series_df.withColumn("_slot", hour_of_week()).withColumns(
        {
            "_place": F.row_number().over(slot_window.orderBy("tpv")),
            "_size": F.count("*").over(slot_window),
        }
    )

    def quartile(n: int) -> Column:
        is_quartile = F.col("_place") == F.ceil(n * F.col("_size") / 4)
        return F.max(F.when(is_quartile, F.col("tpv"))).over(slot_window)

    iqr_margin = (F.col("q75") - F.col("q25")) * F.lit("1.5").cast("decimal(2,1)")
    direction = F.when(F.col("tpv") < F.col("q25") - iqr_margin, "low").when(
        F.col("tpv") > F.col("q75") + iqr_margin, "high"
    )
    return (
        ranked_df.withColumns({"q25": quartile(1), "q75": quartile(3)})
        .select(key, "txn_date", "tpv", "q25", "q75", direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )


def compute_sigma_clipped_stats(
    series_df: DataFrame, key: str, n_sigmas: int = 3
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per series and hour of day.

    Clipping repeats until no outliers remain. Each group has only one value per day, so all its
    iterations run in a single task instead of one Spark job per iteration.
    """

    @F.arrow_udf("n_kept BIGINT, rounds INT, mean DOUBLE, std DOUBLE")
    def sigma_clip_udf(cents_lists: pa.Array) -> pa.Array:
        return _sigma_clip(cents_lists, n_sigmas)

    cents = F.collect_list((F.col("tpv") * 100).cast("long"))
    hourly_df = series_df.groupBy(key, F.hour("txn_date").alias("hour")).agg(
        F.count("*").alias("n_rows"), cents.alias("cents")
    )
    return hourly_df.withColumn("kept", sigma_clip_udf("cents")).select(
        key, "hour", "n_rows", "kept.*"
    )


def forecast_exponential_smoothing(
    series_df: DataFrame,
    key: str,
    level_smoothing: float = 0.2,
    seasonal_smoothing: float = 0.1,
) -> DataFrame:
    """Forecast one step ahead using exponential smoothing with additive hour-of-day seasonality.

    Each time step is vectorised across all series in an Arrow batch; shorter series drop out as
    they end.
    """

    @F.arrow_udf("array<double>")
    def smoothing_udf(volume_lists: pa.Array, hour_lists: pa.Array) -> pa.Array:
        volumes = volume_lists.flatten().to_numpy()
        hours = hour_lists.flatten().to_numpy()
        lengths = volume_lists.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        starts = offsets[np.argsort(-lengths)]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        season_idx = 24 * np.repeat(np.arange(len(lengths)), lengths) + hours
        levels = volumes[starts]
        seasonals = np.zeros(24 * len(lengths))
        forecasts = volumes.copy()
        for step in range(1, lengths.max()):
            row_idx = starts[: n_active[step]] + step
            levels = levels[: n_active[step]]
            forecasts[row_idx] = levels + seasonals[season_idx[row_idx]]
            errors = volumes[row_idx] - forecasts[row_idx]
            levels += level_smoothing * errors
            seasonals[season_idx[row_idx]] += seasonal_smoothing * errors
        return pa.ListArray.from_arrays(offsets.astype(np.int32), forecasts)

    row = F.struct("txn_date", "tpv", F.hour("txn_date").alias("hour"))
    grouped_df = series_df.groupBy(key).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    predicted = smoothing_udf(
        F.col("rows.tpv").cast("array<double>"), "rows.hour"
    ).alias("tpv_predict")
    return (
        grouped_df.select(key, "rows.txn_date", "rows.tpv", predicted)
        .select(key, F.posexplode(F.arrays_zip("txn_date", "tpv", "tpv_predict")))
        .where("pos > 0")
        .select(key, "col.*")
    )


def fit_ridge_regressions(
    examples_df: DataFrame, key: str, penalty: float = 0.001
) -> DataFrame:
    """Fit a ridge regression per series on the scaled features and compute its test MSE.

    A single pass aggregates the means and covariances of both splits, which determine the fit and
    its error. Python only solves one small system per series. The intercept is not penalised.
    """
    n_features = len(MODEL_INPUTS)
    fit_fields = [
        "intercept",
        *[name.replace("lag", "w") for name in MODEL_INPUTS],
        "test_mse",
    ]

    def unpack_moments(moments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count, means, covariances = np.hsplit(to_matrix(moments), [1, n_features + 2])
        return (
            count[..., None],
            means,
            covariances.reshape(-1, n_features + 1, n_features + 1),
        )

    @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in fit_fields))
    def ridge_udf(train_moments: pa.Array, test_moments: pa.Array) -> pa.Array:
        count, means, covariances = unpack_moments(train_moments)
        scatter = count * covariances[:, :n_features]
        weights = np.linalg.solve(
            scatter[..., :n_features] + penalty * np.eye(n_features),
            scatter[..., n_features:],
        )
        residual_coefs = np.column_stack([-weights[..., 0], np.ones(len(weights))])
        intercept = np.vecdot(residual_coefs, means)
        _, means, covariances = unpack_moments(test_moments)
        variance = np.einsum(
            "ni,nij,nj->n", residual_coefs, covariances, residual_coefs
        ).clip(0)
        mse = variance + (np.vecdot(residual_coefs, means) - intercept) ** 2
        return pa.StructArray.from_arrays(
            [intercept, *weights[..., 0].T, mse], fit_fields
        )

    feature_cols = {
        name: F.col("features")[index] for index, name in enumerate(MODEL_INPUTS)
    }
    columns = [*feature_cols, "label"]
    covariances = [F.covar_pop(*sorted(pair)) for pair in product(columns, columns)]
    moments = F.array(F.count("*").cast("double"), *map(F.avg, columns), *covariances)
    per_split_df = (
        examples_df.withColumns(feature_cols)
        .groupBy(key, "is_train")
        .agg(moments.alias("moments"))
    )
    per_series_df = per_split_df.groupBy(key).agg(
        F.max(F.when(F.col("is_train"), F.col("moments"))).alias("train"),
        F.max(F.when(~F.col("is_train"), F.col("moments"))).alias("test"),
    )
    return per_series_df.withColumn(
        "fit", ridge_udf("train", F.coalesce("test", "train"))
    ).select(
        key,
        F.col("train")[0].cast("long").alias("n_train"),
        null_to_zero(F.col("test")[0]).cast("long").alias("n_test"),
        *[f"fit.{name}" for name in fit_fields[:-1]],
        F.when(F.col("test").isNotNull(), F.col("fit.test_mse")).alias("test_mse"),
    )


def _sigma_clip(cents_lists: pa.Array, n_sigmas: int) -> pa.Array:
    """Sigma-clip all lists at once, using exact arithmetic for any with a value near the limit."""
    cents = cents_lists.flatten().to_numpy()
    group_ids = np.repeat(
        np.arange(len(cents_lists)), cents_lists.value_lengths().to_numpy()
    )
    n_iterations = np.zeros(len(cents_lists), np.int32)
    while True:
        counts = np.bincount(group_ids)
        starts = np.cumsum(counts) - counts
        shifted_cents = (cents - cents[starts][group_ids]).astype(float)
        means = np.bincount(group_ids, shifted_cents) / counts
        squared_devs = (shifted_cents - means[group_ids]) ** 2
        variances = np.bincount(group_ids, squared_devs) / np.maximum(counts - 1, 1)
        limits = n_sigmas**2 * variances[group_ids]
        is_inlier = squared_devs <= limits
        for group_id in np.unique(
            group_ids[np.abs(squared_devs - limits) < 1e-9 * limits]
        ):
            group_slice = slice(starts[group_id], starts[group_id] + counts[group_id])
            is_inlier[group_slice] = _within_sigma_limit(cents[group_slice], n_sigmas)
        if is_inlier.all():
            std = pa.array(np.sqrt(variances) / 100, mask=counts == 1)
            fields = [counts, n_iterations, (cents[starts] + means) / 100, std]
            return pa.StructArray.from_arrays(
                fields, ["n_kept", "rounds", "mean", "std"]
            )
        n_iterations[group_ids[~is_inlier]] += 1
        cents = cents[is_inlier]
        group_ids = group_ids[is_inlier]


def _within_sigma_limit(cents: np.ndarray, n_sigmas: int) -> np.ndarray:
    """Return the inlier mask, using arbitrary-precision integers so boundary values are kept."""
    exact_cents = cents.astype(object)
    squared_devs = (len(exact_cents) * exact_cents - exact_cents.sum()) ** 2
    return squared_devs * (len(exact_cents) - 1) <= n_sigmas**2 * squared_devs.sum()
