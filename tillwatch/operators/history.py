"""The forecast history: runs overlap, and the row written last for a group and time is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import mean_square, nan_to_null
from tillwatch.functions.scaling import range_width
from tillwatch.operators.series import SERIES_KEY

VALUE_COLUMNS = ["tpv_predict", "tpv_real"]


def latest_value(value: str, among: Column | None = None) -> Column:
    """The aggregate for ``value`` of the highest ``row_id``, of all rows or ``among`` some."""
    row_id = F.col("row_id") if among is None else F.when(among, F.col("row_id"))
    return F.max_by(nan_to_null(value), row_id)


def compacted(history: DataFrame) -> DataFrame:
    """The last row of each group and time, taken whole, and the number of its versions.

    This is an aggregate, not a ranking window, so versions collapse before the shuffle.
    """
    return history.groupBy(*SERIES_KEY).agg(
        *[latest_value(value).alias(value) for value in VALUE_COLUMNS],
        F.max_by("run_at", "row_id").alias("run_at"),
        F.count("*").alias("n_versions"),
        F.max("row_id").alias("row_id"),
    )


def with_newer(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """The valid rows of ``history``, replaced and extended by ``fresh``, which has no nulls.

    Each group and time then occurs once, so ``row_id`` has no order to record and is 0.
    """
    is_fresh = F.isnull("row_id")
    newest = [
        F.coalesce(
            F.max(F.when(is_fresh, F.col(name))), F.max_by(name, "row_id")
        ).alias(name)
        for name in fresh.drop(*SERIES_KEY).columns
    ]
    both = history.unionByName(fresh, allowMissingColumns=True)
    return both.groupBy(*SERIES_KEY).agg(*newest).withColumn("row_id", F.lit(0))


def get_current_forecasts(history: DataFrame) -> DataFrame:
    """The valid rows as the dashboard takes them, with missing values counting 0."""
    return (
        compacted(history)
        .select(*SERIES_KEY, *VALUE_COLUMNS)
        .fillna(0.0, VALUE_COLUMNS)
    )


def get_complete_forecasts(history: DataFrame) -> DataFrame:
    """The valid rows that have both a prediction and an actual."""
    return (
        compacted(history)
        .select(*SERIES_KEY, *VALUE_COLUMNS)
        .dropna(subset=VALUE_COLUMNS)
    )


def with_updated_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Overwrite ``tpv_real`` wherever ``series`` has the bucket. No row is added."""
    return forecasts.join(series, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "tpv_predict",
        F.coalesce(F.col("tpv").cast("double"), "tpv_real").alias("tpv_real"),
        F.col("tpv").isNotNull().alias("updated"),
        "run_at",
        "row_id",
    )


def compute_forecast_errors(forecasts: DataFrame, scalers: DataFrame) -> DataFrame:
    """Each group's error in money and, where it has a scaler, in the units of its network."""
    error = F.col("tpv_real") - F.col("tpv_predict")
    in_money = forecasts.groupBy("series_id").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(error)).alias("mae"),
        mean_square(error).alias("mse"),
        F.sqrt(mean_square(error)).alias("rmse"),
    )
    scaled_mse = (F.col("mse") / range_width() ** 2).alias("scaled_mse")
    return in_money.join(scalers, "series_id", "left").select(
        *in_money.columns, scaled_mse
    )
