"""Prediction bands, and the flag that indicates whether the actual volume is within its band.

By default the half-width ``sigma`` is the standard deviation of a series' predictions, not of its
errors, so new predictions can change old flags. ``in_flag`` is never null; false marks an anomaly.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.numbers import sample_std
from tillwatch.functions.times import epoch_seconds
from tillwatch.operators.joins import join_dimension

# A non-positive lower limit could never detect an outage, so it is replaced with this fraction of
# the prediction.
FLOOR_RATIO = 0.25

BAND_COLUMNS = ["txn_date", "tpv_real", "tpv_predict", "lim_inf", "lim_sup", "in_flag"]


def with_sigma(forecasts: DataFrame, key: str = "series_id") -> DataFrame:
    """Add ``sigma`` to series with one row per timestamp. It is null for a single prediction."""
    return forecasts.withColumn(
        "sigma", sample_std("tpv_predict", Window.partitionBy(key))
    )


def with_joined_sigma(forecasts: DataFrame, key: str = "series_id") -> DataFrame:
    """Add ``sigma`` via a join, for unbounded rows per timestamp. ``forecasts`` is read twice."""
    sigmas = forecasts.groupBy(key).agg(sample_std("tpv_predict").alias("sigma"))
    return join_dimension(forecasts, sigmas, key)


def build_band_columns(
    predicted: Column, actual: Column, half_width: Column, floor: bool = True
) -> dict[str, Column]:
    """Return the band's column expressions, keyed by name. Both limits are inclusive."""
    floor_value = predicted * FLOOR_RATIO
    is_floored = (predicted - half_width <= 0) & F.lit(floor)
    lower = F.when(is_floored, floor_value).otherwise(predicted - half_width)
    upper = predicted + half_width
    return {
        "lim_inf": lower,
        "lim_sup": upper,
        "floor_value": floor_value,
        "is_floored": is_floored,
        "in_flag": actual.between(lower, upper).eqNullSafe(True),
    }


def with_limits(
    df: DataFrame, n_sigmas: Column | float = 1.0, floor: bool = True
) -> DataFrame:
    """Add band limits and ``in_flag``, using a half-width of ``n_sigmas`` times ``sigma``."""
    half_width = F.col("sigma") * n_sigmas
    return df.withColumns(
        build_band_columns(F.col("tpv_predict"), F.col("tpv_real"), half_width, floor)
    )


def with_bands(
    forecasts: DataFrame, key: str = "series_id", floor: bool = True
) -> DataFrame:
    """Add band limits and ``in_flag`` to each series of ``tpv_predict`` and ``tpv_real``."""
    return with_limits(with_sigma(forecasts, key), floor=floor)


def build_band_table(
    forecasts: DataFrame, key: str = "series_id", floor: bool = True
) -> DataFrame:
    """Apply :func:`with_bands` and select the published columns."""
    return with_bands(forecasts, key, floor).select(key, *BAND_COLUMNS)


def with_error_bands(
    forecasts: DataFrame,
    key: str = "series_id",
    lookback: timedelta = defaults.REFRESH_WINDOW,
) -> DataFrame:
    """Add bands based on the standard deviation of the errors in the ``lookback`` before each row.

    Only earlier rows are used, so later data never changes a flag.
    """
    time_window = Window.partitionBy(key).orderBy("_second")
    trailing_window = time_window.rangeBetween(-int(lookback.total_seconds()), -1)
    errors = forecasts.withColumns(
        {
            "_second": epoch_seconds("txn_date"),
            "_error": F.col("tpv_real") - F.col("tpv_predict"),
        }
    )
    error_stats = {
        "n_past": F.count("*").over(trailing_window),
        "sigma": sample_std("_error", trailing_window),
    }
    return with_limits(errors.withColumns(error_stats)).drop("_second", "_error")


def coverage_measures() -> list[Column]:
    """Return the coverage aggregates, including counts of in-band, out-of-band and floored rows."""
    n_rows, n_in = F.count("*"), F.count_if("in_flag")
    return [
        F.max("sigma").alias("sigma"),
        n_rows.alias("n_rows"),
        n_in.alias("n_in"),
        (n_rows - n_in).alias("n_out"),
        F.count_if("is_floored").alias("n_floored"),
        (100.0 * n_in / n_rows).alias("coverage_pct"),
    ]


def compute_coverage(bands: DataFrame, *keys: str) -> DataFrame:
    return bands.groupBy(*keys).agg(*coverage_measures())
