"""Feature engineering: lags, calendar fields, the time-based train/test split and scaled examples.

Lags are row offsets, not time offsets. They skip empty buckets, so they do not reflect outages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import defaults
from tillwatch.functions.money import null_to_zero
from tillwatch.functions.numbers import sample_std
from tillwatch.functions.scaling import (
    MODEL_INPUTS,
    feature_vector,
    build_scaler_aggregates,
    min_max_scale,
)
from tillwatch.functions.times import (
    BUCKETS_PER_DAY,
    calendar_fields,
    in_period,
    timestamp_ntz_literal,
)
from tillwatch.operators.series import time_asc_window

LOOKBACK_ROWS = 14
LAGS = {f"lag_{offset}": offset for offset in range(1, LOOKBACK_ROWS + 1)}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def with_calendar_features(series: DataFrame) -> DataFrame:
    return series.withColumns(calendar_fields())


def with_lags(
    series: DataFrame, *keys: str, lags: Iterable[str] = MODEL_INPUTS
) -> DataFrame:
    """Add ``lags``, where ``lag_k`` is the volume k rows earlier, and drop the first 14 rows."""
    window = time_asc_window(*keys)
    lag_columns = {name: F.lag("tpv", LAGS[name]).over(window) for name in lags}
    numbered = series.withColumns(
        {**lag_columns, "_number": F.row_number().over(window)}
    )
    return numbered.where(F.col("_number") > LOOKBACK_ROWS).drop("_number")


def default_lags() -> Column:
    """Return the lag offsets of the model inputs, used unless a model's entry overrides them."""
    return F.lit([LAGS[name] for name in MODEL_INPUTS])


def with_model_lags(df: DataFrame) -> DataFrame:
    """Replace the 14 lag columns with the three in each row's ``lags``, aliased to ``MODEL_INPUTS``."""
    selected_lags = [
        F.element_at(F.array(*LAGS), F.col("lags")[index]).alias(name)
        for index, name in enumerate(MODEL_INPUTS)
    ]
    return df.select(*df.drop(*LAGS).columns, *selected_lags)


def with_serving_lags(
    series: DataFrame, *keys: str, lags: Iterable[str] = MODEL_INPUTS
) -> DataFrame:
    """Add serving-time ``lags``: ``lag_k`` is the volume 15 - k rows earlier, or 0. Keeps all rows."""
    window = time_asc_window(*keys)
    return series.withColumns(
        {
            name: null_to_zero(F.lag("tpv", LAGS[mirror_lag(name)]).over(window))
            for name in lags
        }
    )


def mirror_lag(lag: str) -> str:
    """Return the name of the lag that is actually used for ``lag`` at serving time."""
    return f"lag_{LOOKBACK_ROWS + 1 - LAGS[lag]}"


def with_day_lags(
    filled_series: DataFrame, key: str, days: Sequence[int] = (1, 7, 14)
) -> DataFrame:
    """Add a lagged volume column for each offset in ``days``. The series must have no gaps."""
    window = time_asc_window(key)
    return filled_series.withColumns(
        {
            f"day_lag_{day}": F.lag("tpv", day * BUCKETS_PER_DAY).over(window)
            for day in days
        }
    )


def with_train_test_split(
    lagged: DataFrame,
    train_until: datetime = defaults.TRAIN_UNTIL,
    start: datetime = defaults.LAKE_START,
) -> DataFrame:
    """Keep rows from ``start`` on and add ``is_train``, true up to and including ``train_until``."""
    is_train = F.col("txn_date") <= timestamp_ntz_literal(train_until)
    return lagged.where(in_period(start)).withColumn("is_train", is_train)


def split_name() -> Column:
    return F.when(F.col("is_train"), "train").otherwise("test").alias("split")


def get_split_date_ranges(split_df: DataFrame, key: str) -> DataFrame:
    """Return the date range and row count of each series' train and test splits."""
    return split_df.groupBy(key, split_name()).agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count("*").alias("n_rows"),
    )


def compute_scalers(split_df: DataFrame, key: str) -> DataFrame:
    """Compute the training row count and min-max ranges of each series that has training rows."""
    ranges = [
        aggregate.alias(name) for name, aggregate in build_scaler_aggregates().items()
    ]
    return (
        split_df.where("is_train")
        .groupBy(key)
        .agg(F.count("*").alias("n_train"), *ranges)
    )


def with_scaler_ranges(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str] = MODEL_INPUTS,
    condition: Column | None = None,
) -> DataFrame:
    """Add each series' scaler ranges to its rows, reusing the partitioning of the lag window."""
    series_window = Window.partitionBy(*keys)
    aggregates = build_scaler_aggregates(inputs, condition)
    return df.withColumns(
        {name: aggregate.over(series_window) for name, aggregate in aggregates.items()}
    )


def build_scaled_examples(
    split_df: DataFrame, *keys: str, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Add ``features`` and ``label``, scaled by training ranges. Drops series with no training rows."""
    with_ranges = with_scaler_ranges(split_df, keys, inputs, F.col("is_train")).where(
        F.col("tpv_min").isNotNull()
    )
    return with_ranges.withColumns(
        {"features": feature_vector(inputs), "label": min_max_scale("tpv")}
    )


def describe_series(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per series and column.

    The columns must not contain nulls.
    """
    numeric_df = df.selectExpr(key, *[f"double({name}) AS {name}" for name in columns])
    stats = (
        numeric_df.unpivot(key, None, "feature", "value")
        .groupBy(key, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean"),
            sample_std("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    joined = stats.join(
        _compute_exact_quartiles(numeric_df, key, columns), [key, "feature"]
    )
    return joined.select(*stats.columns[:-1], *QUARTILES, "max_value")


def _compute_exact_quartiles(
    numeric_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles per series with NumPy.

    Spark's exact ``percentile`` keeps a hash map per column and takes ten times as long.
    """

    def compute_series_quartiles(series: pa.Table) -> pa.Table:
        matrix = np.sort([series[name].to_numpy() for name in columns])
        quartiles = dict(
            zip(QUARTILES, np.quantile(matrix, list(QUARTILES.values()), axis=1))
        )
        return pa.table(
            {
                key: pa.repeat(series[key][0], len(columns)),
                "feature": columns,
                **quartiles,
            }
        )

    quartile_schema = ", ".join(f"{name} DOUBLE" for name in QUARTILES)
    return numeric_df.groupBy(key).applyInArrow(
        compute_series_quartiles, f"{key} STRING, feature STRING, {quartile_schema}"
    )
