"""NaN handling, standard deviation and error metrics for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return F.when(~F.isnan(column), F.col(column))


def sample_std(column: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for identical values."""
    aggs = [F.stddev_samp(column), F.min(column), F.max(column)]
    std, min_value, max_value = (
        aggs if window is None else [agg.over(window) for agg in aggs]
    )
    return std * (min_value < max_value).cast("int")


def mean_square(error: Column) -> Column:
    return F.avg(error * error)
