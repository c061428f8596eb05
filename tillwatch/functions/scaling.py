"""Min-max scaling. The range of a column ``x`` is stored in each row as ``x_min`` and ``x_max``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input feature columns, in the order the network expects.
MODEL_INPUTS = ("lag_14", "lag_7", "lag_1")
# Generic input column names for a network with custom lags.
TUNED_INPUTS = ("input_1", "input_2", "input_3")


def get_scaler_columns(inputs: Sequence[str] = MODEL_INPUTS) -> list[str]:
    """Return the min and max column names for ``inputs`` and the target."""
    return [
        f"{column}_{bound}" for column in (*inputs, "tpv") for bound in ("min", "max")
    ]


def build_scaler_aggregates(
    inputs: Sequence[str] = MODEL_INPUTS, condition: Column | None = None
) -> dict[str, Column]:
    """Build the aggregates that fit a scaler on all rows, or on those matching ``condition``."""
    aggregates = {}
    for column in (*inputs, "tpv"):
        value = F.col(column) if condition is None else F.when(condition, F.col(column))
        aggregates[f"{column}_min"] = F.min(value)
        aggregates[f"{column}_max"] = F.max(value)
    return aggregates


def range_start(column: str = "tpv") -> Column:
    return F.col(f"{column}_min").cast("double")


def range_width(column: str = "tpv") -> Column:
    """Return the maximum minus the minimum, or 1 for a constant column."""
    return F.expr(_range_width_sql(column))


def min_max_scale(column: str, range_of: str | None = None) -> Column:
    """Scale ``column`` by its own range or that of ``range_of``. Values are not clipped."""
    range_of = range_of or column
    return F.expr(f"double({column} - {range_of}_min) / {_range_width_sql(range_of)}")


def inverse_scale(column: str) -> Column:
    """Convert a scaled volume back to currency units."""
    return F.expr(f"{column} * {_range_width_sql('tpv')} + double(tpv_min)")


def feature_vector(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Assemble the scaled inputs into an array."""
    return F.array(*[min_max_scale(column) for column in inputs])


def _range_width_sql(column: str) -> str:
    return f"if({column}_max = {column}_min, 1, double({column}_max - {column}_min))"
