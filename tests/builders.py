"""Builders for small test inputs. All clients, groups and payments in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.tables import SCHEMAS

TWO_HOURS = timedelta(hours=2)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, casting ISO strings to timestamps and numbers to decimals as needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_value(value: object, dtype: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        return (
            at(value)
            if isinstance(value, str) and pa.types.is_timestamp(dtype)
            else value
        )

    records = [
        {f.name: cast_value(v, f.type) for f, v in zip(arrow_schema, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = sorted(
        selected_df.collect(), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables that are not specified are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_series_rows(
    key: str, volumes: Iterable[float], start: str = "2023-02-01"
) -> list[tuple]:
    """Build time series rows at two-hour intervals."""
    return [
        (key, at(start) + TWO_HOURS * n, round(tpv, 2)) for n, tpv in enumerate(volumes)
    ]


def make_seasonal_volumes(n_rows: int, seed: int, level: float = 1000.0) -> np.ndarray:
    """Generate volumes with daily seasonality and a small amount of noise."""
    seasonality = 1 + 0.8 * np.sin(np.arange(n_rows) * np.pi / 6 + seed)
    return level * seasonality * np.random.default_rng(seed).normal(1, 0.05, n_rows)


def make_sale(
    txn_id: int, time, merchant_id: int, amount: float, recorded_at=None
) -> tuple:
    """Build an approved operational sale with no tip. ``recorded_at`` defaults to ``time``."""
    return (
        txn_id,
        time,
        merchant_id,
        amount,
        None,
        "aprobada",
        "venta",
        recorded_at or time,
    )


def make_model_row(name: str, seed: int, units: Sequence[int] = (5, 4, 3)) -> tuple:
    """Build a ``forecast_models`` row with random weights."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_inputs, n_units in zip((3, *units), units):
        layers.append(rng.normal(size=(n_inputs, 4 * n_units)).tolist())
        layers.append(rng.normal(size=4 * n_units).tolist())
    return name, *layers, rng.normal(size=units[-1]).tolist(), 0.4


def compute_reference_output(model: Sequence, inputs: Sequence[float]) -> float:
    """Compute a stored model's output using the LSTM equations for one step from zero state."""
    _, *layers, dense_kernel, dense_bias = model
    x = np.array(inputs)
    for kernel, bias in zip(layers[::2], layers[1::2]):
        i, _, c, o = np.split(x @ np.array(kernel) + bias, 4)
        with np.errstate(over="ignore"):
            x = np.tanh(np.tanh(c) / (1 + np.exp(-i))) / (1 + np.exp(-o))
    return float(x @ dense_kernel + dense_bias)


def make_scaler_row(series_id: str, low: float, high: float) -> tuple:
    """Build a ``saved_scalers`` row with a different range for each input feature."""
    return series_id, low, high * 1.2, low, high * 1.1, low, high * 0.9, low, high
