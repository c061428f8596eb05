"""Conversions between Spark's Arrow batches and the NumPy matrices used on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array. A 1-D input yields single-element lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.size // len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def make_null_vectors(n_rows: int) -> pa.Array:
    return pa.nulls(n_rows, pa.list_(pa.float64()))


def extend_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``extra_columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])
