"""Helpers for running vectorized code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Shared = TypeVar("Shared")

# Vectorized code uses tens of bytes per byte of text. Chunks of this size fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def iter_chunks(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, slice) for consecutive slices of about ``chunk_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values)
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(values):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + chunk_size))
        yield start, values.slice(start, stop - start)
        start = stop


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a string, binary or array column.

    The UDF is marked nondeterministic only to stop Spark from copying it into a filter or a second
    projection, which would evaluate it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, chunk in iter_chunks(batch, chunk_size):
                yield func(chunk)
        pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, data: object, build: Callable[[object], Shared]
) -> Callable[[], Shared]:
    """Broadcast ``data`` and return a getter that caches ``build(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get() -> Shared:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings in ``values`` and their boundary offsets."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Unsigned sums wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def segments_to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Convert each segment of ``values`` to an Arrow list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of binary ``values`` into a single value."""
    return pc.binary_join(
        segments_to_lists(values, offsets), pa.scalar(b"", values.type)
    )
