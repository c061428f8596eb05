"""Read files that Spark's built-in readers cannot open.

Spark silently skips file names that start with an underscore or a dot, even when given an explicit
path, and Hadoop cannot open names that contain a colon. A group name such as ``_TEST`` is valid,
so these files are read through Arrow file systems, with one byte range per task.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame

from tillwatch.sources.locations import HadoopPath

BYTES_PER_TASK = 32 << 20
READ_AHEAD_BYTES = 1 << 16


def is_hidden(file_name: str) -> bool:
    return file_name.startswith(("_", ".")) or ":" in file_name


def is_hidden_name(file_name: Column) -> Column:
    """Column version of :func:`is_hidden`, so that Spark scans exclude exactly the same files."""
    return (
        file_name.startswith("_") | file_name.startswith(".") | file_name.contains(":")
    )


def resolve_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, for use inside a Python task."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@"))


def read_lines_after_header(
    source_dir: HadoopPath, file_names: Iterable[str]
) -> DataFrame:
    """Read all lines except each file's header into the columns ``file_name`` and ``value``.

    The files are treated as one concatenated byte range, so a task reads either part of a large
    file or many small files.
    """
    uri = source_dir.uri
    names = sorted(file_names)
    split_size = BYTES_PER_TASK
    driver_fs, directory = resolve_arrow_file_system(uri)
    sizes = [
        info.size
        for info in driver_fs.get_file_info([f"{directory}/{name}" for name in names])
    ]
    offsets = [0, *accumulate(sizes)]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, _ = resolve_arrow_file_system(uri)
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            first_idx, last_idx = (
                bisect_right(offsets, pos) - 1
                for pos in (start, start + split_size - 1)
            )
            for name, offset in zip(
                names[first_idx : last_idx + 1], offsets[first_idx:]
            ):
                with task_fs.open_input_file(f"{directory}/{name}") as file:
                    lines = _read_lines_in_range(
                        file, max(start - offset, 0), start + split_size - offset
                    )
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(lines)), "value": lines}
                )

    splits_df = source_dir.spark.range(
        0, offsets[-1], split_size, offsets[-1] // split_size + 1
    )
    lines_df = splits_df.mapInArrow(read_splits, "file_name STRING, value BINARY")
    return lines_df.withColumn("value", lines_df["value"].cast("string"))


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> pa.Array:
    """Read the complete line that follows each newline in the byte range ``[start, end)``."""
    file.seek(start)
    chunks = [file.read(min(end, file.size()) - start)]
    while chunk := file.read(READ_AHEAD_BYTES):
        rest_of_line, newline, _ = chunk.partition(b"\n")
        chunks.append(rest_of_line)
        if newline:
            break
    return pc.split_pattern(pa.array([b"".join(chunks)]), b"\n").flatten()[1:]
