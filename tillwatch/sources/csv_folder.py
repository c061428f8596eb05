"""Read and write a directory of named CSV outputs, such as one extract per group or per month.

An output is either a plain file ``NAME`` written by another tool, or a partition directory
``file_name=NAME`` written by Spark, in which each part file has a header. Both layouts are read
together, and the ``file_name`` column holds each row's output name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.text import percent_decode, remove_suffix
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.sources.csv_files import (
    BYTE_ORDER_MARK,
    parse_csv_line,
    csv_reader,
    csv_writer,
)
from tillwatch.sources.hidden_files import (
    is_hidden,
    is_hidden_name,
    read_lines_after_header,
)
from tillwatch.sources.locations import HadoopPath, OutputVersion, list_version_names
from tillwatch.sources.output_names import (
    OUTPUT_PREFIX,
    decode_folder_name,
    encode_partition_value,
    decode_partition_value,
)

Reader = DataFrameReader | DataStreamReader

_TEXT_SCHEMA = "value STRING"
_LINES_SCHEMA = "file_name STRING, line STRING"
_PART_FILE_GLOB = "part-*.c[0-9]*.csv"
_MAX_CONCURRENT_RENAMES = 16


class CsvFolder:
    """The CSV outputs directly under ``path`` whose names end in ``suffix``."""

    def __init__(self, spark: SparkSession, path: str, suffix: str = ".csv"):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self.suffix = suffix
        self._prefix = urlsplit(self.location.uri).path + "/"
        self._in_ascii = not self.location.keeps_accents()

    @classmethod
    def newest(cls, spark: SparkSession, path: str, suffix: str = ".csv") -> CsvFolder:
        """Open the latest committed version under ``path``, or ``path`` itself if there is none."""
        version = OutputVersion.newest(HadoopPath(spark, path))
        return cls(spark, version.location.path if version else path, suffix)

    @classmethod
    def publish(
        cls,
        df: DataFrame,
        output_path: str,
        names_df: DataFrame | None = None,
        byte_order_mark: bool = False,
    ) -> CsvFolder:
        """Write the next version of ``output_path``, with one output per ``file_name`` in ``df``.

        Each partition of ``df`` produces one part file per name, sorted by all columns in order.
        Names in ``names_df`` that have no rows get a header-only output.
        """
        version = OutputVersion.begin(HadoopPath(df.sparkSession, output_path))
        folder = cls(df.sparkSession, version.location.path)
        folder.write(df, names_df, byte_order_mark)
        version.commit()
        return folder

    def add(
        self,
        df: DataFrame,
        names_df: DataFrame,
        byte_order_mark: bool = False,
        in_order: bool = True,
    ) -> None:
        """Add the outputs in ``names_df`` alongside the existing ones. Each appears atomically."""
        with self.location.draft_folder("_draft") as staging_dir:
            CsvFolder(self.spark, staging_dir.path).write(
                df, names_df, byte_order_mark, in_order
            )
            partition_dirs = [
                entry
                for entry in staging_dir.listing()
                if entry.startswith(OUTPUT_PREFIX)
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
                list(
                    pool.map(
                        lambda name: (staging_dir / name).move_to(self.location / name),
                        partition_dirs,
                    )
                )

    def write(
        self,
        df: DataFrame,
        names_df: DataFrame | None = None,
        byte_order_mark: bool = False,
        in_order: bool = True,
    ) -> None:
        """Create the directory with outputs as in :meth:`publish`, sorted only if ``in_order``."""
        columns = [column for column in df.columns if column != "file_name"]
        partition_col = encode_partition_value(
            F.col("file_name"), self._in_ascii
        ).alias("file_name")
        sort_columns = ["file_name", *columns] if in_order else ["file_name"]
        sorted_df = df.select(*columns, partition_col).sortWithinPartitions(
            sort_columns
        )
        csv_writer(sorted_df, byte_order_mark).partitionBy("file_name").save(
            self.location.path
        )
        if names_df is not None:
            header_names = [
                BYTE_ORDER_MARK * byte_order_mark + columns[0],
                *columns[1:],
            ]
            header = [
                F.lit(name).alias(column) for name, column in zip(header_names, columns)
            ]
            missing_df = repartition_by_keys(
                names_df.join(self.name_table(), "file_name", "left_anti"), "file_name"
            )
            writer = csv_writer(missing_df.select(*header, partition_col)).option(
                "header", False
            )
            writer.partitionBy("file_name").mode("append").save(self.location.path)

    def names(self) -> list[str]:
        """Return the sorted names of all outputs, including empty ones."""
        listing = self.location.listing()
        return sorted({*self._plain_names(listing), *self._written_names(listing)})

    def name_table(self) -> DataFrame:
        """Return :meth:`names` as a DataFrame with a single ``file_name`` column."""
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(self.names(), "string")})
        )

    def read(self, schema: str) -> DataFrame:
        """Read all rows, which must match ``schema``.

        Plain files are split across tasks, so they must have one row per line.
        """
        readers = csv_reader(self.spark, multi_line=True), csv_reader(self.spark)
        fields = F.inline(F.array(parse_csv_line(F.col("line"), schema)))
        hidden_dfs = [
            lines_df.select("file_name", fields) for lines_df in self._hidden_lines()
        ]
        return _union_all([*self._scans(*readers, schema), *hidden_dfs])

    def data_lines(self) -> DataFrame:
        """Read every non-empty, non-header ``line``. Large files are split across tasks."""
        scans = self._scans(
            _configure_text_reader(self.spark.read),
            _configure_text_reader(self.spark.read),
            _TEXT_SCHEMA,
        )
        return _union_all([*map(_get_data_lines, scans), *self._hidden_lines()])

    def watch(
        self, mirror_path: str, files_per_batch: int | None = None
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return a stream of data lines from incoming files, and a function to call periodically.

        Each call copies new hidden files' lines to ``mirror_path``, where the stream can read them.
        """
        mirror_dir = HadoopPath(self.spark, mirror_path)
        mirror_dir.make_folder()
        manifests = [
            mirror_dir / f"{version}/_FILES"
            for version in list_version_names(mirror_dir)
        ]
        mirrored_files = {
            name for manifest in manifests for name in json.loads(manifest.read_text())
        }

        def sync_hidden_files() -> None:
            if (
                new_files := self._hidden_names(self.location.listing())
                - mirrored_files
            ):
                with mirror_dir.draft_folder("_draft") as staging_dir:
                    _drop_empty_lines(
                        read_lines_after_header(self.location, new_files)
                    ).write.parquet(staging_dir.path)
                    (staging_dir / "_FILES").write_text(json.dumps(sorted(new_files)))
                    staging_dir.move_to(OutputVersion.begin(mirror_dir).location)
                mirrored_files.update(new_files)

        def create_reader() -> Reader:
            # By default, Spark ignores files over a week older than the latest file it has seen.
            reader = self.spark.readStream.option("maxFileAge", "36500d")
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            return reader

        sync_hidden_files()
        scans = [
            scan(_configure_text_reader(create_reader()), _TEXT_SCHEMA)
            for scan in (self._scan_plain, self._scan_written)
        ]
        mirror_reader = (
            create_reader().schema(_LINES_SCHEMA).option("recursiveFileLookup", True)
        )
        return (
            _union_all(
                [*map(_get_data_lines, scans), mirror_reader.parquet(mirror_dir.path)]
            ),
            sync_hidden_files,
        )

    def _plain_names(self, listing: Mapping[str, bool]) -> list[str]:
        files = [name for name, is_dir in listing.items() if not is_dir]
        return [name for name in files if name.endswith(self.suffix)]

    def _hidden_names(self, listing: Mapping[str, bool]) -> set[str]:
        return {
            name
            for name in self._plain_names(listing)
            if is_hidden(name) or (self._in_ascii and not name.isascii())
        }

    def _written_names(self, listing: Mapping[str, bool]) -> list[str]:
        return [
            decode_folder_name(name)
            for name, is_dir in listing.items()
            if is_dir and name.startswith(OUTPUT_PREFIX) and name.endswith(self.suffix)
        ]

    def _scans(
        self, partitioned_reader: Reader, plain_reader: Reader, schema: str
    ) -> Iterator[DataFrame]:
        """Yield one scan per layout present (partitioned or plain), excluding hidden files."""
        listing = self.location.listing()
        plain_names = self._plain_names(listing)
        partitioned_names = self._written_names(listing)
        if partitioned_names:
            yield self._scan_written(partitioned_reader, schema)
        if plain_names or not partitioned_names:
            yield self._scan_plain(plain_reader, schema)

    def _hidden_lines(self) -> Iterator[DataFrame]:
        if hidden_names := self._hidden_names(self.location.listing()):
            yield _drop_empty_lines(
                read_lines_after_header(self.location, hidden_names)
            )

    def _scan_written(self, reader: Reader, schema: str) -> DataFrame:
        part_reader = reader.options(
            pathGlobFilter=_PART_FILE_GLOB, ignoreInvalidPartitionPaths=True
        )
        df = part_reader.schema(f"{schema}, file_name STRING").load(self.location.path)
        is_in_partition_dir = F.col("_metadata.file_path").contains(
            self._prefix + OUTPUT_PREFIX
        )
        filtered_df = df.where(
            is_in_partition_dir & F.col("file_name").endswith(self.suffix)
        )
        return filtered_df.select(
            decode_partition_value(F.col("file_name")).alias("file_name"),
            *df.columns[:-1],
        )

    def _scan_plain(self, reader: Reader, schema: str) -> DataFrame:
        """Scan plain files. Spark filters the file listing, so no other files are opened."""
        recursive_reader = reader.schema(schema).option("recursiveFileLookup", True)
        df = recursive_reader.option("pathGlobFilter", f"*{self.suffix}").load(
            self.location.path
        )
        file_name = F.col("_metadata.file_name")
        is_direct_child = F.col("_metadata.file_path").endswith(
            F.concat(F.lit(self._prefix), file_name)
        )
        visible_df = df.where(is_direct_child & ~is_hidden_name(file_name))
        return visible_df.select(percent_decode(file_name).alias("file_name"), "*")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _configure_text_reader(reader: Reader) -> Reader:
    return reader.format("text").option("lineSep", "\n")


def _get_data_lines(text: DataFrame) -> DataFrame:
    return _drop_empty_lines(
        text.withColumn("is_header", _is_first_line()).where(~F.col("is_header"))
    )


def _drop_empty_lines(text: DataFrame) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), remove_suffix("value", "\r")).otherwise(value)
    return text.where(~value.isin("", "\r")).select("file_name", line.alias("line"))


def _is_first_line() -> Column:
    """Flag the first line of each file, relying on scan order to avoid a shuffle.

    The CSV reader could also skip headers, but it silently drops whitespace-only lines.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(
                np.concatenate([values[:1] != previous, values[1:] != values[:-1]])
            )
            previous = values[-1] if len(values) else previous

    block_start = F.col("_metadata.file_block_start")
    split_id = F.xxhash64("_metadata.file_path", block_start)
    return differs_from_previous.asNondeterministic()(split_id) & (block_start == 0)
