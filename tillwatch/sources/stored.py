"""Versioned Parquet tables that support replace, append and merge.

Plain Parquet has no ``MERGE``, and a directory cannot be overwritten atomically or while it is
being read. Each write therefore goes to a new version directory, whose commit file lists the
directories that make up the table. A table supports only one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.times import in_period
from tillwatch.session import cached
from tillwatch.sources.locations import HadoopPath, OutputVersion, list_version_names

CommitMarker = int | str | list
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def upserted(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``fresh``, plus the rows of ``stored`` with no match on ``keys``."""
    return stored.join(fresh, list(keys), "left_anti").unionByName(fresh)


class TransactionalTable:
    """A table with atomic commits.

    A write may include ``mark``, an increasing commit marker such as a batch ID or date, which is
    committed with the data. Writes at or below the committed marker are skipped, so replays are
    idempotent.
    """

    write_options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = HadoopPath(spark, path)

    def exists(self) -> bool:
        return OutputVersion.newest(self.location) is not None

    def mark(self) -> CommitMarker | None:
        """Return the highest committed marker."""
        return self._notes()["mark"]

    def has_reached(self, mark: CommitMarker | None) -> bool:
        committed_mark = None if mark is None else self.mark()
        return committed_mark is not None and committed_mark >= mark

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(lambda folder: True)

    def replace(self, df: DataFrame, mark: CommitMarker | None = None) -> Self:
        return self._commit(df, lambda folder: True, mark)

    def append(self, df: DataFrame, mark: CommitMarker | None = None) -> Self:
        return self._commit(df, lambda folder: False, mark)

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFn, mark: CommitMarker | None = None
    ) -> Self:
        """Write ``merge_fn(stored rows, updates_df)``, or ``updates_df`` if the table is new."""
        return self.replace(
            merge_fn(self.read(), updates_df) if self.exists() else updates_df, mark
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], mark: CommitMarker | None = None
    ) -> Self:
        """Insert ``df``, replacing all stored rows that match on ``keys``."""
        return self.merge(df, partial(upserted, keys=keys), mark)

    def forget_mark(self) -> None:
        """Reset the commit marker so that any marker is accepted again, keeping the data."""
        if self.exists():
            metadata = self._notes()
            OutputVersion.begin(self.location).commit(**metadata | {"mark": None})

    def superseded(self, keep: int = 1) -> list[str]:
        """List the version directories that the last ``keep`` commits do not reference.

        They are not deleted here, because only an operator knows when all readers have finished.
        """
        referenced_versions = set()
        unreferenced_paths = []
        for name in list_version_names(self.location):
            version = OutputVersion(name, self.location / name)
            if keep <= 0 and referenced_versions:
                unreferenced_paths += (
                    [] if name in referenced_versions else [version.location.path]
                )
            elif version.is_committed():
                folders = version.notes().get("folders", [])
                referenced_versions |= {
                    name,
                    *(folder.partition("/")[0] for folder in folders),
                }
                keep -= 1
        return unreferenced_paths

    def _notes(self) -> dict:
        latest = OutputVersion.newest(self.location)
        return {
            "schema": None,
            "folders": [],
            "mark": None,
            **(latest.notes() if latest else {}),
        }

    def _read(self, should_read: Callable[[str], bool]) -> DataFrame:
        metadata = self._notes()
        if metadata["schema"] is None:
            raise FileNotFoundError(f"No run has finished writing {self.location.path}")
        paths = [
            f"{self.location.path}/{name}"
            for name in metadata["folders"]
            if should_read(name)
        ]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        mark: CommitMarker | None,
    ) -> Self:
        if not self.has_reached(mark):
            previous_metadata = self._notes()
            version = OutputVersion.begin(self.location)
            new_folders = self._write(df, version)
            version.commit(
                schema=df.schema.jsonValue(),
                folders=[
                    name
                    for name in previous_metadata["folders"]
                    if not should_replace(name)
                ]
                + new_folders,
                mark=previous_metadata["mark"] if mark is None else mark,
            )
        return self

    def _write(self, df: DataFrame, version: OutputVersion) -> list[str]:
        df.write.options(**self.write_options).parquet(version.location.path)
        return [version.name]


class PartitionedTable(TransactionalTable, ABC):
    """A partitioned table of ``series_id`` rows. A merge rewrites only the affected partitions."""

    partition_name: str

    @abstractmethod
    def partition(self) -> Column:
        """Return the partition expression, which must have at most a few thousand values."""

    def around(self, updates_df: DataFrame) -> DataFrame:
        """Read the stored rows of the partitions affected by ``updates_df``."""
        affected_partitions = self._folders_of(updates_df)
        return self._read(lambda folder: _base_name(folder) in affected_partitions)

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFn, mark: CommitMarker | None = None
    ) -> Self:
        if not self.exists() or self.has_reached(mark):
            return self.replace(updates_df, mark)
        with cached(updates_df):
            affected_partitions = self._folders_of(updates_df)

            def is_affected(folder: str) -> bool:
                return _base_name(folder) in affected_partitions

            if affected_partitions:
                self._commit(
                    merge_fn(self._read(is_affected), updates_df), is_affected, mark
                )
        return self

    def _folders_of(self, df: DataFrame) -> set[str]:
        partition_values = df.select(self.partition()).distinct().collect()
        return {f"{self.partition_name}={value}" for (value,) in partition_values}

    def _write(self, df: DataFrame, version: OutputVersion) -> list[str]:
        partition_col = self.partition_name
        sort_columns = [
            column for column in ("series_id", "txn_date") if column in df.columns
        ]
        rebalanced_df = df.withColumn(partition_col, self.partition()).hint(
            "rebalance", partition_col
        )
        writer = rebalanced_df.sortWithinPartitions(
            partition_col, *sort_columns
        ).write.options(**self.write_options)
        writer.partitionBy(partition_col).parquet(version.location.path)
        partition_dirs = [
            entry
            for entry in version.location.listing()
            if entry.startswith(f"{partition_col}=")
        ]
        return [f"{version.name}/{entry}" for entry in sorted(partition_dirs)]


class WeekPartitionedTable(PartitionedTable):
    """A table partitioned by week of ``txn_date``, suited to recent updates to a long history."""

    partition_name = "week"

    def partition(self) -> Column:
        return F.trunc(F.col("txn_date").cast("date"), "week").cast("string")

    def between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning partitions outside that range."""
        first_week = _week_folder(start or datetime.min)
        last_week = _week_folder(end or datetime.max)
        df = self._read(lambda folder: first_week <= _base_name(folder) <= last_week)
        return df.where(in_period(start, end))

    def replace_since(self, cutoff: datetime, df: DataFrame) -> Self:
        """Replace all stored rows at or after ``cutoff`` with ``df``."""

        def is_affected(folder: str) -> bool:
            return _base_name(folder) >= _week_folder(cutoff)

        if self.exists():
            df = self._read(is_affected).where(in_period(None, cutoff)).unionByName(df)
        return self._commit(df, is_affected, None)


class HashPartitionedTable(PartitionedTable):
    """A table with 32 hash partitions on ``series_id``, suited to rewriting a few whole groups."""

    partition_name = "groups"

    def partition(self) -> Column:
        return F.pmod(F.xxhash64("series_id"), 32)

    def replace_groups(
        self, groups_df: DataFrame, df: DataFrame, mark: CommitMarker | None = None
    ) -> Self:
        """Replace all rows of the groups in ``groups_df`` with ``df``.

        Every row of ``df`` must belong to one of those groups.
        """

        def replace_group_rows(
            stored: DataFrame, changed_groups_df: DataFrame
        ) -> DataFrame:
            return stored.join(changed_groups_df, "series_id", "left_anti").unionByName(
                df
            )

        return (
            self.merge(groups_df, replace_group_rows, mark)
            if self.exists()
            else self.replace(df, mark)
        )


def _week_folder(timestamp: datetime) -> str:
    return f"week={timestamp.date() - timedelta(days=timestamp.weekday())}"


def _base_name(folder: str) -> str:
    return folder.rpartition("/")[2]
