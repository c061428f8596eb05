"""Directory listing, renaming and commit files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

COMMIT_FILE = "_COMMIT"


class HadoopPath:
    """A Hadoop file system path, for file operations and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._to_handle(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._files.getUri().getScheme() == "file"

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._handle = self._to_handle(child.path)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def keeps_accents(self) -> bool:
        """Return whether non-ASCII file names are supported.

        On a local file system, the JVM reads and writes file names in its locale's encoding.
        """
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding")
        return encoding == "UTF-8" or not self._is_local

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def listing(self) -> dict[str, bool]:
        """Map each entry name to whether it is a directory. Empty if the path does not exist."""
        if not self.exists():
            return {}
        if self._is_local:
            # List through Python, because the JVM silently omits names that it cannot decode.
            local_dir = Path(unquote(urlsplit(self.uri).path))
            return {entry.name: entry.is_dir() for entry in local_dir.iterdir()}
        entries = self._files.listStatus(self._handle)
        return {entry.getPath().getName(): entry.isDirectory() for entry in entries}

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    @contextmanager
    def draft_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Yield a unique staging subdirectory path, and delete the directory on exit."""
        staging_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._handle, True)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self.spark, f"{self.path}.draft")
        stream = self._files.create(temp_file._handle)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def dedicate_to(self, run_signature: str) -> None:
        """Record the run's parameters, or raise if the directory was initialized with others."""
        signature_file = self / "_PURPOSE"
        if not signature_file.exists():
            signature_file.write_text(run_signature)
        elif signature_file.read_text() != run_signature:
            raise ValueError(
                f"{self.path} holds {signature_file.read_text()}, not {run_signature}"
            )


@dataclass(frozen=True)
class OutputVersion:
    """A versioned output directory written by one run: ``v000001``, ``v000002`` and so on.

    A version becomes visible once it contains a commit file, so an interrupted run does not affect
    readers, and no run has to overwrite or delete earlier output.
    """

    name: str
    location: HadoopPath

    @classmethod
    def newest(cls, output_dir: HadoopPath) -> OutputVersion | None:
        """Return the latest committed version, if any."""
        versions = (
            cls(name, output_dir / name) for name in list_version_names(output_dir)
        )
        return next(filter(cls.is_committed, versions), None)

    @classmethod
    def begin(cls, output_dir: HadoopPath) -> OutputVersion:
        """Return a new version numbered after all existing ones, committed or not."""
        latest_name = next(iter(list_version_names(output_dir)), "v0")
        name = f"v{int(latest_name[1:]) + 1:06d}"
        return cls(name, output_dir / name)

    def is_committed(self) -> bool:
        return (self.location / COMMIT_FILE).exists()

    def commit(self, **metadata: object) -> None:
        (self.location / COMMIT_FILE).write_text(json.dumps(metadata))
        logging.getLogger(__name__).info("Committed %s", self.location.path)

    def notes(self) -> dict:
        return json.loads((self.location / COMMIT_FILE).read_text())


def list_version_names(output_dir: HadoopPath) -> list[str]:
    """Return the names of all versions, committed or not, newest first."""
    names = [name for name in output_dir.listing() if re.fullmatch(r"v\d{6,}", name)]
    return sorted(names, key=lambda name: int(name[1:]), reverse=True)
