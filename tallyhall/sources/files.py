"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        if any(character in str(location) for character in "*?[]{}\\"):
            raise ValueError(
                f"Spark would read this folder's name as a pattern: {location}"
            )
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_of(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def subfolder_for_now(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        try:
            yield path.toString()
        finally:
            self._system.delete(path, True)

    def _path(self, name: str):
        return self._path_of(f"{self.uri}/{name}")
