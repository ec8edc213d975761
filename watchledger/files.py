"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def digest(values: list) -> str:
    """Return a short hash of a list of values, computed from its ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


class Folder:
    """A folder on the cluster's shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's URI, size and modification time in epoch milliseconds."""
        pending_paths = [self._hadoop_path(self.path)]
        while pending_paths:
            for entry in self._fs.listStatus(pending_paths.pop()):
                if entry.isDirectory():
                    pending_paths.append(entry.getPath())
                else:
                    yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs of the entries that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._child(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        entries = self._fs.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``. Only temporary folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)
