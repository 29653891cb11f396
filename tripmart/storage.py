"""Path utilities for any file system Spark supports: local, HDFS or an object store.

Intended only for path operations and small metadata files. Table data is always read and written by Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from os import PathLike
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str | PathLike | StoragePath):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self.uri.removesuffix('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def parent(self) -> StoragePath:
        return self._at(self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted URIs of non-hidden matches."""
        uris = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        )
        return sorted(uri for uri in uris if not _is_hidden(uri.rsplit("/", 1)[-1]))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def session_folder(self, prefix: str) -> StoragePath:
        """Create a subdirectory that is deleted when the Spark application exits."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create a subdirectory that is deleted when the ``with`` block exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    @contextmanager
    def tentative_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create a subdirectory that is deleted only if the ``with`` block raises."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        except Exception:
            self._fs.delete(folder._path, True)
            raise

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self.uri)

    def _at(self, uri: str) -> StoragePath:
        new_path = copy(self)
        new_path.uri = uri
        return new_path

    def _new_folder(self, prefix: str) -> StoragePath:
        folder = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(folder._path)
        return folder


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
