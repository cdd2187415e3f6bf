"""Helpers for small files on any Hadoop file system configured in the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, meant for files of a few kilobytes."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def absolute_path(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def bytes_in(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._new_path(self._path, name)).getLength()

    def size_of(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if there is no such file."""
        file_path = self._new_path(self._path, name)
        return (
            self._fs.getFileStatus(file_path).getLen()
            if self._fs.isFile(file_path)
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class UniqueFolder(Folder):
    """A new, uniquely named directory under ``parent``. This library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self, relative_path: str = ".") -> None:
        """Recursively delete the directory, or one file or subdirectory in it."""
        self._fs.delete(self._new_path(self._path, relative_path), True)


class TemporaryFolder(UniqueFolder):
    """A directory for scratch data, created on initialization."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "tallyward-")
        self._fs.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
