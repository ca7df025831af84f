"""Utilities for working with small files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around a location's Hadoop FileSystem that accepts string paths."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def size(self, path: str) -> int:
        """Return the total size of a directory in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a directory without overwriting any existing contents of ``target``."""
        renamed = self._system.rename(self._path(source), self._path(target))
        if not renamed and not self.exists(target):
            raise OSError(f"could not rename {source} to {target}")
