"""File system operations for Hadoop-compatible storage."""

from __future__ import annotations

import posixpath

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop file system. ``str()`` returns the path to pass to Spark."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, posixpath.join(self._text, name))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file. Creation is atomic, so it can serve as a completion marker."""
        self._system.create(self._path).close()

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and register it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only for this application's own scratch tables."""
        self._system.delete(self._path, True)
