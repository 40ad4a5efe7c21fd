"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper for Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. Paths without a scheme use the default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Lazily yield the names of entries matching the glob pattern, in descending order."""
        entries = self._system.globStatus((self / pattern)._location) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def rename(self, target: Folder) -> None:
        if self._system.exists(target._location):
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on Spark shutdown unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
