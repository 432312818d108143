"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of all files at or under `paths`."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_paths = map(spark._jvm.org.apache.hadoop.fs.Path, paths)
    return sum(
        path.getFileSystem(hadoop_conf).getContentSummary(path).getLength()
        for path in hadoop_paths
    )


class Folder:
    """A directory on any Hadoop file system. Names passed to its methods are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_class(self.resolve(name))

    def resolve(self, name: str) -> str:
        """Return the fully qualified path for `name`. An already qualified path is returned unchanged."""
        return name if urlparse(name).scheme else f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.resolve(name))


class TemporaryFolder(Folder):
    """A uniquely named directory under `parent`. The only `Folder` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/guildhall-{uuid.uuid4().hex}")

    def holds(self, path: str) -> bool:
        return f"{path}/".startswith(f"{self.path}/") and ".." not in path.split("/")

    def remove(self, child_path: str | None = None) -> None:
        """Recursively delete the directory, or only the fully qualified `child_path` within it."""
        if child_path is not None and not self.holds(child_path):
            raise ValueError(f"{child_path} does not lie in {self.path}.")
        self._fs.delete(self._path_class(child_path or self.path), True)
