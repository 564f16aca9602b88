"""Folder operations on any file system that Spark can read."""

import json
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path, independent of the working directory."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names that match a glob, or an empty list if the folder is missing."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names`, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)

    def read_json(self, name: str) -> dict:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write `content` to a new JSON file, failing if the file already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._location) or []

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
