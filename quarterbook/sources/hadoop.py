"""Hadoop FileSystem helpers for small-file I/O and directory listings on any storage that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path_class(str(path))
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._folder).toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._fs.mkdirs(self._folder)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._folder)
        )

    def has_any(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ()) > 0

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False without overwriting if the target already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry within the folder. Return False without making changes if the target already exists."""
        target_path = self._child(new_name)
        self._fs.mkdirs(target_path.getParent())
        return not self._fs.exists(target_path) and self._fs.rename(
            self._child(name), target_path
        )

    def _child(self, name: str):
        return self._path_class(self._folder, name)


class TemporaryFolder(HadoopFolder):
    """A randomly named temporary folder. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/quarterbook-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._fs.cancelDeleteOnExit(self._folder)
        self._fs.delete(self._folder, True)
