"""File utilities for any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def make(self) -> None:
        self._fs.mkdirs(self._path(""))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        self._fs.mkdirs(self._path(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(
                f"{self.location}/{new_name} has already been written by another job"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a randomly named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"
