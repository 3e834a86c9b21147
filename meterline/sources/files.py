"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Hadoop path."""

    def __init__(self, spark: SparkSession, *parts: str):
        self._spark = spark
        self.path = posixpath.join(*parts)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @staticmethod
    def of_uri(spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        return Location(spark, unquote(uri))

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or directory."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modification_time(self) -> float:
        return (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            / 1000
        )

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._entries()]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time, in epoch seconds on the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._entries()
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create a new file atomically. Return False if the path already exists."""
        temp_file = Location(
            self._spark, posixpath.dirname(self.path), f".{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(text)
        if not self.exists() and self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            return True
        self._file_system.delete(temp_file._hadoop_path, False)
        return False

    def _entries(self) -> list:
        return (
            list(self._file_system.listStatus(self._hadoop_path))
            if self.exists()
            else []
        )


class ManagedLocation(Location):
    """A new, uniquely named path in a directory. Only managed locations support deletion."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, parent_dir, self.name)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_entry(self, name: str) -> None:
        """Delete the named entry from this directory."""
        for status in self._entries():
            if status.getPath().getName() == name:
                self._file_system.delete(status.getPath(), True)

    def remove_at_exit(self) -> None:
        """Mark this path, which must already exist, for deletion when the Spark application ends."""
        self._file_system.deleteOnExit(self._hadoop_path)
