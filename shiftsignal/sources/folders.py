"""Directory operations on the cluster's file system: HDFS, an object store or a shared mount."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_MARKER_FILE = "marker.json"


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        if not self.has(name):
            return 0
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def names_in(self, subdir: str) -> list[str]:
        """List a subdirectory's entries (none if missing), skipping names with special characters."""
        path = self._hadoop_path(self / subdir)
        if not self._files.exists(path):
            return []
        # Fetch the listing as one "{path,path}" string to avoid several JVM calls per entry.
        listing = self._arrays.toString(
            self._file_util.stat2Paths(self._files.listStatus(path))
        )
        return re.findall(rf"/{re.escape(subdir)}/([\w=.-]+)[,}}]", listing)

    def create_marker(self, name: str, content: str) -> bool:
        """Atomically create a marker directory; return False if one exists with other content.

        The directory is written under a temporary name and then renamed. On HDFS and POSIX file
        systems the rename is atomic and never overwrites a non-empty directory.
        """
        temp_name = f"{name}-{uuid4().hex}"
        with closing(
            self._files.create(self._hadoop_path(self / f"{temp_name}/{_MARKER_FILE}"))
        ) as stream:
            stream.write(content.encode())
        self._files.rename(
            self._hadoop_path(self / temp_name), self._hadoop_path(self / name)
        )
        return self.read_marker(name) == content

    def read_marker(self, name: str) -> str:
        """Return the content written by ``create_marker``."""
        with closing(
            self._files.open(self._hadoop_path(self / f"{name}/{_MARKER_FILE}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_empty(self) -> bool:
        """Create this directory if it does not exist, and return whether it is empty."""
        path = self._hadoop_path(self.path)
        self._files.mkdirs(path)
        return len(self._files.listStatus(path)) == 0

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(self / name)
        path = self._hadoop_path(self / name)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return self / name
