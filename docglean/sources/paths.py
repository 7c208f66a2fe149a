"""Hadoop and Arrow path helpers for any file system that Spark can access."""

import re
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class HadoopPath:
    """A path, resolved against the session's default file system to a fully qualified ``uri``."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._java_path(path)
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(jvm_path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this path exists, or its child ``name`` if given."""
        return self._files.exists(self._java_path(f"{self.uri}/{name}"))

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._java_path(self.uri))

    def stamp(self) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        status = self._files.getFileStatus(self._java_path(self.uri))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._java_path(self.uri)) if self.exists() else ()
        )
        return [status.getPath().getName() for status in statuses]

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under the child path ``name``."""
        return self._files.getContentSummary(
            self._java_path(f"{self.uri}/{name}")
        ).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file under this path, along with any missing parent directories."""
        self._files.createNewFile(self._java_path(f"{self.uri}/{name}"))


def arrow_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for the ``uri`` of a :class:`HadoopPath`."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups("")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
