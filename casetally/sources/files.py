"""Directory and marker file operations for any file system that Spark can write to."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def touch(self) -> None:
        """Create an empty file. It cannot be partially written, so it is a safe commit marker."""
        fs, path = self.resolve()
        fs.createNewFile(path)
