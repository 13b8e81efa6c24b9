"""Helpers to list, rename, read and write files on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in ascending order."""
        statuses = self.system.globStatus(self.path(pattern))
        return sorted(status.getPath().toString() for status in statuses or ())

    def last_matching(self, pattern: str) -> str | None:
        """Return the last :meth:`matching` path, if any, without fetching the rest from the JVM."""
        statuses = self.system.globStatus(self.path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def rename(self, src: str, dst: str) -> None:
        """Rename a file, failing if the destination already exists."""
        dst_path = self.path(dst)
        if self.system.exists(dst_path) or not self.system.rename(
            self.path(src), dst_path
        ):
            raise OSError(f"Cannot rename {src} to {dst}.")

    def read_text(self, file_path: str) -> str:
        """Read a small file into a string."""
        with closing(self.system.open(self.path(file_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, file_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self.system.create(self.path(file_path), False)) as stream:
            stream.write(text.encode())
