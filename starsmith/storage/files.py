"""Basic file operations for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession

PARQUET_OPTIONS = {
    # High-cardinality columns (keys, order numbers) overflow any dictionary. Falling back from
    # dictionary encoding early makes writes a third faster.
    "parquet.dictionary.page.size": 64 << 10,
    # A folder is only referenced after its write completes, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self, name: str = "") -> None:
        """Create this folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder atomically. Raise ``FileExistsError`` if the target exists."""
        if new_name in self:
            raise FileExistsError(self / new_name)
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")
