"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from purchase_cadence.scaling.workspace import new_work_dir


class Folder:
    """A handle to a directory that may not exist yet. Its methods never delete or overwrite."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toUri().toString()

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self._files.exists(self._at(relative_path))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted names of the entries directly under this directory, or under `subdir`."""
        statuses = (
            self._files.listStatus(self._at(subdir)) if self.holds(subdir) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def create(self, relative_path: str, content: bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._at(relative_path), False)) as stream:
            stream.write(content)

    def read(self, relative_path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, relative_path: str, new_path: str) -> None:
        """Rename a file or directory, failing if `new_path` exists. This is atomic on HDFS and local disks."""
        self._files.mkdirs(self._at(new_path).getParent())
        if self.holds(new_path) or not self._files.rename(
            self._at(relative_path), self._at(new_path)
        ):
            raise OSError(
                f"Could not rename {relative_path} to {new_path} in {self.path}."
            )

    def _at(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a temporary work directory, which is deleted when the block exits."""
    folder = Folder(spark, new_work_dir(spark, label))
    try:
        yield folder.path
    finally:
        folder._files.delete(folder._at(""), True)
