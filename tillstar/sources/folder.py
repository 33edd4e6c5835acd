"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any Hadoop-compatible file system, such as HDFS, S3 or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop_path(self, path: str):
        return self._java("org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _location(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def _matches(self, pattern: str):
        """Return the matching paths as a JVM sequence, or None if there are no matches."""
        glob_path = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        statuses = self._file_system.globStatus(glob_path)
        if not statuses:
            return None
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return self._java("scala.Predef").genericWrapArray(paths)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        if (paths := self._matches(pattern)) is None:
            return []
        depth = pattern.count("/") + 1
        # Join the paths in the JVM to fetch them in a single Py4J call.
        joined = paths.mkString("\0")
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def list_into(self, pattern: str, manifest: "Folder") -> DataFrame:
        """Return each match's full ``path`` via a new manifest file, bypassing Python."""
        listing = self._java("scala.collection.mutable.StringBuilder")()
        if (paths := self._matches(pattern)) is not None:
            paths.addString(listing, "\0")
        stream = manifest._file_system.create(manifest._location, False)
        writer = self._java("java.io.OutputStreamWriter")(stream, "UTF-8")
        try:
            self._java("org.apache.commons.io.IOUtils").write(listing, writer)
        finally:
            writer.close()
        return self.spark.read.text(escape_glob(manifest.path), lineSep="\0").toDF(
            "path"
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder within this folder."""
        if not self._file_system.rename(
            (self / source)._location, (self / target)._location
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        stream = self._file_system.create((self / f"{name}.pending")._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.pending", name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier.

    This is the only folder type that is ever deleted.
    """

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.uri}/tillstar-{uuid4().hex}")
        self._file_system.deleteOnExit(self.create()._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
