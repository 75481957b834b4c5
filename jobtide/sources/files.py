"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files the scan skips.

    Spark already holds this list, so it is converted to a DataFrame without leaving the JVM.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toVector()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the OS path for a ``file:`` location, or None on any other file system."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._system.getFileStatus(self._path).isDirectory()

    def entries(self) -> list[Location]:
        """List the child files and folders visible to Spark, or return ``[self]`` for a file."""
        if not self.is_folder():
            return [self]
        names = sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def files(self) -> list[Location]:
        """Recursively list the files visible to Spark."""
        if not self.is_folder():
            return [self]
        return [file for entry in self.entries() for file in entry.files()]

    def file_count(self) -> int:
        """Return the number of files at or below this location."""
        return self._system.getContentSummary(self._path).getFileCount()

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(str(self))

    def create_temporary_folder(self) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"jobtide-{uuid.uuid4().hex}"
        self._system.mkdirs(folder._path)
        self._system.deleteOnExit(folder._path)
        return folder
