"""File access through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """Lightweight file and metadata operations within a single directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._entry("").getFileSystem(hadoop_conf)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and authority) so it resolves the same on every node."""
        return self._file_system.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        return self._file_system.isFile(self._entry(name))

    def create(self) -> None:
        self._file_system.mkdirs(self._entry(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(name))
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file or, recursively, a subdirectory."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        self._file_system.delete(self._entry(name), True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._entry(""))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a single Parquet file, or a directory's existing files followed by new ones.

    If the directory is another streaming query's sink, only committed files are read.
    """
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        parent, separator, file_name = re.sub(
            r"([\\*?\[\]{},])", r"\\\1", path
        ).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet dataset and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
