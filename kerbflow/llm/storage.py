"""Storage helpers for folders of custom-format files written directly by Spark tasks.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as the
folder's manifest, so readers never see orphaned files from failed or speculative attempts.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest"


def unique_file_name(partition_id: int, file_index: int, suffix: str) -> str:
    return f"part-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for range reads, which avoid downloading the whole file from an object store."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or length < 0 or offset + length > file.size():
        raise ValueError(
            f"bytes {offset} to {offset + length} lie outside a file of {file.size()}"
        )
    return file.read_at(length, offset)


def commit_manifest(files_df: DataFrame, folder: str) -> None:
    """Run the write tasks and commit their file list as the manifest. Fails if the manifest already exists."""
    files_df.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
