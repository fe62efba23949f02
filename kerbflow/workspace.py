"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.files import Folder, write_and_read

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the checkpoint directory to truncate its lineage.

    Unlike an RDD checkpoint, a table gives the planner accurate size statistics, so later joins broadcast
    it only if it really is small. The table is kept until the application exits.
    """
    return IterationState(rows.sparkSession).save(rows)


class IterationState:
    """The materialized state of an iterative computation. Saving a state deletes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, scratch_folder(spark, "stage"))
        self._folder.create()
        self._folder.remove_on_exit()
        self._saved = 0

    def save(self, rows: DataFrame) -> DataFrame:
        materialized_df = write_and_read(rows, f"{self._folder.path}/{self._saved + 1}")
        if self._saved:
            self._folder.remove(str(self._saved))
        self._saved += 1
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently in a thread pool, raising if any fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
