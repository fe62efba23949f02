"""Parquet tables with atomic commits, for jobs that update or overwrite their earlier output.

Spark's overwrite mode deletes before it writes, so readers can see a partial table and a crash can lose
data. Here each commit writes new directories, then publishes a small JSON manifest listing the active ones::

    <table>/<write id>/event_date=2025-03-10/part-00000.parquet
    <table>/_versions/0000000007.json

A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from kerbflow.functions.clock import DAY_S, time_bucket
from kerbflow.operators.grouping import union_by_name
from kerbflow.sources.files import Folder

# How long a superseded version remains readable, in seconds. Defaults to one day.
RETENTION_SETTING = "spark.kerbflow.retentionSeconds"

_VERSIONS = "_versions"
_WHOLE_TABLE = ""
# Start of the years 2000 and 2100, in epoch seconds.
_CENTURY_S = (946_684_800, 4_102_444_800)


class BatchId(NamedTuple):
    """A micro-batch identifier. It is stable across replays, so sinks can skip batches already committed."""

    stream: str
    number: int


# Batch ID for the backfill that runs before a table's stream starts, so a restart does not repeat it.
INITIAL_LOAD = BatchId("initial load", 0)


def _iter_versions(table: Folder) -> Iterator[dict]:
    """Iterate over a table's version manifests, newest first."""
    names = (
        name for name in reversed(table.names(_VERSIONS)) if name.endswith(".json")
    )
    return (json.loads(table.read_text(f"{_VERSIONS}/{name}")) for name in names)


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by the ``partition_by`` column.

    The partition column is stored only in directory names: ``read`` accepts its values as strings and
    omits it from the result. Writes with a ``BatchId`` are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._retention_s = float(spark.conf.get(RETENTION_SETTING, None) or DAY_S)
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, set[str]]] = deque()
        self._head = {
            "version": 0,
            "partition_by": partition_by,
            "partitions": {},
            "batches": {},
        }
        self._head = self._newest_head()
        if self._head["partition_by"] != partition_by:
            raise ValueError(
                f"{path} is divided by {self._head['partition_by']}, not by {partition_by}"
            )
        if not self.exists and set(self._folder.names()) - {_VERSIONS, *self._writes()}:
            raise ValueError(f"{path} holds other data than a versioned table")

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        folder = Folder(spark, path)
        return not folder.is_file() and folder.exists(_VERSIONS)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table, reading its partition column from the latest manifest."""
        for manifest in _iter_versions(Folder(spark, path)):
            return cls(spark, path, manifest["partition_by"])
        raise FileNotFoundError(f"no table has been written to {path}")

    @property
    def exists(self) -> bool:
        return self._head["version"] > 0

    @property
    def partitions(self) -> list[str]:
        return sorted(self._head["partitions"])

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active Parquet directories for the given partitions, or for the whole table."""
        return [f"{self._folder.path}/{name}" for name in self._live(partitions)]

    def size(self, partitions: Collection[str] | None = None) -> int:
        return sum(self._folder.size(name) for name in self._live(partitions))

    def unused_folders(self) -> list[str]:
        """List orphaned directories that no retained version references. Delete them only when no writer is running."""
        orphans = {
            name
            for write_id in self._writes()
            for name in self._partition_folders(write_id).values()
        }
        for manifest in _iter_versions(self._folder):
            orphans.difference_update(*manifest["partitions"].values())
            if self._has_expired(manifest.get("published", 0)):
                break
        return [f"{self._folder.path}/{name}" for name in sorted(orphans)]

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). ``schema`` is the fallback before the first write."""
        if not self._written:
            self._head = self._newest_head()
        return self._read_folders(self._live(partitions), schema)

    def read_with_partition(self, data_type: str) -> DataFrame:
        """Read all rows with the partition column appended as ``data_type``. Supports partition pruning."""
        schema = StructType(
            [
                *self.read().schema,
                *StructType.fromDDL(f"{self.partition_by} {data_type}"),
            ]
        )
        reader = self.spark.read.schema(schema)
        root = self._folder.path
        scans = [
            reader.option("basePath", f"{root}/{write_id}").parquet(
                *(f"{root}/{name}" for name in names)
            )
            for write_id, names in groupby(
                sorted(self._live(None)), lambda name: name.partition("/")[0]
            )
        ]
        return union_by_name(scans) if scans else reader.parquet()

    def split_last_append(
        self, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pre-existing rows and the new rows of the partitions that ``append`` just returned."""
        partition_dirs = [self._head["partitions"][key] for key in partitions]
        existing_dirs = [name for names in partition_dirs for name in names[:-1]]
        return self._read_folders(existing_dirs), self._read_folders(
            [names[-1] for names in partition_dirs]
        )

    def has(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        last_batch = self._head["batches"].get(batch.stream) if batch else None
        return last_batch is not None and last_batch["number"] >= batch.number

    def append(self, df: DataFrame, batch: BatchId | None = None) -> list[str]:
        """Append rows and return the partitions written."""
        return self.replace(df, (), batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: BatchId | None = None,
        rows_per_file: int | None = None,
    ) -> list[str]:
        """Overwrite the given partitions (default: all) with ``df`` and return the partitions written."""
        if self.has(batch):
            return self._head["batches"][batch.stream]["partitions"]

        write_id = uuid.uuid4().hex
        partition_cols = [self.partition_by] if self.partition_by else []
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**write_options).partitionBy(*partition_cols).parquet(
            f"{self._folder.path}/{write_id}"
        )
        added_dirs = self._partition_folders(write_id)
        replaced_dirs = set(self._live(partitions))

        active_dirs = {
            key: names
            for key, names in self._head["partitions"].items()
            if replaced_dirs.isdisjoint(names)
        }
        for key, name in added_dirs.items():
            active_dirs[key] = [*active_dirs.get(key, ()), name]
        batches = dict(self._head["batches"])
        if batch:
            batches[batch.stream] = {
                "number": batch.number,
                "partitions": sorted(added_dirs),
            }
        manifest = {
            "version": self._head["version"] + 1,
            "published": time.time(),
            "partition_by": self.partition_by,
            "partitions": active_dirs,
            "batches": batches,
            "schema": df.drop(*partition_cols).schema.jsonValue(),
        }
        if self._newest_head()["version"] != self._head["version"]:
            raise FileExistsError(f"another writer has changed {self._folder.path}")
        self._folder.publish_text(self._version_file(manifest), json.dumps(manifest))
        self._head = manifest

        self._written.update(
            added_dirs.values(), [write_id, self._version_file(manifest)]
        )
        self._clear_own()
        return sorted(added_dirs)

    def coalesce(
        self,
        most_folders: int = 64,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Compact partitions that appends have fragmented into more than ``most_folders`` directories.

        ``merge`` optionally reduces each partition's rows. Sorting by ``order`` enables page skipping on its
        first column.
        """
        for key, names in list(self._head["partitions"].items()):
            if len(names) > most_folders:
                df = self.read([key])
                df = (merge(df) if merge else df).hint("rebalance")
                df = df.sortWithinPartitions(*order) if order else df
                self.replace(
                    (
                        df.withColumn(self.partition_by, lit(key))
                        if self.partition_by
                        else df
                    ),
                    [key],
                )

    def _newest_head(self) -> dict:
        return next(_iter_versions(self._folder), self._head)

    def _writes(self) -> list[str]:
        return [
            name for name in self._folder.names() if re.fullmatch("[0-9a-f]{32}", name)
        ]

    def _read_folders(
        self, names: list[str], schema: StructType | None = None
    ) -> DataFrame:
        if self.exists:
            schema = StructType.fromJson(self._head["schema"])
        elif schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*(f"{self._folder.path}/{name}" for name in names))
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
        return df if names else df.limit(0)

    def _live(self, partitions: Collection[str] | None) -> list[str]:
        selected = self.partitions if partitions is None else partitions
        return [
            name for key in selected for name in self._head["partitions"].get(key, ())
        ]

    def _partition_folders(self, write_id: str) -> dict[str, str]:
        if not self.partition_by:
            return {_WHOLE_TABLE: write_id}
        prefix = f"{self.partition_by}="
        names = (
            name for name in self._folder.names(write_id) if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{write_id}/{name}" for name in names}

    def _clear_own(self) -> None:
        """Delete superseded files past the retention period. Only files written by this instance are deleted."""
        active_dirs = self._live(None)
        in_use = {
            self._version_file(self._head),
            *active_dirs,
            *(name.partition("/")[0] for name in active_dirs),
        }
        self._superseded.append((time.time(), self._written - in_use))
        self._written &= in_use
        while self._superseded and self._has_expired(self._superseded[0][0]):
            for name in self._superseded.popleft()[1]:
                self._folder.remove(name)

    def _has_expired(self, superseded_at: float) -> bool:
        return time.time() - superseded_at >= self._retention_s

    @staticmethod
    def _version_file(manifest: dict) -> str:
        return f"{_VERSIONS}/{manifest['version']:010d}.json"


class PeriodTable(VersionedTable):
    """A table partitioned by event-time period, so a batch affects only the periods it has rows in.

    Timestamps before the year 2000 are clamped into one partition, and those from 2100 onward into another.
    This prevents faulty clocks from spreading a batch across millions of possible daily partitions.
    """

    def __init__(self, spark: SparkSession, path: str, period_s: int = DAY_S) -> None:
        super().__init__(spark, path, partition_by=f"period_{period_s}s")
        self._period_s = period_s

    def period(self, column: str = "event_time") -> Column:
        bucket = time_bucket(column, self._period_s)
        min_bucket = (_CENTURY_S[0] - 1) // self._period_s
        max_bucket = _CENTURY_S[1] // self._period_s
        clamped = (
            when(bucket < min_bucket, min_bucket)
            .when(bucket > max_bucket, max_bucket)
            .otherwise(bucket)
        )
        return clamped.cast("string").alias(self.partition_by)

    def periods_of(self, df: DataFrame, column: str = "event_time") -> list[str]:
        return [row[0] for row in df.select(self.period(column)).distinct().collect()]

    def divide(self, df: DataFrame, period: Column | None = None) -> DataFrame:
        """Add the partition column and rebalance on it to produce a few evenly sized files per partition."""
        partitioned_df = df.withColumn(
            self.partition_by, self.period() if period is None else period
        )
        return partitioned_df.hint("rebalance", self.partition_by)


class UpsertTable:
    """A keyed, merge-on-read table whose upsert cost scales with the changes rather than the table size.

    ``merge`` reduces rows to one per key. It must preserve the schema and be commutative and associative.
    Data is stored in LSM-style layers, each larger than all newer layers combined. An upsert compacts
    the changes with the small recent layers and any layer that the newer ones have outgrown, so write
    amplification is logarithmic. Reads merge the remaining layers. Layers are sorted by their first
    column, so a selective filter on that column skips most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        small_layer_bytes: int = 256 << 20,
    ) -> None:
        self._layers = VersionedTable(spark, path, partition_by="layer")
        self._merge = merge
        self._small_layer_bytes = small_layer_bytes

    @property
    def layer_count(self) -> int:
        return len(self._layers.partitions)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the merged rows, optionally applying ``key_filter`` to select keys before merging."""
        df = key_filter(self._layers.read()) if key_filter else self._layers.read()
        return self._merge(df) if self.layer_count > 1 else df

    def upsert(self, changes: DataFrame, batch: BatchId | None = None) -> None:
        layers = [str(i) for i in range(self.layer_count)]
        sizes = [self._layers.size([layer]) for layer in layers]
        level = 0
        while level < len(sizes) and sizes[level] > max(
            self._small_layer_bytes, sum(sizes[level + 1 :])
        ):
            level += 1
        if layers[level:]:
            changes = changes.unionByName(self._layers.read(layers[level:]))
        merged_df = self._merge(changes).withColumn("layer", lit(level))
        self._layers.replace(
            merged_df.sortWithinPartitions("layer", merged_df.columns[0]),
            layers[level:],
            batch,
        )
