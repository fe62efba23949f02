"""Data lake storage with one Parquet dataset per feed under a common root."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.feeds import FEEDS, Feed
from kerbflow.sources.files import read_parquet_stream
from kerbflow.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Lake:
    """Datasets stored at ``root/layout``, with streaming checkpoints in ``root/checkpoints``.

    ``files_per_batch`` limits the number of files a stream reads per micro-batch.
    A ``trusted`` lake is assumed to match the feed schemas, so schema validation is skipped.
    """

    spark: SparkSession
    root: str
    layout: str = "data/{name}"
    files_per_batch: int | None = None
    trusted: bool = False

    def dataset(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.format(name=name)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def dated_table(self, name: str) -> VersionedTable:
        """Return the dataset as a date-partitioned table, the format used by a compacted lake."""
        return VersionedTable(self.spark, self.dataset(name), partition_by="event_date")

    def open(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset, including any partition columns. Infer the schema if ``schema`` is omitted.

        Uncommitted files are ignored.
        """
        if VersionedTable.exists_at(self.spark, self.dataset(name)):
            return self.dated_table(name).read_with_partition("date")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.dataset(name)
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed's records, converting from the legacy schema if needed. Raise if a column is missing."""
        stored_feed = self._as_stored(feed)
        return _convert_columns(
            self.open(feed.name, stored_feed.schema), stored_feed, feed
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the feed's existing records, followed by new ones as they land."""
        if VersionedTable.exists_at(self.spark, self.dataset(feed.name)):
            raise ValueError(
                f"{feed.name} is a dated table, whose folders get replaced; stream the landed dataset"
            )
        stored_feed = self._as_stored(feed)
        path = self.dataset(feed.name)
        # Disable partition discovery: the first date partition added to an empty dataset would change the schema.
        df = read_parquet_stream(
            self.spark,
            path,
            stored_feed.schema,
            self.files_per_batch,
            recursiveFileLookup=True,
        )
        return _convert_columns(df, stored_feed, feed)

    def register(self, feeds: Iterable[Feed] = FEEDS) -> None:
        """Register each dataset as a temporary view named after its feed."""
        for feed in feeds:
            stored_feed = self._as_stored(feed)
            df = self.open(feed.name, stored_feed.schema)
            partition_columns = [
                name for name in df.columns if name not in stored_feed.columns
            ]
            _convert_columns(
                df, stored_feed, feed, *partition_columns
            ).createOrReplaceTempView(feed.name)

    def sql(self, statement: str, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """Run a Spark SQL statement with the feeds registered as temporary views."""
        self.register(feeds)
        return self.spark.sql(statement)

    def _as_stored(self, feed: Feed) -> Feed:
        """Return the current or legacy feed definition matching the stored schema, or ``feed`` if there is no data."""
        if self.trusted or self.open(feed.name, feed.schema).isEmpty():
            return feed
        stored_columns = set(self.open(feed.name).columns)
        for candidate in (feed, feed.in_legacy_layout()):
            if stored_columns.issuperset(candidate.columns):
                return candidate
        missing_columns = ", ".join(
            name for name in feed.columns if name not in stored_columns
        )
        raise ValueError(f"the dataset {feed.name} lacks the columns {missing_columns}")


def _convert_columns(
    df: DataFrame, source_feed: Feed, target_feed: Feed, *extra_columns: str
) -> DataFrame:
    select_exprs = (
        (
            dst.name
            if src == dst
            else f"CAST({src.name} AS {dst.data_type.simpleString()}) AS {dst.name}"
        )
        for src, dst in zip(source_feed.fields, target_feed.fields)
    )
    return df.selectExpr(*select_exprs, *extra_columns)
