"""Compaction and single-partition overwrites for datasets partitioned by UTC date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, xxhash64

from kerbflow.feeds import FEEDS, Feed
from kerbflow.functions.clock import utc_date
from kerbflow.operators.grouping import union_by_name
from kerbflow.operators.skew import broadcast_if_small
from kerbflow.sources.files import Folder
from kerbflow.sources.lake import Lake
from kerbflow.sources.versioned import VersionedTable
from kerbflow.workspace import run_concurrently, materialize


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_time"))


def write_by_date(df: DataFrame, table: VersionedTable) -> None:
    """Overwrite an entire date-partitioned table with ``df``."""
    table.replace(with_event_date(df).hint("rebalance", "event_date"))


def overwrite_date_partition(
    table: VersionedTable, df: DataFrame, partition_date: date
) -> None:
    """Atomically overwrite one date partition with the rows of ``df`` for that date.

    The partition's existing rows are removed even if ``df`` has none for that date. Other partitions are unchanged.
    """
    partition_df = with_event_date(df).filter(col("event_date") == partition_date)
    table.replace(partition_df.hint("rebalance"), [partition_date.isoformat()])


def _is_empty(feed: Feed) -> Column:
    """Return whether all feed columns are null, as happens when a payload cannot be parsed."""
    return expr(" AND ".join(f"{name} IS NULL" for name in feed.columns))


def compact_feeds(
    source: Lake,
    target: Lake,
    feeds: Sequence[Feed] = FEEDS,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact each dataset into a date-partitioned table, dropping exact duplicates and all-null rows.

    ``file_bytes`` is converted to rows per file using the source's average row size. The source is not modified,
    and a rerun overwrites the target. Returns a row count reconciliation per feed and date.
    """
    if any(target.dataset(feed.name) == source.dataset(feed.name) for feed in feeds):
        raise ValueError("a dataset cannot be compacted in place")

    def count_rows(lake: Lake, count_col: str) -> DataFrame:
        df = union_by_name(
            lake.read(feed).select(
                lit(feed.name).alias("feed"),
                "event_time",
                _is_empty(feed).alias("empty"),
            )
            for feed in feeds
        )
        by_date = with_event_date(df).groupBy("feed", "event_date")
        return by_date.agg(
            count("*").alias(count_col), count_if("empty").alias("empty_rows")
        )

    source_counts = materialize(count_rows(source, "rows_before"))
    rows_by_feed = dict(source_counts.groupBy("feed").sum("rows_before").collect())

    def compact_feed(feed: Feed) -> None:
        source_bytes = max(Folder(source.spark, source.dataset(feed.name)).size(), 1)
        rows_per_file = max(
            file_bytes * rows_by_feed.get(feed.name, 0) // source_bytes, 1
        )
        large_partitions = source_counts.filter(
            (col("feed") == feed.name) & (col("rows_before") > rows_per_file)
        )
        deduplicated_df = with_event_date(
            source.read(feed).filter(~_is_empty(feed)).distinct()
        )
        target.dated_table(feed.name).replace(
            _repartition_for_write(deduplicated_df, large_partitions, rows_per_file),
            rows_per_file=rows_per_file,
        )

    run_concurrently(source.spark, compact_feed, feeds)
    counts = union_by_name(
        [source_counts, count_rows(target, "rows_after").drop("empty_rows")]
    ).fillna(0)
    rows_before, empty_rows, rows_after = (
        F.sum(name) for name in ("rows_before", "empty_rows", "rows_after")
    )
    return counts.groupBy("feed", "event_date").agg(
        rows_before.alias("rows_before"),
        empty_rows.alias("empty_rows"),
        (rows_before - empty_rows - rows_after).alias("copies_removed"),
        rows_after.alias("rows_after"),
    )


def _repartition_for_write(
    df: DataFrame, large_partitions: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition by date, salting ``large_partitions`` into one bucket per output file for parallel writes.

    Each partition is sorted by event time so that readers can skip row groups when filtering on it.
    """
    file_counts = broadcast_if_small(
        large_partitions.selectExpr(
            "event_date AS busy_date", f"ceil(rows_before / {rows_per_file}) AS files"
        )
    )
    salt = pmod(xxhash64(*df.columns), "files")
    repartitioned_df = df.join(
        file_counts, expr("event_date <=> busy_date"), "left"
    ).repartition("event_date", salt)
    return repartitioned_df.select(*df.columns).sortWithinPartitions(
        "event_date", "event_time"
    )
