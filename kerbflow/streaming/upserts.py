"""Tables with one row per key, maintained by streaming upserts.

Each table is defined by an order-independent merge. Late records, batch boundaries and restarts
therefore cannot affect its final contents, and no watermark is needed to drop late data.
Each table is stored in ``root/table``, with its streaming checkpoint in ``root/checkpoint``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbflow.analytics.incidents import get_status_reports
from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.feeds import FEEDS, TICK_KEY, Feed
from kerbflow.functions.clock import follows_within, time_bucket
from kerbflow.functions.geo import POSITION_COLUMNS, filter_valid_locations
from kerbflow.functions.values import in_range_or_null, map_lookup
from kerbflow.operators.grouping import max_row_per_key
from kerbflow.sources.topics import Topics
from kerbflow.sources.versioned import (
    INITIAL_LOAD,
    BatchId,
    UpsertTable,
    VersionedTable,
)
from kerbflow.streaming.narrowing import build_key_filter
from kerbflow.streaming.runner import batch_sink, run_streams
from kerbflow.workspace import cached


class LiveTable(ABC):
    """Base class for tables maintained by upserting a stream of changes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = UpsertTable(spark, f"{root}/table", self._merge)
        self._checkpoint = f"{root}/checkpoint"

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge existing rows and incoming changes, which share a schema, into the rows to store."""

    def _apply(self, changes_df: DataFrame, interval: str | None) -> None:
        run_streams([batch_sink(changes_df, self._checkpoint, self._add)], interval)

    def _add(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        self._table.upsert(changes_df, batch_id)


class CurrentRecords(LiveTable):
    """The latest version of each record in a feed, keyed by id. A correction replaces the whole record."""

    _DELIVERY = {
        "broker_time": "timestamp",
        "partition_no": "int",
        "offset_no": "bigint",
    }

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        super().__init__(spark, root)
        self._feed = feed

    def fill(self, landed_df: DataFrame) -> None:
        """Backfill once from landed records. They have no broker metadata, so any message supersedes them."""
        null_metadata = {
            name: lit(None).cast(data_type)
            for name, data_type in self._DELIVERY.items()
        }
        self._table.upsert(
            landed_df.withColumns(null_metadata | {"landed": lit(True)}), INITIAL_LOAD
        )

    def follow(self, source: Topics, *, interval: str | None = None) -> None:
        records_df = source.stream_records(self._feed, keep=list(self._DELIVERY))
        self._apply(records_df.withColumn("landed", lit(False)), interval)

    def read(self) -> DataFrame:
        """Return the current records with an ``outcome`` column: kept, inserted or replaced."""
        outcome = (
            when(col("offset_no").isNull(), "kept")
            .when(col("landed"), "replaced")
            .otherwise("inserted")
        )
        return self._table.read().select(*self._feed.columns, outcome.alias("outcome"))

    def _merge(self, df: DataFrame) -> DataFrame:
        version = struct(
            *self._DELIVERY, *(name for name in self._feed.columns if name != "id")
        )
        grouped_by_id = df.filter(col("id").isNotNull()).groupBy("id")
        merged_df = grouped_by_id.agg(
            F.max(version).alias("newest"), F.max("landed").alias("landed")
        )
        return merged_df.select("id", "newest.*", "landed")


class LatestPositions(LiveTable):
    """The latest position of each device, by event time rather than arrival order."""

    def fill(self, vehicles_df: DataFrame) -> None:
        """Backfill once from landed records."""
        self._table.upsert(self._positions(vehicles_df), INITIAL_LOAD)

    def follow(self, vehicles_df: DataFrame, *, interval: str | None = None) -> None:
        self._apply(self._positions(vehicles_df), interval)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _positions(vehicles_df: DataFrame) -> DataFrame:
        return filter_valid_locations(filter_valid_tick_keys(vehicles_df)).select(
            *TICK_KEY, *POSITION_COLUMNS, in_range_or_null("speed").alias("speed")
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, ["device_id"], ["event_time", *POSITION_COLUMNS, "speed"]
        )


class IncidentBoard(LiveTable):
    """The incidents whose latest report is active, stored in ``root/board``.

    The underlying state table also retains resolved incidents, which prevents an older, late-arriving
    active report from reopening one. The board is partitioned by a hash of the incident id, and each batch
    rewrites only the affected buckets.
    """

    _REPORT = ("last_time", "resolved", "incident_type", "lat_lon")
    _BUCKETS = 16

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._board = VersionedTable(spark, f"{root}/board", partition_by="bucket")

    def follow(self, emergencies_df: DataFrame, *, interval: str | None = None) -> None:
        time_cols = dict.fromkeys(("first_time", "last_time"), col("event_time"))
        changes_df = get_status_reports(emergencies_df).withColumns(time_cols)
        self._apply(
            changes_df.select("incident_id", "first_time", *self._REPORT), interval
        )

    def read(self) -> DataFrame:
        return self._board.read()

    def _add(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert the batch, then refresh its incidents on the board, keeping only the unresolved ones."""
        bucket_col = (
            pmod(xxhash64("incident_id"), lit(self._BUCKETS))
            .cast("string")
            .alias("bucket")
        )
        with cached(changes_df):
            super()._add(changes_df, batch_id)
            affected_buckets = [
                row.bucket for row in changes_df.select(bucket_col).distinct().collect()
            ]
            active_df = self._table.read(
                build_key_filter(changes_df, "incident_id")
            ).filter("NOT resolved")
            updated_df = active_df.select(
                "incident_id", "incident_type", "lat_lon", "first_time", "last_time"
            )
            unchanged_df = self._board.read(affected_buckets, updated_df.schema).join(
                changes_df, "incident_id", "left_anti"
            )
            output_df = unchanged_df.unionByName(updated_df).select("*", bucket_col)
            self._board.replace(
                output_df.hint("rebalance", "bucket"), affected_buckets, batch_id
            )

    def _merge(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("incident_id").agg(
            F.min("first_time").alias("first_time"),
            F.max(struct(*self._REPORT)).alias("latest"),
        )
        return merged_df.select("incident_id", "first_time", "latest.*")


class DeviceSessions(LiveTable):
    """Per-device activity sessions across all topics, split at inactivity gaps longer than ``max_gap_s``."""

    def __init__(self, spark: SparkSession, root: str, max_gap_s: int = 300) -> None:
        super().__init__(spark, root)
        self._max_gap_s = max_gap_s

    def follow(self, envelopes_df: DataFrame, *, interval: str | None = None) -> None:
        """Sessionize a stream from ``Topics.stream_envelopes``."""
        feed_bitmasks = {feed.name: 1 << index for index, feed in enumerate(FEEDS)}
        events_df = filter_valid_tick_keys(envelopes_df).select(
            "device_id",
            col("event_time").alias("start_time"),
            col("event_time").alias("end_time"),
            lit(1).cast("bigint").alias("messages"),
            map_lookup(feed_bitmasks, col("feed")).alias("feed_bits"),
        )
        self._apply(events_df, interval)

    def read(self) -> DataFrame:
        """Return the sessions, marked ``ended`` once any device's latest event is over ``max_gap_s`` past their end."""
        sessions_df = self._table.read()
        max_event_time = sessions_df.agg(F.max("end_time")).scalar()
        return sessions_df.withColumns(
            {
                "feeds": bit_count("feed_bits"),
                "ended": ~follows_within("end_time", max_event_time, self._max_gap_s),
            }
        ).drop("feed_bits")

    def _merge(self, df: DataFrame) -> DataFrame:
        session_aggs = (
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("messages").alias("messages"),
            bit_or("feed_bits").alias("feed_bits"),
        )
        # Intervals starting in the same gap-sized bucket share a session, so pre-aggregate per device and bucket.
        intervals_df = df.groupBy(
            "device_id", time_bucket("start_time", self._max_gap_s).alias("slot")
        ).agg(*session_aggs)
        device_window = Window.partitionBy("device_id").orderBy("slot")
        prev_max_end_time = F.max("end_time").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "opens",
                ~follows_within(prev_max_end_time, "start_time", self._max_gap_s),
            )
            .withColumn("session", count_if("opens").over(device_window))
            .groupBy("device_id", "session")
            .agg(*session_aggs)
            .drop("session")
        )
