"""Streaming deduplication and joins against the full record history.

Spark's stateful operators either evict state at the watermark or keep all of it on the executors. Matching
records have the same event time, so these jobs store history in tables partitioned by event time, and each
micro-batch reads only the time ranges it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import DAY_S
from kerbflow.operators.grouping import union_by_name
from kerbflow.operators.skew import SALT, salt_hot_groups, repartition_by_keys
from kerbflow.sources.versioned import BatchId, PeriodTable
from kerbflow.streaming.narrowing import build_time_range_filter
from kerbflow.streaming.runner import batch_sink, run_streams
from kerbflow.workspace import cached


class DistinctRecords:
    """An append-only dataset deduplicated on all columns. A resend with different values is a new record."""

    def __init__(self, spark: SparkSession, root: str, period_s: int = DAY_S) -> None:
        self._checkpoint = f"{root}/checkpoint"
        self._table = PeriodTable(spark, f"{root}/table", period_s)

    def follow(self, stream_df: DataFrame, *, interval: str | None = None) -> None:
        """Deduplicate and append the stream's records, dropping those with a null id or event time."""
        valid_df = stream_df.dropna(subset=["id", "event_time"])
        run_streams([batch_sink(valid_df, self._checkpoint, self._add)], interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            existing_df = self._table.read(
                self._table.periods_of(batch_df), batch_df.schema
            )
            candidates_df = (
                existing_df.filter(build_time_range_filter(batch_df))
                .join(batch_df, "id", "left_semi")
                .select(*batch_df.columns)
            )
            self._table.append(
                self._table.divide(batch_df.distinct().subtract(candidates_df)),
                batch_id,
            )
        self._table.coalesce(order=["event_time"])


class VehicleGpsJoin:
    """An incremental left join of vehicle records to GPS records on the tick key.

    Matched rows are append-only. Unmatched rows are stored in separate partitions that are overwritten
    in the same commit, so a reader never sees a record as both matched and unmatched.
    """

    _VEHICLE_SIDE = {"id": "vehicle_id", "lat_lon": "lat_lon", "speed": "speed"}
    _GPS_SIDE = {"id": "gps_id", "speed": "gps_speed", "vehicle_type": "vehicle_type"}
    _WAITING = "-waiting"
    _RESENDS_PER_TASK = 1000

    def __init__(self, spark: SparkSession, root: str, period_s: int = DAY_S) -> None:
        self._checkpoint = f"{root}/checkpoint"
        self._records = PeriodTable(spark, f"{root}/records", period_s)
        self._table = PeriodTable(spark, f"{root}/table", period_s)

    def follow(
        self, vehicles_df: DataFrame, gps_df: DataFrame, *, interval: str | None = None
    ) -> None:
        streams = (
            filter_valid_tick_keys(df)
            .select(*TICK_KEY, *column_map, lit(is_gps).alias("is_gps"))
            .withColumnsRenamed(column_map)
            for df, column_map, is_gps in (
                (vehicles_df, self._VEHICLE_SIDE, False),
                (gps_df, self._GPS_SIDE, True),
            )
        )
        run_streams(
            [batch_sink(union_by_name(streams), self._checkpoint, self._add)], interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_periods = self._records.append(
            self._records.divide(batch_df), batch_id
        )
        history_df, new_df = self._records.split_last_append(affected_periods)
        history_df = history_df.filter(build_time_range_filter(new_df)).join(
            new_df, list(TICK_KEY), "left_semi"
        )
        combined_df = union_by_name([history_df, new_df.withColumn("added", lit(True))])
        is_new = col("added").isNotNull()
        vehicles_df = combined_df.filter("NOT is_gps").select(
            *TICK_KEY, *self._VEHICLE_SIDE.values(), is_new.alias("new_vehicle")
        )
        gps_df = combined_df.filter("is_gps").select(
            *TICK_KEY, *self._GPS_SIDE.values(), is_new.alias("new_gps")
        )

        is_unmatched = col("new_gps").isNull()
        vehicles_df, gps_df = salt_hot_groups(
            vehicles_df, gps_df, TICK_KEY, self._RESENDS_PER_TASK, staged=False
        )
        joined_df = (
            repartition_by_keys(vehicles_df, *TICK_KEY, SALT)
            .join(gps_df, [*TICK_KEY, SALT], "left")
            .drop(SALT)
        )
        changes_df = joined_df.filter(
            is_unmatched | col("new_vehicle") | col("new_gps")
        )
        unmatched_partitions = [period + self._WAITING for period in affected_periods]
        still_unmatched_df = self._table.read(
            unmatched_partitions, changes_df.schema
        ).join(new_df, list(TICK_KEY), "left_anti")

        partition_col = concat(
            self._table.period(), when(is_unmatched, self._WAITING).otherwise("")
        )
        output_df = self._table.divide(
            union_by_name([changes_df, still_unmatched_df]), partition_col
        ).drop("new_vehicle", "new_gps")
        self._table.replace(output_df, unmatched_partitions, batch_id)
        self._records.coalesce(order=["event_time"])
        self._table.coalesce()
