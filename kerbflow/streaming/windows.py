"""Event-time window aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window
from pyspark.sql.types import StructType

from kerbflow.feeds import EVENT_TIME_DELAY_S, GPS
from kerbflow.functions.clock import DAY_S, follows_within, add_seconds, time_bucket
from kerbflow.functions.geo import AREA_KEY, area_columns, filter_valid_locations
from kerbflow.functions.values import STOP_SPEED_THRESHOLD, normalize_label, in_range
from kerbflow.sources.versioned import BatchId, PeriodTable, VersionedTable
from kerbflow.streaming.narrowing import build_time_range_filter
from kerbflow.streaming.runner import batch_sink, run_streams


class SpeedWindows:
    """Speed statistics per vehicle type and tumbling window, appended once when the window closes.

    A window closes when the maximum event time is two minutes past its end, but never while a backlog is
    being processed, so results do not depend on how the backlog is batched. Readings for closed windows
    go to ``late_readings``. Spark's built-in watermark would drop them, along with all events before 1970.

    If ``most_ahead_s`` is set, a reading more than that far ahead of its ``broker_time`` is aggregated but does not
    advance the watermark, so one skewed clock cannot make all other readings late. The stream must have that column.
    """

    # ``window`` is the window index since the Unix epoch. All windows before ``first_open`` are closed.
    _TALLIES = (
        "window long, vehicle_type string, readings long, speed_sum double, stopped long, max_speed double, "
        "clock timestamp, first_open long"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_duration_s: int = 300,
        most_ahead_s: int | None = None,
    ) -> None:
        self._length_s = window_duration_s
        self._most_ahead_s = most_ahead_s
        self._checkpoint = f"{root}/checkpoint"
        self._table = VersionedTable(spark, f"{root}/table", partition_by="state")
        self._late = VersionedTable(spark, f"{root}/late")

    def follow(self, gps_df: DataFrame, *, interval: str | None = None) -> None:
        def update_and_close_windows(batch_df: DataFrame, batch_id: BatchId) -> None:
            self._add(batch_df, batch_id)
            self._close()

        readings_df = gps_df.filter(in_range("speed") & col("event_time").isNotNull())
        run_streams([batch_sink(readings_df, self._checkpoint, self._add)])
        self._close()
        if interval:
            run_streams(
                [batch_sink(readings_df, self._checkpoint, update_and_close_windows)],
                interval,
            )

    def read(self) -> DataFrame:
        window_start = f"timestamp_seconds(window * {self._length_s}) AS window_start"
        return self._tallies("closed").selectExpr(
            window_start,
            "vehicle_type",
            "readings",
            "speed_sum / readings AS mean_speed",
            "max_speed",
            "stopped",
        )

    def late_readings(self) -> DataFrame:
        return self._late.read(schema=GPS.schema)

    def _tallies(self, state: str) -> DataFrame:
        return self._table.read([state], StructType.fromDDL(self._TALLIES))

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._table.has(batch_id):
            return
        open_windows_df = self._tallies("open")
        window_index = time_bucket("event_time", self._length_s)
        first_open = (
            open_windows_df.agg(F.max("first_open")).first()[0]
            if self._table.exists
            else None
        )
        if first_open is not None:
            late_df = batch_df.filter(window_index < first_open)
            batch_df = batch_df.filter(window_index >= first_open)
            if not late_df.isEmpty():
                self._late.append(late_df, batch_id)

        can_advance_watermark = lit(True)
        if self._most_ahead_s is not None:
            can_advance_watermark = follows_within(
                "broker_time", "event_time", self._most_ahead_s
            )
        partial_aggs_df = batch_df.select(
            window_index.alias("window"),
            normalize_label("vehicle_type").alias("vehicle_type"),
            lit(1).alias("readings"),
            col("speed").alias("speed_sum"),
            (col("speed") < STOP_SPEED_THRESHOLD).cast("long").alias("stopped"),
            col("speed").alias("max_speed"),
            when(can_advance_watermark, col("event_time")).alias("clock"),
            lit(first_open).alias("first_open"),
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("readings", "speed_sum", "stopped")
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("max_speed", "clock", "first_open")
        )
        merged_df = (
            open_windows_df.unionByName(partial_aggs_df)
            .groupBy("window", "vehicle_type")
            .agg(*sum_exprs, *max_exprs)
        )
        self._table.replace(
            merged_df.withColumn("state", lit("open")), ["open"], batch_id
        )

    def _close(self) -> None:
        """Atomically close the windows the watermark has passed. The window with the latest ``clock`` stays open."""
        open_windows_df = self._tallies("open")
        watermark_window = time_bucket(
            add_seconds("clock", -EVENT_TIME_DELAY_S), self._length_s
        )
        prev_first_open, first_open = open_windows_df.agg(
            F.max("first_open"), F.max(watermark_window)
        ).first()
        if first_open != prev_first_open:
            state = when(col("window") < first_open, "closed").otherwise("open")
            updated_df = open_windows_df.withColumns(
                {"first_open": lit(first_open).cast("long"), "state": state}
            )
            self._table.replace(updated_df, ["open"])
            self._table.coalesce()


class AirQualityAlerts:
    """Alerts for each area and 30-minute sliding window with at least ``min_readings`` readings above ``threshold``.

    Partial aggregates for all windows are retained and partitioned by period, so arbitrarily late readings
    still count, and each batch reads only the aggregates for the time ranges it covers.
    """

    _WINDOW = (*AREA_KEY, "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = 300,
        min_readings: int = 3,
        period_s: int = DAY_S,
    ) -> None:
        self._threshold = threshold
        self._min_readings = min_readings
        self._checkpoint = f"{root}/checkpoint"
        self._tallies = PeriodTable(spark, f"{root}/tallies", period_s)
        self._table = PeriodTable(spark, f"{root}/table", period_s)

    def follow(self, weather_df: DataFrame, *, interval: str | None = None) -> None:
        aqi = col("air_quality_index")
        readings_df = filter_valid_locations(
            weather_df.filter(
                in_range("air_quality_index") & col("event_time").isNotNull()
            )
        )
        partial_aggs_df = readings_df.select(
            *area_columns(),
            window("event_time", "30 minutes", "10 minutes").start.alias(
                "window_start"
            ),
            (aqi > self._threshold).cast("bigint").alias("high_readings"),
            lit(1).cast("bigint").alias("readings"),
            aqi.alias("aqi_sum"),
            aqi.alias("max_aqi"),
        )
        run_streams(
            [batch_sink(partial_aggs_df, self._checkpoint, self._add)], interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _sum(self, partial_aggs_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("high_readings", "readings", "aqi_sum")
        )
        return partial_aggs_df.groupBy(*self._WINDOW).agg(
            *sum_exprs, F.max("max_aqi").alias("max_aqi")
        )

    def _add(self, partial_aggs_df: DataFrame, batch_id: BatchId) -> None:
        period = self._tallies.period("window_start")
        affected_periods = self._tallies.append(
            self._tallies.divide(self._sum(partial_aggs_df), period), batch_id
        )
        in_affected_range = build_time_range_filter(
            self._tallies.split_last_append(affected_periods)[1], "window_start"
        )
        totals_df = self._sum(
            self._tallies.read(affected_periods).filter(in_affected_range)
        )
        hazardous_df = totals_df.filter(col("high_readings") >= self._min_readings)
        mean_aqi = (col("aqi_sum") / col("readings")).alias("mean_aqi")
        alerts_df = hazardous_df.select(
            *self._WINDOW, "high_readings", "readings", mean_aqi, "max_aqi"
        )
        alerts_df = alerts_df.union(
            self._table.read(affected_periods, alerts_df.schema).filter(
                ~in_affected_range
            )
        )
        self._table.replace(
            self._table.divide(alerts_df, period), affected_periods, batch_id
        )
        self._tallies.coalesce(merge=self._sum, order=["window_start"])
