"""Incrementally maintained tables of runs in each device's readings: speeding, arrivals and vehicle changes.

A late reading can split a run or merge two, so the readings are retained, partitioned by period.
Each batch recomputes only the affected devices and periods. Interior runs are final until their period
changes again; boundary runs (the first and last per device and period) are stored separately and merged
across periods.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from kerbflow.analytics.journeys import is_at_destination
from kerbflow.analytics.ticks import get_speed_readings, filter_valid_tick_keys
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import DAY_S
from kerbflow.functions.geo import (
    DESTINATION,
    POSITION_COLUMNS,
    Point,
    filter_valid_locations,
)
from kerbflow.functions.values import SPEED_LIMIT, normalize_label, in_range
from kerbflow.operators.grouping import max_row_per_key, min_row_per_key
from kerbflow.operators.sequences import (
    RunRule,
    find_runs,
    merge_adjacent_runs,
    is_boundary_run,
)
from kerbflow.operators.skew import join_aggregate
from kerbflow.sources.versioned import INITIAL_LOAD, BatchId, PeriodTable
from kerbflow.streaming.narrowing import build_key_filter
from kerbflow.streaming.runner import batch_sink, run_streams
from kerbflow.workspace import cached

_EDGE_PARTITION_SUFFIX = "-edges"


class RunTable(ABC):
    """Base class for tables derived from runs and stored under ``root``. Shorter periods make batches cheaper."""

    def __init__(
        self, spark: SparkSession, root: str, rule: RunRule, period_s: int
    ) -> None:
        self._rule = rule
        self._checkpoint = f"{root}/checkpoint"
        self._readings = PeriodTable(spark, f"{root}/readings", period_s)
        self._runs = PeriodTable(spark, f"{root}/runs", period_s)
        self._table = PeriodTable(spark, f"{root}/table", period_s)

    @abstractmethod
    def _keep(self, records: DataFrame) -> DataFrame:
        """Select the rows and columns to store as readings."""

    @abstractmethod
    def _settle(self, readings: DataFrame) -> DataFrame:
        """Deduplicate to one row per device and timestamp, with the columns the rule requires."""

    @abstractmethod
    def _report(self) -> tuple[Column, list[Column]]:
        """Return the output filter and columns. The first two columns must be the device and the run's start time."""

    def fill(self, records: DataFrame) -> None:
        """Backfill the table from landed records. Subsequent calls are no-ops."""
        self.add(records, INITIAL_LOAD)

    def follow(self, records: DataFrame, *, interval: str | None = None) -> None:
        """Update the table incrementally from a stream of records."""
        run_streams(
            [batch_sink(self._keep(records), self._checkpoint, self._add_readings)],
            interval,
        )

    def add(self, records: DataFrame, batch: BatchId | None = None) -> None:
        """Idempotently merge records into the table, however late they arrive."""
        self._add_readings(self._keep(records), batch)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add_readings(self, readings: DataFrame, batch: BatchId | None) -> None:
        if self._table.has(batch):
            return
        batch_periods = self._readings.append(self._readings.divide(readings), batch)
        self._update_runs(batch_periods, batch)
        self._update_table(batch_periods, batch)
        self._readings.coalesce()

    def _update_runs(self, batch_periods: list[str], batch: BatchId | None) -> None:
        """Recompute the runs for each device and period with new readings, preserving all other runs."""
        period = self._runs.partition_by
        keys = [*self._rule.keys, period]
        old_df, new_df = (
            df.select("*", self._runs.period())
            for df in self._readings.split_last_append(batch_periods)
        )
        changed_keys = new_df.select(*keys).distinct()
        readings = join_aggregate(old_df, changed_keys, keys, "left_semi").unionByName(
            new_df
        )
        is_reported, _ = self._report()
        new_runs = find_runs(
            self._settle(readings).select("*", self._runs.period()),
            replace(self._rule, keys=keys),
        )

        partitions = [
            *batch_periods,
            *(name + _EDGE_PARTITION_SUFFIX for name in batch_periods),
        ]
        old_runs = self._runs.read(partitions, new_runs.drop(period).schema).select(
            "*", self._runs.period("start_time")
        )
        runs = new_runs.filter(is_boundary_run() | is_reported).unionByName(
            join_aggregate(old_runs, changed_keys, keys, "left_anti")
        )
        partition = concat(
            period, when(is_boundary_run(), _EDGE_PARTITION_SUFFIX).otherwise("")
        )
        self._runs.replace(
            self._runs.divide(runs, partition).sortWithinPartitions(
                period, "device_id"
            ),
            partitions,
            batch,
        )

    def _update_table(self, batch_periods: list[str], batch: BatchId | None) -> None:
        """Re-merge the boundary runs of the batch's devices and overwrite the affected output partitions."""
        table, (is_reported, columns) = self._table, self._report()
        _, new_df = self._readings.split_last_append(batch_periods)
        filter_batch_devices = build_key_filter(new_df, "device_id")
        boundary_runs = filter_batch_devices(
            self._runs.read(_list_edge_partitions(self._runs))
        )
        with cached(
            merge_adjacent_runs(boundary_runs, self._rule)
            .filter(is_reported)
            .select(*columns)
        ) as merged_df:
            start_col, changed_periods = merged_df.columns[1], batch_periods
            if table.exists:
                old_df = filter_batch_devices(table.read(_list_edge_partitions(table)))
                changed_periods = table.periods_of(
                    merged_df.subtract(old_df).union(old_df.subtract(merged_df)),
                    start_col,
                )
            partitions = [name + _EDGE_PARTITION_SUFFIX for name in changed_periods]
            period = table.period(start_col)
            unchanged_df = table.read(partitions, merged_df.schema).join(
                new_df, "device_id", "left_anti"
            )
            boundary_df = unchanged_df.union(
                merged_df.filter(period.isin(changed_periods))
            )
            interior_df = self._runs.read(batch_periods).select(*columns)
            output_df = interior_df.select("*", period).union(
                boundary_df.select("*", concat(period, lit(_EDGE_PARTITION_SUFFIX)))
            )
            table.replace(
                table.divide(output_df, col(table.partition_by)),
                [*batch_periods, *partitions],
                batch,
            )


def _list_edge_partitions(table: PeriodTable) -> list[str]:
    return [name for name in table.partitions if name.endswith(_EDGE_PARTITION_SUFFIX)]


class SpeedingEpisodes(RunTable):
    """Runs of at least ``min_readings`` GPS readings above the speed limit, including ongoing runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        speed_limit: float = SPEED_LIMIT,
        min_readings: int = 3,
        max_gap_s: int = 120,
        period_s: int = DAY_S,
    ) -> None:
        rule = RunRule(
            keys=["device_id"],
            state=["speeding"],
            max_gap_s=max_gap_s,
            totals={"speed": F.max},
        )
        super().__init__(spark, root, rule, period_s)
        self._limit = speed_limit
        self._min_readings = min_readings

    def _keep(self, records: DataFrame) -> DataFrame:
        return (
            filter_valid_tick_keys(records)
            .filter(in_range("speed"))
            .select(*TICK_KEY, "speed")
        )

    def _settle(self, readings: DataFrame) -> DataFrame:
        return get_speed_readings(readings).withColumn(
            "speeding", col("speed") > self._limit
        )

    def _report(self) -> tuple[Column, list[Column]]:
        columns = [col(name) for name in ("device_id", "start_time", "end_time")]
        columns += [col("length").alias("readings"), col("speed").alias("max_speed")]
        return col("speeding") & (col("length") >= self._min_readings), columns


class ArrivalEvents(RunTable):
    """GPS fixes where a vehicle entered or left the destination geofence. Devices are assumed to start outside."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        destination: Point = DESTINATION,
        period_s: int = DAY_S,
    ) -> None:
        super().__init__(
            spark,
            root,
            RunRule(keys=["device_id"], state=["inside"], ends=POSITION_COLUMNS),
            period_s,
        )
        self._destination = destination

    def _keep(self, records: DataFrame) -> DataFrame:
        return filter_valid_locations(filter_valid_tick_keys(records)).select(
            *TICK_KEY, *POSITION_COLUMNS
        )

    def _settle(self, readings: DataFrame) -> DataFrame:
        return min_row_per_key(readings, TICK_KEY, POSITION_COLUMNS).withColumn(
            "inside", is_at_destination(self._destination)
        )

    def _report(self) -> tuple[Column, list[Column]]:
        columns = [
            col("device_id"),
            col("start_time").alias("event_time"),
            when(col("inside"), "arrive").otherwise("leave").alias("transition"),
            *(col(f"start_{axis}").alias(axis) for axis in POSITION_COLUMNS),
        ]
        return col("inside") | ~col("is_first"), columns


class VehicleHistory(RunTable):
    """SCD Type 2 history of each device's vehicle. The current record has a null ``valid_to``."""

    _VEHICLE = ("make", "model", "model_year", "fuel_type")

    def __init__(self, spark: SparkSession, root: str, period_s: int = DAY_S) -> None:
        super().__init__(
            spark, root, RunRule(keys=["device_id"], state=self._VEHICLE), period_s
        )

    def _keep(self, records: DataFrame) -> DataFrame:
        valid_df = (
            records.select(*TICK_KEY, *self._VEHICLE)
            .dropna()
            .filter(col("model_year") > 0)
        )
        return valid_df.withColumns(
            {name: normalize_label(name) for name in ("make", "model", "fuel_type")}
        )

    def _settle(self, readings: DataFrame) -> DataFrame:
        return max_row_per_key(readings, TICK_KEY, self._VEHICLE)

    def _report(self) -> tuple[Column, list[Column]]:
        validity_cols = [
            col("start_time").alias("valid_from"),
            col("next_time").alias("valid_to"),
        ]
        return lit(True), [col("device_id"), *validity_cols, *map(col, self._VEHICLE)]
