"""Plans for fleet-wide aggregates over landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import fleet
from kerbflow.feeds import GPS, VEHICLE
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.files import write_and_read
from kerbflow.sources.tables import read_feed
from kerbflow.workspace import scratch_folder


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet usage by fuel type, make and model, with subtotals and a grand total."""
    return fleet.compute_usage_rollup(read_feed(spark, data_dir, VEHICLE))


FLEET_USAGE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(fuel_type, make, model)))::INT AS depth, fuel_type, make, model,
       count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(DISTINCT (device_id, {sql.utc_date()})) AS device_days,
       avg(speed) FILTER (speed BETWEEN 0 AND 40) AS mean_speed,
       max(speed) FILTER (speed BETWEEN 0 AND 40) AS max_speed
FROM (
    SELECT * REPLACE (
        {sql.normalise_label('fuel_type')} AS fuel_type, {sql.normalise_label('make')} AS make, {sql.normalise_label('model')} AS model
    )
    FROM (SELECT DISTINCT * FROM vehicle_data WHERE {sql.HAS_TICK_KEY})
) GROUP BY ROLLUP (fuel_type, make, model)
"""


def congestion_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grid cell's mean speed by hour of day with its free-flow speed."""
    return fleet.compute_congestion(read_feed(spark, data_dir, VEHICLE))


CONGESTION_BY_CELL_SQL = f"""
WITH readings AS (
    SELECT DISTINCT * FROM {sql.with_valid_position('vehicle_data')} WHERE event_time IS NOT NULL AND speed BETWEEN 0 AND 40
),
cells AS (
    SELECT cell_lat, cell_lon, list(speed ORDER BY speed)[(count(*) * 85 + 99) // 100] AS free_flow_speed
    FROM readings GROUP BY cell_lat, cell_lon
)
SELECT cell_lat, cell_lon, hour(make_timestamp(epoch_us(event_time)))::INT AS hour_of_day, count(*) AS readings,
       avg(speed) AS mean_speed, free_flow_speed, avg(speed) / nullif(free_flow_speed, 0) AS speed_index
FROM readings JOIN cells USING (cell_lat, cell_lon) GROUP BY cell_lat, cell_lon, hour_of_day, free_flow_speed
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write device sketches per area and day, then use them to estimate distinct vehicle counts and totals."""
    sketches = fleet.build_device_sketches(read_feed(spark, data_dir, VEHICLE))
    return fleet.estimate_active_devices(
        write_and_read(sketches, scratch_folder(spark, "device-sketches"))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, p85 and p99 speed by vehicle type and hour of day."""
    return fleet.compute_speed_percentiles(read_feed(spark, data_dir, GPS))
