"""Trajectory analytics on the landed vehicle records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import tracks
from kerbflow.feeds import VEHICLE
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.files import write_and_read
from kerbflow.sources.tables import read_feed
from kerbflow.workspace import scratch_folder

_LEGS = f"""(
    SELECT *, {sql.haversine_m('last_lat', 'last_lon', 'lat', 'lon')} AS leg_m,
           {sql.seconds('last_time', 'event_time')} AS leg_s
    FROM (
        SELECT *, lag(event_time) OVER in_order AS last_time,
               lag(lat) OVER in_order AS last_lat, lag(lon) OVER in_order AS last_lon
        FROM {sql.FIXES} WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
    )
)"""


def build_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's positions into trips, then write and return the trips table."""
    return write_and_read(
        tracks.sessionize_trips(read_feed(spark, data_dir, VEHICLE)),
        scratch_folder(spark, "trips"),
    )


BUILD_TRIPS_SQL = f"""
SELECT device_id, run::INT AS trip_no, min(event_time) AS start_time, max(event_time) AS end_time,
       arg_min(lat, event_time) AS start_lat, arg_min(lon, event_time) AS start_lon,
       arg_max(lat, event_time) AS end_lat, arg_max(lon, event_time) AS end_lon,
       count(*) AS fixes, sum(if(opens = 1, 0, leg_m)) / 1000 AS distance_km
FROM {sql.numbered_runs(_LEGS, 'device_id', max_gap_s=600)} GROUP BY device_id, run
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination area."""
    return tracks.count_trip_flows(
        tracks.sessionize_trips(read_feed(spark, data_dir, VEHICLE))
    )


ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY origin_lat, origin_lon) AS origin_share
FROM (
    SELECT floor(start_lat * 10)::INT AS origin_lat, floor(start_lon * 10)::INT AS origin_lon,
           floor(end_lat * 10)::INT AS dest_lat, floor(end_lon * 10)::INT AS dest_lon,
           count(*) AS trips, count(DISTINCT device_id) AS devices,
           avg({sql.seconds('start_time', 'end_time')}) AS mean_duration_s
    FROM ({BUILD_TRIPS_SQL}) WHERE fixes > 1 GROUP BY ALL
)
"""


def detect_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vehicle was stationary for at least two minutes."""
    return tracks.stops(read_feed(spark, data_dir, VEHICLE))


DETECT_STOPS_SQL = f"""
WITH readings AS (
    SELECT * FROM {sql.with_valid_position('vehicle_data')} WHERE {sql.HAS_TICK_KEY} AND speed BETWEEN 0 AND 40
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY speed, lat, lon) = 1
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
       avg(lat) AS latitude, avg(lon) AS longitude
FROM {sql.numbered_runs('readings', 'device_id', 'speed < 1', 600)}
WHERE speed < 1 GROUP BY device_id, run HAVING {sql.seconds('start_time', 'end_time')} >= 120
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps, which indicate receiver glitches or devices sharing an id."""
    return tracks.detect_position_jumps(read_feed(spark, data_dir, VEHICLE))


POSITION_JUMPS_SQL = f"""
SELECT device_id, event_time, last_time AS previous_time, leg_m AS distance_m, leg_m / leg_s AS implied_speed
FROM {_LEGS} WHERE leg_m > 200 AND leg_m / leg_s > 80
"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vehicle positions to one-minute intervals using linear interpolation."""
    return tracks.interpolate_positions_by_minute(read_feed(spark, data_dir, VEHICLE))


RESAMPLE_TRACKS_SQL = f"""
WITH legs AS {_LEGS},
minutes AS (
    SELECT *, to_timestamp((floor(epoch_us(last_time) / 60e6) + unnest(range(1, 12))) * 60) AS minute_time
    FROM legs WHERE leg_s <= 600
)
SELECT device_id, minute_time,
       last_lat + (lat - last_lat) * {sql.seconds('last_time', 'minute_time')} / leg_s AS latitude,
       last_lon + (lon - last_lon) * {sql.seconds('last_time', 'minute_time')} / leg_s AS longitude,
       true AS interpolated
FROM minutes WHERE minute_time < event_time
UNION ALL
SELECT device_id, event_time, lat, lon, false FROM legs WHERE epoch_us(event_time) % 60000000 = 0
"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip to the position fixes needed to preserve its shape."""
    return tracks.simplify_trips(read_feed(spark, data_dir, VEHICLE))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of vehicles that travel together."""
    return tracks.detect_convoys(read_feed(spark, data_dir, VEHICLE))


CONVOY_GROUPS_SQL = f"""
WITH RECURSIVE fixes AS (SELECT *, epoch_us(event_time) AS micros FROM {sql.FIXES}),
links AS (
    SELECT a.device_id, b.device_id AS partner
    FROM fixes AS a JOIN fixes AS b ON b.micros BETWEEN a.micros - 30000000 AND a.micros + 30000000
    WHERE a.device_id <> b.device_id AND {sql.haversine_m('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 100
    GROUP BY ALL HAVING count(*) >= 10
),
reach(device_id, member) AS (
    SELECT device_id, device_id FROM links
    UNION
    SELECT reach.device_id, partner FROM reach JOIN links ON links.device_id = member
)
SELECT device_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.device_id = reach.device_id) AS partners
FROM reach GROUP BY device_id
"""
