"""Plans for traffic cameras and the camera link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import cameras
from kerbflow.feeds import TRAFFIC
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import read_feed

_SIGHTINGS = f"""(
    SELECT device_id, event_time, min(camera_id) AS camera FROM traffic_data
    WHERE {sql.HAS_TICK_KEY} AND camera_id IS NOT NULL GROUP BY ALL
)"""

CAMERA_MOVES_SQL = f"""
SELECT device_id, start_time, camera AS from_camera, lead(camera) OVER in_order AS to_camera,
       ceil({sql.seconds('start_time', 'lead(start_time) OVER in_order')})::BIGINT AS travel_s
FROM (
    SELECT device_id, camera, min(event_time) AS start_time, max(event_time) AS end_time
    FROM {sql.numbered_runs(_SIGHTINGS, 'device_id', 'camera', 600)} GROUP BY device_id, camera, run
)
WINDOW in_order AS (PARTITION BY device_id ORDER BY start_time)
QUALIFY {sql.seconds('end_time', 'lead(start_time) OVER in_order')} <= 600
"""


def camera_link_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 travel times between cameras from device sightings."""
    return cameras.compute_link_travel_times(read_feed(spark, data_dir, TRAFFIC))


CAMERA_LINK_TIMES_SQL = f"""
SELECT from_camera, to_camera, count(*) AS moves, count(DISTINCT device_id) AS devices,
       list(travel_s ORDER BY travel_s)[(count(*) + 1) // 2] AS median_s,
       list(travel_s ORDER BY travel_s)[(count(*) * 9 + 9) // 10] AS p90_s
FROM ({CAMERA_MOVES_SQL}) GROUP BY from_camera, to_camera
"""


def camera_reach_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each camera to every camera reachable within 15 minutes."""
    return cameras.compute_shortest_travel_times(read_feed(spark, data_dir, TRAFFIC))


CAMERA_REACH_TIMES_SQL = f"""
WITH RECURSIVE links AS (SELECT * FROM ({CAMERA_LINK_TIMES_SQL}) WHERE devices >= 2),
walks(origin, camera, cost, hops) AS (
    SELECT from_camera, from_camera, 0::BIGINT, 0 FROM links
    UNION
    SELECT origin, to_camera, min(cost + median_s), hops + 1
    FROM walks JOIN links ON from_camera = camera WHERE cost + median_s <= 900 GROUP BY origin, to_camera, hops
)
SELECT origin AS from_camera, camera AS to_camera, cost AS travel_s, hops FROM walks WHERE origin <> camera
QUALIFY row_number() OVER (PARTITION BY origin, camera ORDER BY cost, hops) = 1
"""


def camera_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's PageRank in the traffic flow graph."""
    return cameras.compute_camera_pagerank(read_feed(spark, data_dir, TRAFFIC))


def frozen_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a camera repeatedly sent the same frame."""
    return cameras.detect_camera_freezes(read_feed(spark, data_dir, TRAFFIC))


FROZEN_CAMERAS_SQL = f"""
WITH frames AS (
    SELECT camera_id, event_time, min(snapshot_b64) AS frame,
           event_time = max(event_time) OVER (PARTITION BY camera_id) AS is_last
    FROM traffic_data WHERE camera_id IS NOT NULL AND event_time IS NOT NULL AND snapshot_b64 <> ''
    GROUP BY camera_id, event_time
)
SELECT camera_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS frames,
       bool_or(is_last) AS ongoing
FROM {sql.numbered_runs('frames', 'camera_id', 'frame')} GROUP BY camera_id, run HAVING count(*) >= 3
"""
