"""Plans for incident lifecycle and spatial analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import incidents
from kerbflow.feeds import EMERGENCY, TRAFFIC, VEHICLE
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import read_feed

_PLACES = f"""(
    SELECT incident_id, event_time, lat, lon, cell_lat, cell_lon FROM {sql.with_valid_position(sql.REPORTS)}
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, lat, lon) = 1
)"""

_STATES = f"""
WITH reports AS (SELECT * FROM {sql.REPORTS} WHERE status IN ('active', 'resolved')),
states AS (
    SELECT incident_id, event_time, min(incident_type) AS kind, max(status) AS state,
           lag(max(status)) OVER (PARTITION BY incident_id ORDER BY event_time) AS last_state
    FROM reports GROUP BY incident_id, event_time
)"""


def incident_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident with its type, current status and time to resolution."""
    return incidents.summarize_lifecycles(read_feed(spark, data_dir, EMERGENCY))


INCIDENT_LIFECYCLE_SQL = f"""{_STATES}
SELECT incident_id, arg_min(kind, event_time) AS incident_type, min(event_time) AS opened_at, count(*) AS updates,
       (SELECT count(DISTINCT device_id) FROM reports WHERE reports.incident_id = states.incident_id) AS devices,
       arg_max(state, event_time) AS status,
       count(*) FILTER (last_state = 'resolved' AND state = 'active') AS reopenings,
       CASE WHEN arg_max(state, event_time) = 'resolved'
            THEN max(event_time) FILTER (state IS DISTINCT FROM last_state) END AS resolved_at,
       {sql.seconds('opened_at', 'resolved_at')} AS resolution_s
FROM states GROUP BY incident_id
"""


def open_incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of open incidents citywide after each status change."""
    return incidents.build_open_incident_timeline(read_feed(spark, data_dir, EMERGENCY))


OPEN_INCIDENT_TIMELINE_SQL = f"""{_STATES}
SELECT *, (sum(opened - closed) OVER (ORDER BY change_time))::BIGINT AS open_incidents
FROM (
    SELECT event_time AS change_time, count(*) FILTER (state = 'active') AS opened,
           count(*) FILTER (state = 'resolved') AS closed
    FROM states WHERE state <> coalesce(last_state, 'resolved') GROUP BY event_time
)
"""


def top_incident_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten grid cells by incident count for each incident type."""
    return incidents.find_top_incident_cells(read_feed(spark, data_dir, EMERGENCY))


TOP_INCIDENT_CELLS_SQL = f"""
SELECT incident_type,
       row_number() OVER (PARTITION BY incident_type ORDER BY incidents DESC, cell_lat, cell_lon)::INT AS cell_rank,
       cell_lat, cell_lon, incidents, last_report
FROM (
    SELECT incident_type, cell_lat, cell_lon, count(DISTINCT incident_id) AS incidents,
           max(event_time) AS last_report
    FROM {sql.with_valid_position(sql.REPORTS)} GROUP BY ALL
) QUALIFY cell_rank <= 10
"""


def incident_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean traffic speed in each incident's grid cell over the 15 minutes before and after it."""
    return incidents.compute_speed_changes(
        read_feed(spark, data_dir, EMERGENCY), read_feed(spark, data_dir, VEHICLE)
    )


INCIDENT_SPEED_CHANGE_SQL = f"""
WITH readings AS (
    SELECT DISTINCT device_id, event_time, cell_lat, cell_lon, speed FROM {sql.with_valid_position('vehicle_data')}
    WHERE {sql.HAS_TICK_KEY} AND speed BETWEEN 0 AND 40
),
around AS (
    SELECT incident_id, p.event_time AS incident_time, cell_lat, cell_lon, speed,
           {sql.seconds('p.event_time', 'r.event_time')} AS after_s
    FROM {_PLACES} AS p LEFT JOIN readings AS r USING (cell_lat, cell_lon)
)
SELECT incident_id, incident_time, cell_lat, cell_lon,
       count(*) FILTER (after_s >= -900 AND after_s < 0) AS readings_before,
       avg(speed) FILTER (after_s >= -900 AND after_s < 0) AS speed_before,
       count(*) FILTER (after_s >= 0 AND after_s < 900) AS readings_after,
       avg(speed) FILTER (after_s >= 0 AND after_s < 900) AS speed_after
FROM around GROUP BY ALL
"""


def vehicles_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles within 500 metres and five minutes of each incident's first report."""
    return incidents.find_nearby_vehicles(
        read_feed(spark, data_dir, EMERGENCY), read_feed(spark, data_dir, VEHICLE)
    )


VEHICLES_NEAR_INCIDENTS_SQL = f"""
SELECT incident_id, device_id, count(*) AS fixes, min(event_time) AS first_time,
       round(min(distance))::INT AS closest_m
FROM (
    SELECT incident_id, device_id, f.event_time, {sql.haversine_m('p.lat', 'p.lon', 'f.lat', 'f.lon')} AS distance
    FROM {_PLACES} AS p JOIN {sql.FIXES} AS f
    ON epoch_us(f.event_time) BETWEEN epoch_us(p.event_time) - 300000000 AND epoch_us(p.event_time) + 300000000
) WHERE distance <= 500 GROUP BY incident_id, device_id
"""


def nearest_cameras_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest cameras to each incident so responders can review their footage."""
    return incidents.find_nearest_cameras(
        read_feed(spark, data_dir, EMERGENCY), read_feed(spark, data_dir, TRAFFIC)
    )


NEAREST_CAMERAS_TO_INCIDENTS_SQL = f"""
WITH cameras AS (
    SELECT camera_id, list(lat ORDER BY lat)[(count(*) + 1) // 2] AS lat,
           list(lon ORDER BY lon)[(count(*) + 1) // 2] AS lon
    FROM {sql.with_valid_position('traffic_data')} WHERE camera_id IS NOT NULL GROUP BY camera_id
),
distances AS (
    SELECT incident_id, camera_id, {sql.haversine_m('p.lat', 'p.lon', 'c.lat', 'c.lon')} / 1000 AS distance_km
    FROM {_PLACES} AS p, cameras AS c
)
SELECT incident_id,
       row_number() OVER (PARTITION BY incident_id ORDER BY distance_km, camera_id)::INT AS camera_rank,
       camera_id, distance_km
FROM distances QUALIFY camera_rank <= 3
"""


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into hotspots using density-based clustering (DBSCAN)."""
    return incidents.cluster_hotspots(read_feed(spark, data_dir, EMERGENCY))


INCIDENT_HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE places AS {_PLACES},
neighbours AS (
    SELECT a.incident_id, b.incident_id AS other FROM places AS a, places AS b
    WHERE {sql.haversine_m('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 500
),
cores AS (SELECT incident_id AS core FROM neighbours GROUP BY ALL HAVING count(*) >= 4),
reach(origin, core) AS (
    SELECT core, core FROM cores
    UNION
    SELECT origin, other FROM reach JOIN neighbours ON incident_id = core WHERE other IN (FROM cores)
),
named AS (SELECT core, min(origin) AS name FROM reach GROUP BY core)
SELECT incident_id,
       CASE WHEN count(*) >= 4 THEN 'core' WHEN count(name) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
       min(name) AS hotspot_id
FROM neighbours LEFT JOIN named ON core = other GROUP BY incident_id
"""
