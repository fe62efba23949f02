"""Jobs that join and compare feeds on the tick key (device id and event time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import ticks
from kerbflow.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.common import read_feeds
from kerbflow.sources.files import write_and_read
from kerbflow.sources.tables import read_feed
from kerbflow.workspace import scratch_folder

_OTHER_FEEDS = (GPS, TRAFFIC, WEATHER, EMERGENCY)


def join_feeds_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five feeds as one wide table with a row per tick, and return it."""
    return write_and_read(
        ticks.build_wide_ticks(read_feeds(spark, data_dir)),
        scratch_folder(spark, "wide-ticks"),
    )


def _deduplicate_ticks_sql(feed: Feed) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in feed.columns)
    return f"""(
        SELECT * FROM {feed.name}
        QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY {order_by}) = 1
    )"""


JOIN_FEEDS_BY_TICK_SQL = f"""
SELECT device_id, event_time, v.lat_lon, v.speed, g.speed AS gps_speed, vehicle_type, camera_id, temperature,
       weather_condition, air_quality_index, incident_id, incident_type, status, feed_count
FROM (
    SELECT device_id, event_time, count(DISTINCT feed)::INT AS feed_count
    FROM {sql.select_with_feed_name(FEEDS, 'device_id, event_time')} WHERE {sql.HAS_TICK_KEY} GROUP BY ALL
)
LEFT JOIN {_deduplicate_ticks_sql(VEHICLE)} AS v USING (device_id, event_time)
LEFT JOIN {_deduplicate_ticks_sql(GPS)} AS g USING (device_id, event_time)
LEFT JOIN {_deduplicate_ticks_sql(TRAFFIC)} AS t USING (device_id, event_time)
LEFT JOIN {_deduplicate_ticks_sql(WEATHER)} AS w USING (device_id, event_time)
LEFT JOIN {_deduplicate_ticks_sql(EMERGENCY)} AS e USING (device_id, event_time)
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a device sent vehicle data but no records on one of its other feeds."""
    return ticks.detect_outages(
        read_feed(spark, data_dir, VEHICLE), read_feeds(spark, data_dir, _OTHER_FEEDS)
    )


FEED_OUTAGES_SQL = f"""
WITH heard AS (SELECT DISTINCT *, true AS found FROM {sql.select_with_feed_name(_OTHER_FEEDS, 'device_id, event_time')}),
checks AS (
    SELECT feed, device_id, event_time, found IS NULL AS missed
    FROM (SELECT DISTINCT device_id, event_time FROM vehicle_data WHERE {sql.HAS_TICK_KEY})
    JOIN (SELECT DISTINCT feed, device_id FROM heard) USING (device_id)
    LEFT JOIN heard USING (feed, device_id, event_time)
)
SELECT feed, device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS missed_ticks
FROM {sql.numbered_runs('checks', 'feed, device_id', 'missed', 600)}
WHERE missed GROUP BY feed, device_id, run HAVING count(*) >= 3
"""


def speed_sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's speedometer and GPS speeds to find miscalibrated sensors."""
    return ticks.compute_speed_discrepancy(
        read_feed(spark, data_dir, VEHICLE), read_feed(spark, data_dir, GPS)
    )


SPEED_SENSOR_DISAGREEMENT_SQL = f"""
SELECT device_id, count(*) AS pairs, avg(abs(v.speed - g.speed)) AS mean_abs_gap,
       max(abs(v.speed - g.speed)) AS max_abs_gap, sum(v.speed) / nullif(sum(g.speed), 0) AS speed_ratio
FROM {sql.speed_readings('vehicle_data')} AS v
JOIN {sql.speed_readings('gps_data')} AS g USING (device_id, event_time)
GROUP BY device_id
"""


def traffic_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and incident rate by weather condition and vehicle type."""
    return ticks.summarize_traffic_by_weather(
        *(read_feed(spark, data_dir, feed) for feed in (GPS, WEATHER, EMERGENCY))
    )


TRAFFIC_BY_WEATHER_SQL = f"""
SELECT weather_condition, vehicle_type, count(*) AS ticks, avg(speed) AS mean_speed,
       count(incidents) AS covered_ticks, count(*) FILTER (incidents > 0) AS incident_ticks,
       incident_ticks / nullif(covered_ticks, 0) AS incident_rate
FROM (
    SELECT device_id, event_time, max(speed) AS speed, min({sql.normalise_label('vehicle_type')}) AS vehicle_type
    FROM gps_data WHERE speed BETWEEN 0 AND 40 GROUP BY ALL
)
JOIN (
    SELECT device_id, event_time, min({sql.normalise_label('weather_condition')}) AS weather_condition
    FROM weather_data WHERE weather_condition IS NOT NULL GROUP BY ALL
) USING (device_id, event_time)
LEFT JOIN (
    SELECT device_id, event_time, count(*) FILTER ({sql.normalise_label('incident_type')} <> 'none') AS incidents
    FROM emergency_data GROUP BY ALL
) USING (device_id, event_time)
GROUP BY weather_condition, vehicle_type
"""
