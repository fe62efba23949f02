"""Streaming jobs that process all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import EMERGENCY, ENVELOPE, GPS, VEHICLE, WEATHER
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import read_feed, stream_feed, get_topic_log
from kerbflow.streaming.episodes import ArrivalEvents, SpeedingEpisodes, VehicleHistory
from kerbflow.streaming.heavy_hitters import ChattyDevices
from kerbflow.streaming.matching import DistinctRecords, VehicleGpsJoin
from kerbflow.streaming.upserts import (
    CurrentRecords,
    DeviceSessions,
    IncidentBoard,
    LatestPositions,
)
from kerbflow.streaming.windows import AirQualityAlerts, SpeedWindows
from kerbflow.workspace import scratch_folder

_ALL_VEHICLE_RECORDS = (
    f"(SELECT * FROM vehicle_data UNION ALL SELECT * FROM {sql.decoded(VEHICLE)})"
)


def merge_messages_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected vehicle records into the landed records, keeping one row per id."""
    table = CurrentRecords(spark, scratch_folder(spark, "current-records"), VEHICLE)
    table.fill(read_feed(spark, data_dir, VEHICLE))
    table.follow(get_topic_log(spark, data_dir))
    return table.read()


MERGE_MESSAGES_INTO_LAKE_SQL = f"""
WITH landed AS (
    SELECT * FROM vehicle_data WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {', '.join(name + ' DESC NULLS LAST' for name in VEHICLE.columns)}
    ) = 1
),
sent AS (
    SELECT {', '.join(VEHICLE.columns)} FROM {sql.decoded(VEHICLE, 'broker_time', 'partition_no', 'offset_no')}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time DESC, partition_no DESC, offset_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM landed WHERE id NOT IN (SELECT id FROM sent)
UNION ALL
SELECT *, if(id IN (SELECT id FROM landed), 'replaced', 'inserted') FROM sent
"""


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest position, backfilled from the lake and upserted from the topic."""
    table = LatestPositions(spark, scratch_folder(spark, "latest-positions"))
    table.fill(read_feed(spark, data_dir, VEHICLE))
    table.follow(get_topic_log(spark, data_dir).stream_records(VEHICLE))
    return table.read()


STREAM_LATEST_POSITION_SQL = f"""
SELECT * FROM (
    SELECT device_id, event_time, lat AS latitude, lon AS longitude,
           CASE WHEN speed BETWEEN 0 AND 40 THEN speed END AS speed
    FROM {sql.with_valid_position(_ALL_VEHICLE_RECORDS)} WHERE {sql.HAS_TICK_KEY}
)
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_time DESC, latitude DESC, longitude DESC, speed DESC NULLS LAST
) = 1
"""


def stream_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all emergency records and return the incidents that are still open."""
    board = IncidentBoard(spark, scratch_folder(spark, "incident-board"))
    board.follow(stream_feed(spark, data_dir, EMERGENCY))
    return board.read()


STREAM_OPEN_INCIDENTS_SQL = f"""
SELECT incident_id, incident_type, lat_lon, min(event_time) OVER (PARTITION BY incident_id) AS first_time,
       event_time AS last_time
FROM {sql.REPORTS} WHERE status IN ('active', 'resolved')
QUALIFY status = 'active' AND row_number() OVER (
    PARTITION BY incident_id ORDER BY event_time DESC, status DESC, incident_type DESC, lat_lon DESC NULLS LAST
) = 1
"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's messages across all five topics and flag sessions that have timed out."""
    sessions = DeviceSessions(spark, scratch_folder(spark, "device-sessions"))
    sessions.follow(get_topic_log(spark, data_dir).stream_envelopes())
    return sessions.read()


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH records AS (SELECT * FROM {sql.decoded(ENVELOPE, 'topic')} WHERE {sql.HAS_TICK_KEY})
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS messages,
       count(DISTINCT topic)::INT AS feeds,
       {sql.seconds('max(event_time)', '(SELECT max(event_time) FROM records)')} > 300 AS ended
FROM {sql.numbered_runs('records', 'device_id', max_gap_s=300)} GROUP BY device_id, run
"""


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's vehicle history (SCD Type 2), backfilled from the lake and updated from the topic."""
    history = VehicleHistory(spark, scratch_folder(spark, "vehicle-history"))
    history.fill(read_feed(spark, data_dir, VEHICLE))
    history.follow(get_topic_log(spark, data_dir).stream_records(VEHICLE))
    return history.read()


VEHICLE_HISTORY_SQL = f"""
WITH records AS (
    SELECT device_id, event_time, max({{
        'make': {sql.normalise_label('make')}, 'model': {sql.normalise_label('model')},
        'model_year': model_year, 'fuel_type': {sql.normalise_label('fuel_type')}
    }}) AS vehicle
    FROM {_ALL_VEHICLE_RECORDS}
    WHERE {sql.HAS_TICK_KEY} AND make || model || fuel_type IS NOT NULL AND model_year > 0 GROUP BY ALL
)
SELECT device_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS valid_to, vehicle.*
FROM {sql.numbered_runs('records', 'device_id', 'vehicle')} WHERE opens = 1
"""


def stream_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a vehicle enters or leaves the destination region."""
    events = ArrivalEvents(spark, scratch_folder(spark, "arrival-events"))
    events.follow(stream_feed(spark, data_dir, VEHICLE))
    return events.read()


STREAM_ARRIVAL_EVENTS_SQL = f"""
SELECT device_id, event_time, if(inside, 'arrive', 'leave') AS transition, lat AS latitude, lon AS longitude
FROM (SELECT *, lat >= 28.551141 AND lon >= 77.088411 AS inside FROM {sql.FIXES})
QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY device_id ORDER BY event_time)
"""


def stream_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of sustained speeding per device in the GPS stream."""
    episodes = SpeedingEpisodes(spark, scratch_folder(spark, "speeding-episodes"))
    episodes.follow(stream_feed(spark, data_dir, GPS))
    return episodes.read()


STREAM_SPEEDING_EPISODES_SQL = f"""
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
       max(speed) AS max_speed
FROM {sql.numbered_runs(sql.speed_readings('gps_data'), 'device_id', 'speed > 25', 120)}
WHERE speed > 25 GROUP BY device_id, run HAVING count(*) >= 3
"""


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic, dropping duplicates caused by resent messages."""
    dataset = DistinctRecords(spark, scratch_folder(spark, "distinct-records"))
    dataset.follow(get_topic_log(spark, data_dir).stream_records(GPS))
    return dataset.read()


STREAM_DEDUPE_RECORDS_SQL = f"""
SELECT DISTINCT * FROM {sql.decoded(GPS)} WHERE id IS NOT NULL AND event_time IS NOT NULL
"""


def stream_join_vehicle_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the vehicle stream to the GPS stream on the tick key, keeping unmatched vehicle records."""
    topic_log = get_topic_log(spark, data_dir)
    stream_join = VehicleGpsJoin(spark, scratch_folder(spark, "vehicle-gps"))
    stream_join.follow(topic_log.stream_records(VEHICLE), topic_log.stream_records(GPS))
    return stream_join.read()


STREAM_JOIN_VEHICLE_GPS_SQL = f"""
SELECT device_id, event_time, v.id AS vehicle_id, lat_lon, v.speed, g.id AS gps_id, g.speed AS gps_speed,
       vehicle_type
FROM {sql.decoded(VEHICLE)} AS v LEFT JOIN {sql.decoded(GPS)} AS g USING (device_id, event_time)
WHERE {sql.HAS_TICK_KEY}
"""


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed statistics per vehicle type for five-minute windows finalized by the watermark."""
    windows = SpeedWindows(spark, scratch_folder(spark, "speed-windows"))
    windows.follow(stream_feed(spark, data_dir, GPS))
    return windows.read()


STREAM_SPEED_WINDOWS_SQL = f"""
WITH readings AS (
    SELECT event_time, {sql.slot_start(300)} AS window_start, {sql.normalise_label('vehicle_type')} AS vehicle_type, speed
    FROM gps_data WHERE event_time IS NOT NULL AND speed BETWEEN 0 AND 40
)
SELECT window_start, vehicle_type, count(*) AS readings, avg(speed) AS mean_speed, max(speed) AS max_speed,
       count(*) FILTER (speed < 1) AS stopped
FROM readings WHERE {sql.seconds('window_start', '(SELECT max(event_time) FROM readings)')} >= 300 + 120
GROUP BY window_start, vehicle_type
"""


def stream_air_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for areas with hazardous air quality in a 30-minute sliding window."""
    alerts = AirQualityAlerts(spark, scratch_folder(spark, "air-quality-alerts"))
    alerts.follow(stream_feed(spark, data_dir, WEATHER))
    return alerts.read()


STREAM_AIR_QUALITY_ALERTS_SQL = f"""
SELECT area_lat, area_lon, window_start, count(*) FILTER (air_quality_index > 300) AS high_readings,
       count(*) AS readings, avg(air_quality_index) AS mean_aqi, max(air_quality_index) AS max_aqi
FROM (
    SELECT *, to_timestamp((floor(epoch_us(event_time) / 600e6) - unnest([0, 1, 2])) * 600) AS window_start
    FROM {sql.with_valid_position('weather_data')} WHERE event_time IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
) GROUP BY area_lat, area_lon, window_start HAVING high_readings >= 3
"""


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send at least 2% of a topic's messages, using a fixed-size heavy hitters sketch."""
    heavy_hitters = ChattyDevices(spark, scratch_folder(spark, "chatty-devices"))
    heavy_hitters.follow(get_topic_log(spark, data_dir).stream_envelopes())
    return heavy_hitters.read()
