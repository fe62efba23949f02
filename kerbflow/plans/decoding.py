"""Plans that decode topic messages without writing them to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import (
    EMERGENCY,
    ENVELOPE,
    FEEDS,
    GPS,
    LOCATED_FEEDS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
)
from kerbflow.functions.clock import seconds_between
from kerbflow.functions.geo import with_coordinates
from kerbflow.functions.wire import decode, decode_utf8
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import get_topic_log
from kerbflow.sources.topics import LOG_POSITION

_POSITION_SQL = ", ".join(LOG_POSITION)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as text, returning null for invalid UTF-8."""
    return (
        get_topic_log(spark, data_dir)
        .read()
        .select(decode_utf8("msg_value").alias("payload"))
    )


PAYLOAD_TEXT_SQL = f"SELECT payload FROM {sql.MESSAGES}"


def decode_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ID, device ID and event time of every feed message; unparseable values become null."""
    messages = get_topic_log(spark, data_dir).read(*(feed.topic for feed in FEEDS))
    return decode(messages, ENVELOPE, keep=LOG_POSITION)


DECODE_PERMISSIVE_SQL = f"SELECT * FROM {sql.decoded(ENVELOPE, *LOG_POSITION)}"


def decode_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the vehicle topic into typed records."""
    return get_topic_log(spark, data_dir).read_records(VEHICLE)


DECODE_VEHICLE_SQL = f"SELECT * FROM {sql.decoded(VEHICLE)}"


def decode_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the GPS topic into typed records."""
    return get_topic_log(spark, data_dir).read_records(GPS)


DECODE_GPS_SQL = f"SELECT * FROM {sql.decoded(GPS)}"


def decode_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the traffic camera topic into typed records."""
    return get_topic_log(spark, data_dir).read_records(TRAFFIC)


DECODE_TRAFFIC_SQL = f"SELECT * FROM {sql.decoded(TRAFFIC)}"


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the weather topic into typed records."""
    return get_topic_log(spark, data_dir).read_records(WEATHER)


DECODE_WEATHER_SQL = f"SELECT * FROM {sql.decoded(WEATHER)}"


def decode_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the emergency topic into typed records."""
    return get_topic_log(spark, data_dir).read_records(EMERGENCY)


DECODE_EMERGENCY_SQL = f"SELECT * FROM {sql.decoded(EMERGENCY)}"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message's event time in any supported format and compute its latency to the broker in seconds."""
    messages = get_topic_log(spark, data_dir).read(*(feed.topic for feed in FEEDS))
    decoded_df = decode(
        messages, ENVELOPE.only("event_time"), keep=[*LOG_POSITION, "broker_time"]
    )
    return decoded_df.select(
        *LOG_POSITION,
        "event_time",
        seconds_between("event_time", "broker_time").alias("transit_s"),
    )


PARSE_EVENT_TIME_SQL = f"""
SELECT {_POSITION_SQL}, event_time, {sql.seconds('event_time', 'broker_time')} AS transit_s
FROM {sql.decoded(ENVELOPE, *LOG_POSITION, 'broker_time')}
"""


def location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's location string as it would be stored, and the coordinates parsed from it."""
    messages = get_topic_log(spark, data_dir).read(
        *(feed.topic for feed in LOCATED_FEEDS)
    )
    return with_coordinates(
        decode(messages, VEHICLE.only("lat_lon"), keep=LOG_POSITION)
    )


LOCATION_TEXT_SQL = f"""
SELECT {_POSITION_SQL}, lat_lon, lat AS latitude, lon AS longitude
FROM {sql.with_coordinates(sql.union_feeds(LOCATED_FEEDS, lambda feed: sql.decoded(feed.only('lat_lon'), *LOG_POSITION)))}
"""
