"""Readers for a data directory that stores each input as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import Feed
from kerbflow.sources.lake import Lake
from kerbflow.sources.topics import TopicLog

TICK_LOG_SCHEMA = (
    "tick_id bigint, device_id string, event_time timestamp, latitude double, longitude double, "
    "speed double, direction string, make string, model string, model_year int, fuel_type string, "
    "gps_speed double, vehicle_type string, camera_id string, snapshot_b64 string, "
    "temperature double, weather_condition string, precipitation double, wind_speed double, "
    "humidity double, air_quality_index double, "
    "incident_id string, incident_type string, status string, description string"
)
TRACK_STEP_SCHEMA = (
    "device_id string, seq bigint, dlat bigint, dlon bigint, elapsed_s int"
)


def get_landing_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(spark, data_dir, layout="{name}.parquet", trusted=True)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return get_landing_lake(spark, data_dir).read(feed)


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return get_landing_lake(spark, data_dir).stream(feed)


def get_topic_log(spark: SparkSession, data_dir: str) -> TopicLog:
    """Return the log of messages retained by the broker across all topics."""
    return TopicLog(spark, f"{data_dir}/topic_messages.parquet")


def read_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's wide-format log, with one row per tick before it is split into feeds."""
    return spark.read.schema(TICK_LOG_SCHEMA).parquet(
        f"{data_dir}/device_ticks.parquet"
    )


def read_track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position deltas of long-haul devices, in microdegrees."""
    return spark.read.schema(TRACK_STEP_SCHEMA).parquet(
        f"{data_dir}/track_steps.parquet"
    )
