"""Plans that ingest the topics into a new lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, md5

from kerbflow.feeds import (
    EMERGENCY,
    ENVELOPE,
    FEEDS,
    GPS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    WEATHER_WITH_INTEGER_HUMIDITY,
    Feed,
)
from kerbflow.operators.grouping import union_by_name
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.common import read_until_caught_up, new_lake, run_and_restart
from kerbflow.sources.tables import stream_feed, get_topic_log
from kerbflow.sources.topics import LOG_POSITION
from kerbflow.streaming import landing


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five topics concurrently, restart, and return each record with its non-null field count."""
    lake = new_lake(spark)
    run_and_restart(lambda: landing.ingest_feeds(get_topic_log(spark, data_dir), lake))
    return union_by_name(
        lake.read(feed).select(
            lit(feed.name).alias("feed"),
            *ENVELOPE.columns,
            expr(_non_null_count_sql(feed)).alias("filled_fields"),
        )
        for feed in FEEDS
    )


def _non_null_count_sql(feed: Feed) -> str:
    return " + ".join(f"CAST({name} IS NOT NULL AS INT)" for name in feed.columns)


INGEST_ALL_FEEDS_SQL = "SELECT * FROM " + sql.union_feeds(
    FEEDS,
    lambda feed: f"""
    SELECT topic AS feed, id, device_id, event_time, {_non_null_count_sql(feed)} AS filled_fields
    FROM {sql.decoded(feed, 'topic')}""",
)


def _land(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = new_lake(spark)
    landing.ingest_feeds(get_topic_log(spark, data_dir), lake, [feed])
    return lake.read(feed)


def land_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vehicle topic as one typed row per message, including late and duplicate messages."""
    return _land(spark, data_dir, VEHICLE)


LAND_VEHICLE_FEED_SQL = f"SELECT * FROM {sql.decoded(VEHICLE)}"


def land_gps_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic as one typed row per message, including late and duplicate messages."""
    return _land(spark, data_dir, GPS)


LAND_GPS_FEED_SQL = f"SELECT * FROM {sql.decoded(GPS)}"


def land_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic camera topic without truncating snapshots."""
    return _land(spark, data_dir, TRAFFIC)


LAND_TRAFFIC_FEED_SQL = f"SELECT * FROM {sql.decoded(TRAFFIC)}"


def land_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic with humidity both as sent and as parsed by the legacy integer schema."""
    return _land(spark, data_dir, WEATHER_WITH_INTEGER_HUMIDITY)


LAND_WEATHER_FEED_SQL = f"SELECT * FROM {sql.decoded(WEATHER_WITH_INTEGER_HUMIDITY)}"


def land_emergency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the emergency topic, including records that report no incident."""
    return _land(spark, data_dir, EMERGENCY)


LAND_EMERGENCY_FEED_SQL = f"SELECT * FROM {sql.decoded(EMERGENCY)}"


def land_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic partitioned by event date, restart, and read it back with the partition column."""
    lake = new_lake(spark)
    run_and_restart(
        lambda: landing.ingest_feeds(
            get_topic_log(spark, data_dir), lake, [GPS], by_date=True
        )
    )
    return lake.open(GPS.name, GPS.schema.add("event_date", "date"))


LAND_PARQUET_SQL = f"SELECT *, {sql.utc_date()} AS event_date FROM {sql.decoded(GPS)}"


def land_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic with the legacy schema: wire-format column names and integer humidity."""
    return _land(spark, data_dir, WEATHER.in_legacy_layout())


LAND_LEGACY_LAYOUT_SQL = f"SELECT * FROM {sql.decoded(WEATHER.in_legacy_layout())}"


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the five topics from their earliest offsets and return messages with MD5-hashed keys and values."""
    messages = get_topic_log(spark, data_dir).stream(*(feed.topic for feed in FEEDS))
    digests = (md5(f"msg_{part}").alias(f"{part}_md5") for part in ("key", "value"))
    return read_until_caught_up(messages.select(*LOG_POSITION, "broker_time", *digests))


TOPIC_SOURCE_SQL = f"""
SELECT topic, partition_no, offset_no, broker_time, md5(msg_key) AS key_md5, md5(msg_value) AS value_md5
FROM topic_messages WHERE topic IN {sql.FEED_TOPICS}
"""


def lake_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed vehicle dataset as a stream and return all available records."""
    return read_until_caught_up(stream_feed(spark, data_dir, VEHICLE))


LAKE_STREAM_SOURCE_SQL = "SELECT * FROM vehicle_data"


def watermark_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed GPS dataset with a watermark; records with late or null event times are not dropped."""
    return read_until_caught_up(
        landing.with_event_time(stream_feed(spark, data_dir, GPS))
    )


WATERMARK_PASSTHROUGH_SQL = "SELECT * FROM gps_data"


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw messages from all topics, restart, and return the archive with keys and payloads as text."""
    lake = new_lake(spark)
    run_and_restart(
        lambda: landing.archive_messages(get_topic_log(spark, data_dir), lake)
    )
    columns = (
        "broker_time",
        "arrival_date",
        "key_text",
        "payload_text",
        "payload_bytes",
    )
    return landing.read_archive(lake).select(*LOG_POSITION, *columns)


ARCHIVE_RAW_MESSAGES_SQL = f"""
SELECT topic, partition_no, offset_no, broker_time, {sql.utc_date('broker_time')} AS arrival_date,
       try(decode(msg_key)) AS key_text, payload AS payload_text, octet_length(msg_value)::INT AS payload_bytes
FROM {sql.MESSAGES}
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages, quarantine invalid ones, and return each message's validation result."""
    lake = new_lake(spark)
    landing.ingest_with_quarantine(get_topic_log(spark, data_dir), lake)
    reader = spark.read.schema(
        "topic string, partition_no int, offset_no bigint, id string"
    )
    accepted = union_by_name(reader.parquet(lake.dataset(feed.name)) for feed in FEEDS)
    rejected = landing.read_quarantine(lake).select(*LOG_POSITION, "verdict", "id")
    return rejected.unionByName(accepted.withColumn("verdict", lit("accepted")))


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, partition_no, offset_no,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'no_id'
            WHEN device_id IS NULL THEN 'no_device'
            WHEN event_time IS NULL THEN 'no_time'
            ELSE 'accepted' END AS verdict,
       id
FROM {sql.decoded(ENVELOPE, *LOG_POSITION, 'msg_value', 'doc')}
UNION ALL
SELECT topic, partition_no, offset_no, 'unknown_topic', NULL
FROM topic_messages WHERE topic NOT IN {sql.FEED_TOPICS}
"""
