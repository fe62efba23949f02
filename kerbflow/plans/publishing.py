"""Jobs that publish tables to a new topic log and consume the resulting messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import EMERGENCY, ENVELOPE, GPS, TICK_KEY, Feed
from kerbflow.functions.wire import decode, decode_utf8
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import get_landing_lake, read_feed, read_tick_log
from kerbflow.sources.topics import TopicLog
from kerbflow.streaming.publishing import publish_records, publish_ticks, replay_feeds
from kerbflow.workspace import scratch_folder


def _new_log(spark: SparkSession) -> TopicLog:
    return TopicLog(spark, scratch_folder(spark, "topics")).create()


def _consume(topic_log: TopicLog, feed: Feed) -> DataFrame:
    return topic_log.read_records(feed, keep=["msg_key"]).withColumn(
        "msg_key", decode_utf8("msg_key")
    )


def publish_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each device's ticks up to its arrival to the five topics and return the messages as text."""
    topic_log = _new_log(spark)
    publish_ticks(read_tick_log(spark, data_dir), topic_log)
    messages = decode(
        topic_log.read(),
        ENVELOPE.only(*TICK_KEY),
        keep=["topic", "msg_key", "msg_value"],
    )
    return messages.withColumns(
        {name: decode_utf8(name) for name in ("msg_key", "msg_value")}
    )


def publish_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed GPS records in one batch, keyed by id, and return the decoded messages."""
    topic_log = _new_log(spark)
    publish_records(read_feed(spark, data_dir, GPS), GPS, topic_log)
    return _consume(topic_log, GPS)


PUBLISH_KEYED_JSON_SQL = """
SELECT id AS msg_key, * REPLACE (CASE WHEN isfinite(speed) THEN speed END AS speed)
FROM gps_data WHERE id IS NOT NULL
"""


def replay_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed emergency records to their topic as a stream and return the decoded messages."""
    topic_log = _new_log(spark)
    replay_feeds(
        get_landing_lake(spark, data_dir),
        topic_log,
        scratch_folder(spark, "replay"),
        [EMERGENCY],
    )
    return _consume(topic_log, EMERGENCY)


REPLAY_LAKE_TO_TOPIC_SQL = f"""
SELECT id AS msg_key, * EXCLUDE (lat, lon)
       REPLACE (CASE WHEN {sql.HAS_VALID_POSITION} THEN to_json([lat, lon])::VARCHAR ELSE lat_lon END AS lat_lon)
FROM {sql.with_coordinates('emergency_data')} WHERE id IS NOT NULL
"""
