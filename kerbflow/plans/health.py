"""Plans that report on topic health and the quality of landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import delivery, quality
from kerbflow.feeds import DOUBLE, ENVELOPE, FEEDS, LOCATED_FEEDS, TEXT, Feed
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.common import read_feeds
from kerbflow.sources.tables import read_feed, get_topic_log
from kerbflow.sources.topics import LOG_POSITION


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and missing offsets per topic and partition, including misspelt topics."""
    return delivery.summarize_partitions(get_topic_log(spark, data_dir).read())


DELIVERY_COUNTS_SQL = """
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       max(offset_no) - min(offset_no) + 1 - count(DISTINCT offset_no) AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (msg_value IS NULL OR octet_length(msg_value) = 0) AS empty_payloads,
       max(broker_time) AS last_delivery
FROM topic_messages GROUP BY topic, partition_no
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed payload fields, grouped by JSON type, with the declared schemas."""
    return delivery.detect_schema_drift(get_topic_log(spark, data_dir).read())


_DECLARED_FIELDS = ", ".join(
    f"('{feed.topic}', '{field.wire_name}')" for feed in FEEDS for field in feed.fields
)

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH declared(topic, field_name) AS (VALUES {_DECLARED_FIELDS}),
objects AS (SELECT * FROM {sql.MESSAGES} WHERE doc IS NOT NULL AND topic IN {sql.FEED_TOPICS}),
fields AS (
    SELECT topic, broker_time, field_name, json_type(doc, '$."' || field_name || '"') AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM objects)
    UNION ALL
    SELECT topic, broker_time, field_name, 'ABSENT'
    FROM objects JOIN declared USING (topic) WHERE NOT list_contains(json_keys(doc), field_name)
)
SELECT topic, field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                 WHEN 'DOUBLE' THEN 'fraction' ELSE lower(kind) END AS json_kind,
       known.topic IS NOT NULL AS declared,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields LEFT JOIN declared AS known USING (topic, field_name) GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each partition that arrive out of order or exceed the watermark delay."""
    return delivery.compute_lateness(get_topic_log(spark, data_dir).read())


LATE_ARRIVAL_REPORT_SQL = f"""
WITH lags AS (
    SELECT *, greatest(0, {sql.seconds('event_time', 'max(event_time) OVER earlier')}) AS lag_s
    FROM {sql.decoded(ENVELOPE, *LOG_POSITION, 'broker_time')} WHERE event_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY topic, partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (lag_s > 0) AS out_of_order,
       count(*) FILTER (lag_s > 120) AS late, max(lag_s) AS max_lag_s,
       count(*) FILTER ({sql.seconds('broker_time', 'event_time')} > 120) AS ahead
FROM lags GROUP BY topic, partition_no
"""


def reconcile_topics_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts with landed row counts for each record ID on the topics."""
    landed_by_feed = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return delivery.reconcile_records(
        get_topic_log(spark, data_dir).read(), landed_by_feed
    )


RECONCILE_TOPICS_WITH_LAKE_SQL = f"""
WITH sent AS (
    SELECT topic AS feed, id, count(*) AS messages, min(broker_time) AS first_delivery
    FROM {sql.decoded(ENVELOPE, 'topic', 'broker_time')} WHERE id IS NOT NULL GROUP BY ALL
),
landed AS (SELECT feed, id, count(*) AS copies FROM {sql.select_with_feed_name(FEEDS, 'id')} GROUP BY ALL)
SELECT sent.*, coalesce(copies, 0) AS landed_rows,
       CASE WHEN copies IS NULL THEN 'missing' WHEN copies < messages THEN 'behind'
            WHEN copies = messages THEN 'matched' ELSE 'surplus' END AS outcome
FROM sent LEFT JOIN landed USING (feed, id)
"""


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed location into coordinates, or report why it is invalid."""
    return quality.validate_locations(read_feeds(spark, data_dir, LOCATED_FEEDS))


PARSE_LOCATIONS_SQL = f"""
SELECT feed, id, lat_lon,
       CASE WHEN coalesce(lat_lon, '') = '' THEN 'missing' WHEN lat IS NULL THEN 'malformed'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN lat = 0 AND lon = 0 THEN 'no_fix' ELSE 'valid' END AS verdict,
       CASE WHEN verdict = 'valid' THEN lat END AS latitude, CASE WHEN verdict = 'valid' THEN lon END AS longitude
FROM {sql.with_coordinates(sql.select_with_feed_name(LOCATED_FEEDS, 'id, lat_lon'))}
"""


def warehouse_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values the warehouse would reject: strings over 255 characters and non-finite doubles."""
    return quality.find_warehouse_violations(read_feeds(spark, data_dir))


def _rejected_values_sql(feed: Feed) -> str:
    checks = {
        TEXT: "'too_long' AS problem, length({0})::INT AS text_length FROM {1} WHERE length({0}) > 255",
        DOUBLE: "'not_finite' AS problem, NULL::INT AS text_length FROM {1} WHERE NOT isfinite({0})",
    }
    return " UNION ALL ".join(
        f"SELECT '{feed.name}' AS feed, id, '{field.name}' AS column_name, "
        + checks[field.data_type].format(field.name, feed.name)
        for field in feed.fields
        if field.data_type in checks
    )


WAREHOUSE_FIT_CHECK_SQL = (
    f"SELECT * FROM {sql.union_feeds(FEEDS, _rejected_values_sql)}"
)


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and skew for every column of the landed feeds."""
    return quality.profile_columns(read_feeds(spark, data_dir))


def _profile_sql(feed: Feed) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, '{name}' AS column_name, count(*) AS row_count,
                   count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
                   (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {feed.name} GROUP BY {name}))
                       AS top_count
            FROM {feed.name}"""
        for name in feed.columns
    )


PROFILE_FEEDS_SQL = f"SELECT * FROM {sql.union_feeds(FEEDS, _profile_sql)}"
