"""Plans for loading, querying and maintaining the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.feeds import ENVELOPE, FEEDS, GPS, TEXT, TRAFFIC, Feed
from kerbflow.functions.geo import POSITION_COLUMNS, with_coordinates
from kerbflow.maintenance import catalog, dated
from kerbflow.maintenance.bulk_load import load_tick_log
from kerbflow.maintenance.frames import extract_frames, frame_usage
from kerbflow.maintenance.validation import MEASURING_FEEDS, quarantine_invalid_records
from kerbflow.operators.grouping import union_by_name
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.common import new_lake
from kerbflow.sources.files import Folder
from kerbflow.sources.tables import (
    get_landing_lake,
    read_feed,
    read_tick_log,
    get_topic_log,
)
from kerbflow.sources.versioned import VersionedTable
from kerbflow.workspace import scratch_folder

# Spark SQL. Pre-aggregate by device and date to avoid COUNT(DISTINCT).
DAILY_OVERVIEW = """
WITH records AS (
    SELECT 'vehicle' AS feed, device_id, event_time FROM vehicle_data
    UNION ALL SELECT 'gps', device_id, event_time FROM gps_data
    UNION ALL SELECT 'traffic', device_id, event_time FROM traffic_data
    UNION ALL SELECT 'weather', device_id, event_time FROM weather_data
    UNION ALL SELECT 'emergency', device_id, event_time FROM emergency_data
),
device_days AS (
    SELECT date_from_unix_date(int(floor(unix_seconds(event_time) / 86400))) AS event_date, device_id,
           count_if(feed = 'vehicle') AS vehicle, count_if(feed = 'gps') AS gps,
           count_if(feed = 'traffic') AS traffic, count_if(feed = 'weather') AS weather,
           count_if(feed = 'emergency') AS emergency
    FROM records GROUP BY ALL
)
SELECT event_date, sum(vehicle) AS vehicle_rows, sum(gps) AS gps_rows, sum(traffic) AS traffic_rows,
       sum(weather) AS weather_rows, sum(emergency) AS emergency_rows, count(device_id) AS devices,
       count(device_id) FILTER (WHERE least(vehicle, gps, traffic, weather, emergency) > 0) AS full_devices
FROM device_days GROUP BY event_date
"""


def lake_sql(
    spark: SparkSession, data_dir: str, statement: str = DAILY_OVERVIEW
) -> DataFrame:
    """Query the landed datasets using feed names as table names; defaults to a daily overview of all feeds."""
    return get_landing_lake(spark, data_dir).sql(statement)


LAKE_SQL_SQL = f"""
WITH records AS (
    SELECT feed, device_id, {sql.utc_date()} AS event_date,
           count(DISTINCT feed) OVER (PARTITION BY device_id, {sql.utc_date()}) AS feeds
    FROM {sql.select_with_feed_name(FEEDS, 'device_id, event_time')}
)
SELECT event_date,
       count(*) FILTER (feed = 'vehicle_data') AS vehicle_rows, count(*) FILTER (feed = 'gps_data') AS gps_rows,
       count(*) FILTER (feed = 'traffic_data') AS traffic_rows,
       count(*) FILTER (feed = 'weather_data') AS weather_rows,
       count(*) FILTER (feed = 'emergency_data') AS emergency_rows,
       count(DISTINCT device_id) AS devices, count(DISTINCT device_id) FILTER (feeds = 5) AS full_devices
FROM records GROUP BY event_date
"""


def catalog_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the landed datasets into a catalog table and write a warehouse DDL file for each dataset."""
    root = scratch_folder(spark, "catalog")
    table = VersionedTable(spark, f"{root}/columns")
    catalog.crawl(get_landing_lake(spark, data_dir), table)
    ddl_folder = Folder(spark, f"{root}/statements")
    for name, statement in catalog.create_statements(table.read()).items():
        ddl_folder.publish_text(f"{name}.sql", statement)
    return table.read()


def _catalog_sql(feed: Feed) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, {ordinal} AS ordinal,
                   '{field.data_type.simpleString()}' AS data_type, count(*) AS row_count,
                   max(length({field.name if field.data_type == TEXT else 'NULL::VARCHAR'}))::INT AS max_length
            FROM {feed.name}"""
        for ordinal, field in enumerate(feed.fields, start=1)
    )


CATALOG_LAKE_SQL = f"""
SELECT feed, column_name, ordinal, data_type, max_length,
       CASE WHEN data_type = 'timestamp' THEN 'DATETIME(6)'
            WHEN data_type <> 'string' THEN upper(data_type)
            WHEN max_length > 255 THEN 'LONGTEXT'
            ELSE 'VARCHAR(255)' END AS warehouse_type,
       row_count
FROM {sql.union_feeds(FEEDS, _catalog_sql)}
"""


def split_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the wide tick log into five datasets and return their records with parsed coordinates."""
    lake = new_lake(spark)
    load_tick_log(read_tick_log(spark, data_dir), lake)
    records = union_by_name(
        lake.read(feed).withColumn("feed", lit(feed.name)) for feed in FEEDS
    )
    common_columns = ["feed", *ENVELOPE.columns, *POSITION_COLUMNS]
    return with_coordinates(records).select(
        *common_columns, *records.drop(*common_columns, "lat_lon").columns
    )


def _split_sql(feed: Feed) -> str:
    derived_columns = {
        "id": f"'{feed.name}-' || tick_id AS id",
        "lat_lon": "CASE WHEN placed THEN latitude END AS latitude, CASE WHEN placed THEN longitude END AS longitude",
        "speed": "gps_speed AS speed" if feed == GPS else "speed",
    }
    return f"""
    SELECT '{feed.name}' AS feed, {', '.join(derived_columns.get(name, name) for name in feed.columns)}
    FROM (SELECT DISTINCT *, isfinite(latitude) AND isfinite(longitude) AS placed FROM device_ticks)"""


SPLIT_TICKS_SQL = f"SELECT * FROM {sql.union_feeds(FEEDS, _split_sql)}"


def backfill_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 10)
) -> DataFrame:
    """Partition the GPS dataset by date, backfill one partition from the topic, and return the full table."""
    lake = new_lake(spark)
    table = lake.dated_table(GPS.name)
    dated.write_by_date(read_feed(spark, data_dir, GPS), table)
    dated.overwrite_date_partition(
        table, get_topic_log(spark, data_dir).read_records(GPS), day
    )
    return lake.open(GPS.name)


BACKFILL_DAY_SQL = f"""
SELECT *, {sql.utc_date()} AS event_date FROM gps_data WHERE event_date IS DISTINCT FROM DATE '2025-03-10'
UNION ALL
SELECT *, {sql.utc_date()} AS event_date FROM {sql.decoded(GPS)} WHERE event_date = DATE '2025-03-10'
"""


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the five datasets into date-partitioned tables and report row counts per feed and date."""
    return dated.compact_feeds(get_landing_lake(spark, data_dir), new_lake(spark))


COMPACT_LAKE_SQL = "SELECT * FROM " + sql.union_feeds(
    FEEDS,
    lambda feed: f"""
    SELECT '{feed.name}' AS feed, {sql.utc_date()} AS event_date, sum(copies)::BIGINT AS rows_before,
           sum(if(is_empty, copies, 0))::BIGINT AS empty_rows,
           sum(if(is_empty, 0, copies - 1))::BIGINT AS copies_removed, count(*) FILTER (NOT is_empty) AS rows_after
    FROM (
        SELECT *, {' AND '.join(name + ' IS NULL' for name in feed.columns)} AS is_empty, count(*) AS copies
        FROM {feed.name} GROUP BY ALL
    ) GROUP BY event_date""",
)


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated camera frames and report the record count and distinct camera count for each."""
    tables = extract_frames(
        read_feed(spark, data_dir, TRAFFIC), scratch_folder(spark, "frames")
    )
    return frame_usage(tables.records)


EXTRACT_SNAPSHOTS_SQL = """
SELECT sha256(frame) AS frame_hash, octet_length(frame)::INT AS frame_bytes, count(*) AS row_count,
       count(DISTINCT camera_id) AS cameras, min(event_time) AS first_time
FROM (
    SELECT *, from_base64(snapshot_b64) AS frame FROM traffic_data
    WHERE length(snapshot_b64) % 4 = 0 AND regexp_full_match(snapshot_b64, '[A-Za-z0-9+/]+={0,2}')
) GROUP BY ALL
"""


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the measurement feeds into valid and quarantined records and return all rule violations."""
    return quarantine_invalid_records(
        get_landing_lake(spark, data_dir),
        clean=new_lake(spark),
        quarantine=new_lake(spark),
    )


def _findings_sql(feed: Feed) -> str:
    rules = {name: ("missing", "IS NULL") for name in ENVELOPE.columns}
    rules |= {
        name: ("out_of_range", f"NOT BETWEEN {low} AND {high}")
        for name, (low, high) in sql.RANGES.items()
    }
    rules |= {
        name: ("unknown_label", f"NOT IN {labels}")
        for name, labels in sql.LABELS.items()
    }
    return " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, id, '{name}' AS column_name, '{violation}' AS problem
            FROM {feed.name} WHERE {name} {predicate}"""
        for name, (violation, predicate) in rules.items()
        if name in feed.columns
    )


VALIDATE_READINGS_SQL = (
    f"SELECT * FROM {sql.union_feeds(MEASURING_FEEDS, _findings_sql)}"
)
