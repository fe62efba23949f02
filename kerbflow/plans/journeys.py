"""Plans that reconstruct long-haul device journeys from track steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import journeys
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import read_track_steps

_TRACK = """
WITH summed AS (
    SELECT device_id, seq, coalesce(elapsed_s, 0) AS step_s,
           (26472059 + sum(coalesce(dlat, 0)) OVER so_far)::BIGINT AS lat_micro,
           (73114016 + sum(coalesce(dlon, 0)) OVER so_far)::BIGINT AS lon_micro,
           (sum(coalesce(elapsed_s, 0)) OVER so_far)::BIGINT AS travel_s
    FROM (SELECT DISTINCT * FROM track_steps) WINDOW so_far AS (PARTITION BY device_id ORDER BY seq)
),
tested AS (SELECT *, lat_micro >= 28551141 AND lon_micro >= 77088411 AS arrived FROM summed),
track AS (SELECT *, min(seq) FILTER (arrived) OVER (PARTITION BY device_id) AS arrival_seq FROM tested)
"""


def accumulate_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's absolute position and event time after every step."""
    return journeys.compute_track_positions(read_track_steps(spark, data_dir))


ACCUMULATE_TRACK_SQL = f"""{_TRACK}
SELECT device_id, seq, lat_micro, lon_micro,
       to_timestamp(epoch(TIMESTAMP '2025-03-03') + travel_s) AS event_time
FROM track
"""


def cut_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's positions up to, but excluding, the first step that reaches the destination."""
    return journeys.get_track_before_arrival(read_track_steps(spark, data_dir))


CUT_AT_ARRIVAL_SQL = f"""{_TRACK}
SELECT device_id, seq, lat_micro, lon_micro FROM track WHERE arrival_seq IS NULL OR seq < arrival_seq
"""


def journey_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each device reached the destination, or its remaining distance if it has not arrived."""
    return journeys.build_arrival_report(read_track_steps(spark, data_dir))


_TO_GO_M = sql.haversine_m(
    "arg_max(lat_micro, seq) / 1e6",
    "arg_max(lon_micro, seq) / 1e6",
    "28.551141",
    "77.088411",
)

JOURNEY_ARRIVALS_SQL = f"""{_TRACK}
SELECT device_id, arrival_seq,
       count(*) FILTER (arrival_seq IS NULL OR seq <= arrival_seq) AS step_count,
       (sum(step_s) FILTER (arrival_seq IS NULL OR seq <= arrival_seq))::BIGINT AS travel_s,
       count(*) FILTER (seq > arrival_seq AND NOT arrived) > 0 AS left_again,
       CASE WHEN arrival_seq IS NULL THEN {_TO_GO_M} / 1000 ELSE 0 END AS remaining_km
FROM track GROUP BY device_id, arrival_seq
"""
