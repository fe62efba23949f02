"""DuckDB SQL fragments shared by the plans' reference queries.

They deliberately use naive logic, such as windows over all rows of a key and unbounded joins, to stay
independent of the Spark implementations they validate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from kerbflow.feeds import DOUBLE, ENVELOPE, FEEDS, INT, TIME, Feed, Field

FEED_TOPICS = "(" + ", ".join(f"'{feed.topic}'" for feed in FEEDS) + ")"

# Valid sensor ranges and labels are duplicated here on purpose, to catch incorrect constants in the jobs.
RANGES = {
    "speed": (0, 40),
    "temperature": (-5, 34),
    "precipitation": (0, 25),
    "wind_speed": (0, 100),
}
RANGES |= {"humidity": (0, 100), "air_quality_index": (0, 500)}
LABELS = {
    "weather_condition": "('Sunny', 'Cloudy', 'Rainy', 'Storm')",
    "incident_type": "('Fire', 'Accident', 'Earthquake', 'Flood', 'Medical', 'Police', 'None')",
    "status": "('Active', 'Resolved')",
}

# Topic messages with the value decoded as ``payload`` and, if it is a JSON object, parsed as ``doc``.
MESSAGES = """(
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS payload FROM topic_messages)
)"""


def union_feeds(feeds: Iterable[Feed], build_query: Callable[[Feed], str]) -> str:
    """Build one query per feed and union the results by column name."""
    return (
        "("
        + "\nUNION ALL BY NAME\n".join(f"({build_query(feed)})" for feed in feeds)
        + ")"
    )


def select_with_feed_name(feeds: Iterable[Feed], columns: str) -> str:
    """Union ``columns`` from each feed's landed table, adding the feed name as a ``feed`` column."""
    return union_feeds(
        feeds, lambda feed: f"SELECT '{feed.name}' AS feed, {columns} FROM {feed.name}"
    )


def _decoded_field(field: Field) -> str:
    text = f"(doc ->> '{field.wire_name}')"
    json_type = f"json_type(doc, '{field.wire_name}')"
    if field.data_type == DOUBLE:
        return f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS DOUBLE) END"
    if field.data_type == INT:
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER) END"
    if field.data_type == TIME:
        return f"""CASE
            WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN to_timestamp(TRY_CAST({text} AS BIGINT))
            WHEN regexp_matches({text}, 'T.*[Z+-]') THEN TRY_CAST({text} AS TIMESTAMPTZ)
            ELSE TRY_CAST({text} || 'Z' AS TIMESTAMPTZ) END"""
    return text


def decoded(feed: Feed, *message_columns: str) -> str:
    """Select ``message_columns`` followed by the feed's decoded fields. ``ENVELOPE`` reads all feed topics."""
    columns = [
        *message_columns,
        *(f"{_decoded_field(field)} AS {field.name}" for field in feed.fields),
    ]
    topics = FEED_TOPICS if feed == ENVELOPE else f"('{feed.topic}')"
    return f"(SELECT {', '.join(columns)} FROM {MESSAGES} WHERE topic IN {topics})"


def with_coordinates(relation: str) -> str:
    """Add ``lat`` and ``lon`` columns, which are null unless ``lat_lon`` is a JSON array of two numbers."""
    return f"""(
        SELECT * EXCLUDE (is_pair),
               CASE WHEN is_pair THEN try((lat_lon ->> 0)::DOUBLE) END AS lat,
               CASE WHEN is_pair THEN try((lat_lon ->> 1)::DOUBLE) END AS lon
        FROM (
            SELECT *, try(json_array_length(lat_lon) = 2
                AND json_type(lat_lon, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND json_type(lat_lon, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS is_pair
            FROM {relation}
        )
    )"""


HAS_VALID_POSITION = "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"


def with_valid_position(relation: str) -> str:
    """Filter to rows with a valid position, adding ``lat``, ``lon`` and the area and cell grid indices."""
    return f"""(
        SELECT *, floor(lat * 10)::INT AS area_lat, floor(lon * 10)::INT AS area_lon,
               floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon
        FROM {with_coordinates(relation)} WHERE {HAS_VALID_POSITION}
    )"""


def haversine_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, abs(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))))"""


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def utc_date(timestamp: str = "event_time") -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def slot_start(width_s: int, timestamp: str = "event_time") -> str:
    return f"to_timestamp(floor(epoch_us({timestamp}) / {width_s}e6) * {width_s})"


def normalise_label(label: str) -> str:
    return f"lower(trim({label}, ' '))"


def numbered_runs(
    relation: str, partition_keys: str, state: str = "0", max_gap_s: float = 1e18
) -> str:
    """Add a per-key ``run`` number that increments when ``state`` changes or a gap exceeds ``max_gap_s``."""
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY {partition_keys} ORDER BY event_time) AS run
        FROM (
            SELECT *, CASE WHEN lag({state}) OVER in_order = ({state})
                AND {seconds('lag(event_time) OVER in_order', 'event_time')} <= {max_gap_s}
                THEN 0 ELSE 1 END AS opens
            FROM {relation} WINDOW in_order AS (PARTITION BY {partition_keys} ORDER BY event_time)
        )
    )"""


HAS_TICK_KEY = "device_id IS NOT NULL AND event_time IS NOT NULL"

FIXES = f"""(
    SELECT device_id, event_time, lat, lon FROM {with_valid_position('vehicle_data')} WHERE {HAS_TICK_KEY}
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY lat, lon) = 1
)"""

REPORTS = f"""(
    SELECT * REPLACE ({normalise_label('incident_type')} AS incident_type, {normalise_label('status')} AS status)
    FROM emergency_data
    WHERE incident_id IS NOT NULL AND event_time IS NOT NULL AND {normalise_label('incident_type')} <> 'none'
)"""


def speed_readings(table: str) -> str:
    return f"""(
        SELECT device_id, event_time, max(speed) AS speed FROM {table}
        WHERE {HAS_TICK_KEY} AND speed BETWEEN 0 AND 40 GROUP BY ALL
    )"""
