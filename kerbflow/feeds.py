"""Definitions of the five telemetry feeds: topics, schemas and JSON field names."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
TIME = TimestampType()

# Allowed lateness: how far a record may lag the latest event time and still count as on time.
EVENT_TIME_DELAY_S = 120


@dataclass(frozen=True)
class Field:
    """A feed column and its corresponding JSON field."""

    name: str
    wire_name: str
    data_type: DataType = TEXT


@dataclass(frozen=True)
class Feed:
    """A telemetry feed's schema and topic. ``name`` is also its dataset and warehouse table name."""

    name: str
    fields: tuple[Field, ...]
    custom_topic: str | None = None

    @property
    def topic(self) -> str:
        return self.custom_topic or self.name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def column_of(self, wire_field: Field) -> str | None:
        """Return this feed's column name for ``wire_field``, or None if it has no such field."""
        return next(
            (
                field.name
                for field in self.fields
                if field.wire_name == wire_field.wire_name
            ),
            None,
        )

    def on_topic(self, topic: str) -> Feed:
        """Return a copy of the feed that uses ``topic``."""
        return replace(self, custom_topic=topic)

    def only(self, *columns: str) -> Feed:
        """Return a copy of the feed pruned to ``columns``, so that decoding skips the other fields."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )

    def in_legacy_layout(self) -> Feed:
        """Return a copy with the legacy lake schema: JSON field names as column names, and integer humidity.

        Devices send fractional humidity values, so the column is nearly always null in this layout.
        """
        fields = tuple(
            Field(
                field.wire_name,
                field.wire_name,
                INT if field.name == "humidity" else field.data_type,
            )
            for field in self.fields
        )
        return replace(self, fields=fields)


ID = Field("id", "id")
DEVICE_ID = Field("device_id", "deviceID")
EVENT_TIME = Field("event_time", "timestamp", TIME)
LAT_LON = Field("lat_lon", "location")

# Feed schemas, in column order: column name, JSON field name and type (string by default).
VEHICLE = Feed(
    "vehicle_data",
    (
        ID,
        DEVICE_ID,
        EVENT_TIME,
        LAT_LON,
        Field("speed", "speed", DOUBLE),
        Field("direction", "direction"),
        Field("make", "make"),
        Field("model", "model"),
        Field("model_year", "year", INT),
        Field("fuel_type", "fuelType"),
    ),
)
GPS = Feed(
    "gps_data",
    (
        ID,
        DEVICE_ID,
        EVENT_TIME,
        Field("speed", "speed", DOUBLE),
        Field("direction", "direction"),
        Field("vehicle_type", "vehicleType"),
    ),
)
TRAFFIC = Feed(
    "traffic_data",
    (
        ID,
        DEVICE_ID,
        Field("camera_id", "cameraID"),
        LAT_LON,
        EVENT_TIME,
        Field("snapshot_b64", "snapshot"),
    ),
)
WEATHER = Feed(
    "weather_data",
    (
        ID,
        DEVICE_ID,
        EVENT_TIME,
        LAT_LON,
        Field("temperature", "temperature", DOUBLE),
        Field("weather_condition", "weatherCondition"),
        Field("precipitation", "precipitation", DOUBLE),
        Field("wind_speed", "windSpeed", DOUBLE),
        Field("humidity", "humidity", DOUBLE),
        Field("air_quality_index", "airQualityIndex", DOUBLE),
    ),
)
EMERGENCY = Feed(
    "emergency_data",
    (
        ID,
        DEVICE_ID,
        Field("incident_id", "incidentID"),
        Field("incident_type", "type"),
        EVENT_TIME,
        LAT_LON,
        Field("status", "status"),
        Field("description", "description"),
    ),
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
LOCATED_FEEDS = tuple(feed for feed in FEEDS if LAT_LON in feed.fields)

# Fields common to every feed, for jobs that read all topics with one schema.
ENVELOPE = Feed("envelope", (ID, DEVICE_ID, EVENT_TIME))

# Weather feed with humidity as both double and integer, for consumers that still expect the integer.
WEATHER_WITH_INTEGER_HUMIDITY = replace(
    WEATHER, fields=(*WEATHER.fields, Field("humidity_int", "humidity", INT))
)

# Join key for the records of one tick, since record ids differ across feeds.
TICK_KEY = ("device_id", "event_time")
