"""Geospatial helpers: coordinate parsing, grid indexing and distances on a spherical Earth."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    cos,
    expr,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    substring_index,
    when,
)

from kerbflow.functions.values import is_finite, unpack_once

EARTH_RADIUS_M = 6_371_000.0
MICRODEGREES = 1_000_000

POSITION_COLUMNS = ("latitude", "longitude")
AREA_KEY = ("area_lat", "area_lon")
CELL_KEY = ("cell_lat", "cell_lon")
AXES = ("x", "y", "z")

# SQL predicates on ``latitude`` and ``longitude``. A GPS receiver without a fix reports (0, 0).
COORDINATES_IN_RANGE = "abs(latitude) <= 90 AND abs(longitude) <= 180"
IS_VALID_POSITION = f"{COORDINATES_IN_RANGE} AND (latitude != 0 OR longitude != 0)"

_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PAIR = (
    rf"\A{_SPACE}\[{_SPACE}{_NUMBER}{_SPACE},{_SPACE}{_NUMBER}{_SPACE}\]{_SPACE}\z"
)


@dataclass(frozen=True)
class Point:
    """A latitude and longitude, in degrees."""

    latitude: float
    longitude: float

    @property
    def microdegrees(self) -> tuple[int, int]:
        return round(self.latitude * MICRODEGREES), round(self.longitude * MICRODEGREES)


# Journey start and end points. A device has arrived once it is at or north-east of the destination.
ORIGIN = Point(26.472059, 73.114016)
DESTINATION = Point(28.551141, 77.088411)


@cache
def _parse_coordinates(text: str) -> Column:
    lat_text = substring_index(substring_index(text, ",", 1), "[", -1)
    lon_text = substring_index(substring_index(text, ",", -1), "]", 1)
    pair = struct(
        lat_text.try_cast("double").alias("latitude"),
        lon_text.try_cast("double").alias("longitude"),
    )
    return unpack_once(when(col(text).rlike(_NUMBER_PAIR), pair))


def with_coordinates(df: DataFrame, text: str = "lat_lon") -> DataFrame:
    """Add ``latitude`` and ``longitude`` where ``text`` is a JSON array of two numbers, without range checks."""
    return df.select("*", _parse_coordinates(text))


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Return rows with a valid ``lat_lon``, with ``latitude`` and ``longitude`` added."""
    return with_coordinates(df).filter(IS_VALID_POSITION)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to every row, using null where ``lat_lon`` is invalid."""
    return with_coordinates(df).withColumns(
        {
            axis: expr(f"if({IS_VALID_POSITION}, {axis}, NULL)")
            for axis in POSITION_COLUMNS
        }
    )


def position_array() -> Column:
    """Return ``[latitude, longitude]`` if both columns are finite, otherwise null."""
    return when(
        is_finite("latitude") & is_finite("longitude"), array(*POSITION_COLUMNS)
    )


def grid_index(degrees: Column | str, cells_per_degree: int) -> Column:
    degrees = col(degrees) if isinstance(degrees, str) else degrees
    return floor(degrees * cells_per_degree).cast("int")


def area_columns() -> list[Column]:
    """Return the area key columns for a row's position on a 0.1-degree grid (about 11 km north to south)."""
    return [
        grid_index(axis, 10).alias(name)
        for axis, name in zip(POSITION_COLUMNS, AREA_KEY)
    ]


def cell_columns() -> list[Column]:
    """Return the cell key columns for a row's position on a 0.01-degree grid (about 1.1 km north to south)."""
    return [
        grid_index(axis, 100).alias(name)
        for axis, name in zip(POSITION_COLUMNS, CELL_KEY)
    ]


def distance_m(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(to_lat - from_lat) / 2)
    sin_half_dlon = sin(radians(to_lon - from_lon) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(from_lat)) * cos(
        radians(to_lat)
    ) * F.pow(sin_half_dlon, 2)
    return (
        2 * EARTH_RADIUS_M * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def great_circle_distance_m(left: str, right: str) -> Column:
    """Return the great-circle distance between the positions in two struct columns."""
    return distance_m(
        *(col(f"{side}.{axis}") for side in (left, right) for axis in POSITION_COLUMNS)
    )


def with_cartesian(df: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    Euclidean distance in these coordinates increases with great-circle distance, and a 3D grid needs no
    special handling for the poles or the antimeridian.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return df.withColumns(
        {
            "x": xy_radius * cos(longitude),
            "y": xy_radius * sin(longitude),
            "z": EARTH_RADIUS_M * sin(latitude),
        }
    )


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
