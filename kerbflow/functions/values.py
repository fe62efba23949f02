"""Validation rules and column helpers for sensor measurements and categorical labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    inline,
    lit,
    lower,
    trim,
    when,
)

# The inclusive range that each sensor can report.
VALID_RANGES = {
    "speed": (0, 40),
    "temperature": (-5, 34),
    "precipitation": (0, 25),
    "wind_speed": (0, 100),
    "humidity": (0, 100),
    "air_quality_index": (0, 500),
}

# The labels that devices send. The incident type "None" is a literal string meaning no incident.
ALLOWED_VALUES = {
    "weather_condition": ("Sunny", "Cloudy", "Rainy", "Storm"),
    "incident_type": (
        "Fire",
        "Accident",
        "Earthquake",
        "Flood",
        "Medical",
        "Police",
        "None",
    ),
    "status": ("Active", "Resolved"),
}

WEATHER_MEASURES = (
    "temperature",
    "precipitation",
    "wind_speed",
    "humidity",
    "air_quality_index",
)

# Thresholds in m/s: a vehicle is stopped below the first and speeding above the second.
STOP_SPEED_THRESHOLD = 1.0
SPEED_LIMIT = 25.0


def in_range(measure: str) -> Column:
    """Check whether the column ``measure`` is within its sensor's valid range. NaN is out of range."""
    low, high = VALID_RANGES[measure]
    return expr(f"{measure} >= {low} AND {measure} <= {high}")


def in_range_or_null(measure: str) -> Column:
    """Return the column ``measure`` with out-of-range values replaced by null."""
    return when(in_range(measure), col(measure))


def is_finite(number: Column | str) -> Column:
    """Check whether ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label."""
    return lower(trim(label))


def map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]


def unpack_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct only once per row.

    Catalyst inlines a projected expression into every filter that uses it. It does not push those filters
    below a generator, so using one avoids repeating expensive parsing. A null struct yields null columns.
    """
    return inline(array(struct))
