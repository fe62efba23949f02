"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def time_bucket(timestamp: Column | str, width_s: int) -> Column:
    """Return the index of the ``width_s``-second bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / width_s)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY_S).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR_S) * HOUR_S)


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, HOUR_S), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def follows_within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _ntz_epoch())


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to a timestamp."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _ntz_epoch(), timestamp_ntz))


def _ntz_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
