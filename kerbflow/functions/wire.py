"""Encode and decode the wire format: one UTF-8 JSON object per message, keyed by record id.

Decoding never fails or drops a message. A missing or mistyped field becomes null without affecting
the other fields, and a payload that is not a JSON object yields a row of nulls. All functions
support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    struct,
    timestamp_seconds,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

from kerbflow.feeds import DOUBLE, LAT_LON, TIME, Feed
from kerbflow.functions.geo import IS_VALID_POSITION, POSITION_COLUMNS, with_coordinates
from kerbflow.functions.values import finite_or_null, unpack_once

_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_MICROSECOND_UTC = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_DATE = r"\A\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Minimum and maximum epoch seconds representable with a four-digit ISO-8601 year.
_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant if it is a JSON object, otherwise return null."""
    return when(text.rlike(r"\A\s*\{"), try_parse_json(text))


def decode(messages: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per message: the ``keep`` columns, then the feed's columns decoded from ``msg_value``."""
    parsed, columns = _build_decoder(feed)
    return messages.select("*", parsed).select(*keep, *columns)


@cache
def _build_decoder(feed: Feed) -> tuple[Column, list[Column]]:
    """Build the expression that parses a payload into wire fields, and those that map the fields to columns."""
    wire_types: dict[str, str] = {}
    columns = []
    for field in feed.fields:
        value = col(field.wire_name)
        if field.wire_name in wire_types:
            # The field is already decoded as a double, so reparse whole numbers as integers.
            value = when(value % 1 == 0, _reparse_field(field.wire_name, "int"))
        elif field.data_type == TIME:
            wire_types[field.wire_name] = "string"
            value = _parse_event_time(field.wire_name)
        else:
            wire_types[field.wire_name] = field.data_type.simpleString()
        columns.append(value.alias(field.name))

    schema = ", ".join(
        f"`{name}` {wire_type}" for name, wire_type in wire_types.items()
    )
    return (
        unpack_once(from_json(decode_utf8("msg_value"), schema, _STRICT_JSON)),
        columns,
    )


def _reparse_field(wire_name: str, wire_type: str) -> Column:
    """Reparse one field as another type. Callers guard this with a condition to limit the parsing cost."""
    return from_json(
        decode_utf8("msg_value"), f"`{wire_name}` {wire_type}", _STRICT_JSON
    )[wire_name]


@cache
def _parse_event_time(wire_name: str) -> Column:
    """Parse a timestamp from an ISO-8601 string (UTC unless it has an offset) or a JSON integer of epoch seconds.

    The format is validated first because Spark's parser also accepts a time-only string and fills in
    the current date, which would make replaying a message non-deterministic.
    """
    text = col(wire_name)
    epoch_seconds = _reparse_field(wire_name, "bigint")
    with_seconds = regexp_replace(text, rf"({_DATE}[T ]\d\d:\d\d)(?!:)", "$1:00")
    with_offset = (
        when(text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z")))
        .when(with_seconds.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), with_seconds)
        .when(
            with_seconds.rlike(rf"{_DATE_AND_TIME}\z"), concat(with_seconds, lit("Z"))
        )
        .when(text.rlike(rf"{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    is_epoch = when(
        text.rlike(r"\A-?\d{1,12}\z"), text.try_cast("bigint").between(*_EPOCH_SECONDS)
    )
    return when(is_epoch, timestamp_seconds(epoch_seconds)).otherwise(
        with_offset.try_cast("timestamp")
    )


def payload(feed: Feed, values: Mapping[str, Column]) -> Column:
    """Serialize ``values``, keyed by column name, into a JSON message value.

    Nulls are omitted, as are NaN and infinite values, which JSON cannot represent.
    """
    json_fields = []
    for field in feed.fields:
        value = values[field.name]
        json_fields.append(
            (finite_or_null(value) if field.data_type == DOUBLE else value).alias(
                field.wire_name
            )
        )
    return to_json(struct(*json_fields), _MICROSECOND_UTC).cast("binary")


def encode(records: DataFrame, feed: Feed) -> DataFrame:
    """Encode ``records`` as ``topic``, ``msg_key`` and ``msg_value`` rows. This is the inverse of ``decode``.

    A valid position is serialized as an array, matching the device format. Any other ``lat_lon`` is
    serialized as a string so that it round-trips unchanged.
    """
    values = {name: col(name) for name in feed.columns}
    value = payload(feed, values)
    position_column = feed.column_of(LAT_LON)
    if position_column:
        records = with_coordinates(records, position_column)
        value = when(
            expr(IS_VALID_POSITION),
            payload(feed, values | {position_column: array(*POSITION_COLUMNS)}),
        ).otherwise(value)
    key = values["id"].cast("binary")
    return records.select(
        lit(feed.topic).alias("topic"), key.alias("msg_key"), value.alias("msg_value")
    )
