"""Tests for wire format encoding and decoding. The corrupt payloads are synthetic."""

import json
import math
from datetime import datetime, timezone

from kerbflow.feeds import (
    EMERGENCY,
    GPS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    WEATHER_WITH_INTEGER_HUMIDITY,
)
from kerbflow.functions.wire import decode, encode
from tests.rows import timestamp_at, create_df, make_message, records


def decode_payloads(spark, feed, payloads):
    messages_df = create_df(
        spark,
        "topic_messages",
        [make_message(feed.topic, n, p) for n, p in enumerate(payloads)],
    )
    return records(
        decode(messages_df, feed, keep=["offset_no"])
        .orderBy("offset_no")
        .drop("offset_no")
    )


def test_decode_returns_declared_columns_in_order(spark):
    payload = {
        "fuelType": "Diesel",
        "year": 2024,
        "model": "One",
        "make": "Acme",
        "direction": "North-East",
        "speed": 17,
        "location": [26.50, 73.1],
        "timestamp": "2025-03-10T00:00:07.179575",
        "deviceID": "unit-1",
        "id": "r1",
        "firmware": "4.2",
    }
    [row] = decode_payloads(spark, VEHICLE, [payload])
    assert list(row.items()) == [
        ("id", "r1"),
        ("device_id", "unit-1"),
        ("event_time", timestamp_at(7.179575)),
        ("lat_lon", "[26.5,73.1]"),
        ("speed", 17.0),
        ("direction", "North-East"),
        ("make", "Acme"),
        ("model", "One"),
        ("model_year", 2024),
        ("fuel_type", "Diesel"),
    ]


def test_malformed_payload_decodes_to_one_null_row(spark):
    payloads = [None, b"", b"  ", b"null", b"7", b'[{"id": "a"}]', b"text"]
    payloads += [b'{"id": "a", "speed": 1', b'{"id": "\xff"}']
    assert decode_payloads(spark, GPS, payloads) == [dict.fromkeys(GPS.columns)] * len(
        payloads
    )


def test_type_or_case_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        {"speed": value} for value in ("12.5", "NaN", "", True, [1], {"id": "inner"})
    ]
    invalid_fields += [{"year": value} for value in (2019.0, "2019", 2**31)] + [
        {"SPEED": 1, "Year": 2019}
    ]
    rows = decode_payloads(
        spark,
        VEHICLE,
        [{"id": "kept"} | fields | {"make": "also kept"} for fields in invalid_fields],
    )
    assert rows == [
        dict.fromkeys(VEHICLE.columns) | {"id": "kept", "make": "also kept"}
    ] * len(invalid_fields)


def test_parses_only_supported_timestamp_formats(spark):
    expected_by_input = {
        "2025-03-10T00:00:07": timestamp_at(7),
        "2025-03-10T00:00:07.000001": timestamp_at(7.000001),
        "2025-03-10T00:00:07.123456789Z": timestamp_at(7.123456),
        "2025-03-10T05:30:07.5+05:30": timestamp_at(7.5),
        "2025-03-09T23:01-0100": timestamp_at(60),
        "2025-03-10 00:01": timestamp_at(60),
        "2025-03-10": timestamp_at(0),
        # This local time falls in a daylight saving gap in the session time zone.
        "2025-03-09T02:30:00": timestamp_at(-77400),
        1741564807: timestamp_at(7),
        -1: datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    }
    expected_by_input |= dict.fromkeys(
        ["1741564807", 1741564807.5, 1741564807000, 10**17, False]
    )
    expected_by_input |= dict.fromkeys(
        [
            "2025-02-30T00:00:00",
            "2025-03-10T00:00:07 CET",
            "10:00:00",
            "2025",
            "now",
            "",
        ]
    )
    rows = decode_payloads(
        spark,
        GPS,
        [{"timestamp": raw_timestamp} for raw_timestamp in expected_by_input],
    )
    assert (
        dict(zip(expected_by_input, (row["event_time"] for row in rows)))
        == expected_by_input
    )


def test_decode_preserves_string_values(spark):
    texts = ["", " padded ", 'quote " slash \\ break \n', "Ünïcödé 😀", "QUJD" * 50_000]
    payloads = [
        json.dumps({"snapshot": t}, ensure_ascii=escaped).encode()
        for escaped in (True, False)
        for t in texts
    ]
    assert [
        row["snapshot_b64"] for row in decode_payloads(spark, TRAFFIC, payloads)
    ] == texts * 2


def test_decodes_humidity_as_double_and_integer(spark):
    rows = decode_payloads(
        spark,
        WEATHER_WITH_INTEGER_HUMIDITY,
        [{"humidity": value} for value in (55, 55.0, 55.7, "55")],
    )
    assert [row["humidity"] for row in rows] == [55, 55, 55.7, None]
    assert [row["humidity_int"] for row in rows] == [55, None, None, None]


def test_legacy_schema_preserves_wire_names_and_nulls_fractional_humidity(spark):
    [row] = decode_payloads(
        spark,
        WEATHER.in_legacy_layout(),
        [{"deviceID": "a", "humidity": 55.7, "airQualityIndex": 3}],
    )
    assert list(row)[:4] == ["id", "deviceID", "timestamp", "location"]
    assert (row["deviceID"], row["humidity"], row["airQualityIndex"]) == (
        "a",
        None,
        3.0,
    )


def test_encoded_message_is_keyed_by_id_and_uses_wire_names(spark):
    record = {
        "id": "é1",
        "device_id": "a",
        "event_time": timestamp_at(0.000123),
        "lat_lon": " [26.50, 73.1]",
        "speed": math.nan,
    }
    [message] = records(
        encode(create_df(spark, VEHICLE.name, [record]), VEHICLE.on_topic("cars"))
    )
    assert (message["topic"], message["msg_key"]) == ("cars", "é1".encode())
    expected = {
        "id": "é1",
        "deviceID": "a",
        "timestamp": "2025-03-10T00:00:00.000123",
        "location": [26.5, 73.1],
    }
    assert json.loads(message["msg_value"]) == expected


def test_round_trip_preserves_invalid_locations(spark):
    invalid_locations = ["[0.0, 0.0]", "[ 91, 1 ]", '{"lat": 1}', "no fix", "", None]
    df = create_df(
        spark,
        EMERGENCY.name,
        [
            {"id": str(n), "lat_lon": location}
            for n, location in enumerate(invalid_locations)
        ],
    )
    assert [
        row["lat_lon"]
        for row in records(decode(encode(df, EMERGENCY), EMERGENCY).orderBy("id"))
    ] == invalid_locations
