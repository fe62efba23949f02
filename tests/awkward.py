"""Small synthetic test tables with deliberately corrupted values and payloads.

Values are sampled from short lists of edge cases, so ties, boundary values and duplicates are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from functools import cache

from kerbflow.feeds import FEEDS, Feed
from tests.rows import SCHEMAS, timestamp_at

_NAN, _INFINITY = float("nan"), float("inf")

_DEVICES = ["hot", "hot", "hot", "a", "A", "a ", "b", "c", "", "é", "😀", "￮"]
# Gaps in seconds at and just beyond each threshold used by the jobs.
_GAPS = (
    [30] * 14
    + [60] * 6
    + [
        0.000001,
        29.999999,
        120,
        120.000001,
        300,
        300.000001,
        600,
        600.000001,
        900,
        1800,
    ]
)
_LOCATIONS = [
    (28.551141, 77.088411),
    (28.551141, 77.08841),
    (28.5515, 77.0888),
    (28.555, 77.09),
    (28.5, 77.1),
    (28.499999, 77.1),
    (-0.005, 179.9996),
    (-0.005, -179.9996),
    (89.9997, 10.0),
    (89.9996, -171.0),
]
_INVALID_LOCATIONS = [
    None,
    "",
    "[]",
    "[0.0,0.0]",
    "[91.0,1.0]",
    "[1.5]",
    "[1.5,2.5,3.5]",
    '["1","2"]',
    "[null,1]",
    "no fix",
]
_FIELD_VALUES = {
    "direction": ["North", " North", "", None],
    "make": ["Acme"] * 9 + [" ACME ", "Bolt", None],
    "model": ["One"] * 9 + ["one", "Émile", None],
    "model_year": [2020] * 12 + [2021, 0, None],
    "fuel_type": ["Diesel"] * 12 + ["\tDiesel", None],
    "vehicle_type": ["taxi", "Taxi ", "bus", "", None],
    "snapshot_b64": ["QUJD"] * 9
    + ["QQ==", "QR==", "QUI=", "QUJD" * 70, "Q===", "QUJD\n", "QUJ", "", None],
    "temperature": [-5.0, 34.0, 20.5, 20.5, 0.0, -0.0, 34.1, -999.0, _NAN, None],
    "weather_condition": ["Sunny", "Cloudy", "Rainy", "Storm", "storm ", "Fog", None],
    "precipitation": [0.0, 25.0, 3.5, 25.5, None],
    "wind_speed": [0.0, 100.0, 12.5, -_INFINITY, None],
    "humidity": [55.0, 55.5, 100.0, 101.0, None],
    "air_quality_index": [300.0, 300.5, 420.0, 500.0, 0.0, 500.5, _NAN, None],
    "incident_type": [
        "Fire",
        "Fire",
        " fire",
        "Flood",
        "Police",
        "None",
        "NONE ",
        "",
        None,
    ],
    "status": ["Active", "Active", "active ", "Resolved", "RESOLVED", "Pending", None],
    "description": [
        'He said "stop"\nand left \\ 😀',
        "😀" * 255,
        "x" * 256,
        "",
        " ",
        None,
    ],
}
_SPEEDS = {
    "still": [0.0, 0.0, 0.5, 0.99],
    "fast": [25.5, 30.0, 40.0],
    "any": [1.0, 12.25, 25.0, 40.0],
}
_INVALID_SPEEDS = [None, _NAN, _INFINITY, -0.5, 40.5]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[]",
    b'[{"id": "x"}]',
    b'{"id": "cut',
    b"link down",
    b"\xff\xfe",
    b"7",
]


def _generate_ticks(rng: random.Random) -> list[dict]:
    """Generate ticks that cross two day boundaries, with each device keeping its state for several ticks."""
    ticks = []
    for start_offset_s in (-2 * 86400 - 1800, -1800):
        for device_id in [*_DEVICES, None]:
            event_time = timestamp_at(start_offset_s)
            location = rng.choice(_LOCATIONS)
            speed_profile = "any"
            camera_id = "cam-0"
            for _ in range(30):
                event_time += timedelta(seconds=rng.choice(_GAPS))
                location = rng.choice(_LOCATIONS) if rng.random() < 0.15 else location
                speed_profile = (
                    rng.choice(list(_SPEEDS)) if rng.random() < 0.2 else speed_profile
                )
                camera_id = (
                    f"cam-{rng.randrange(7)}" if rng.random() < 0.4 else camera_id
                )
                tick = {
                    name: rng.choice(values) for name, values in _FIELD_VALUES.items()
                }
                tick |= {
                    "tick_id": 3 * len(ticks),
                    "device_id": device_id,
                    "latitude": location[0],
                    "longitude": location[1],
                }
                tick["event_time"] = event_time if rng.random() < 0.97 else None
                tick["camera_id"] = camera_id if rng.random() < 0.95 else None
                tick["incident_id"] = rng.choice(
                    ["big", None, *(f"i{rng.randrange(45)}" for _ in range(4))]
                )
                for name in ("speed", "gps_speed"):
                    tick[name] = rng.choice(
                        _SPEEDS[speed_profile]
                        if rng.random() < 0.93
                        else _INVALID_SPEEDS
                    )
                ticks.append(tick)
    return ticks


def _records(rng: random.Random, feed: Feed, ticks: list[dict]) -> list[dict]:
    """Generate shuffled feed records from the ticks, including outages, resends and all-null rows."""
    rows = [dict.fromkeys(feed.columns)] * 2
    in_outage = False
    for tick in ticks:
        in_outage = rng.random() < (0.7 if in_outage else 0.07)
        if in_outage or (tick["device_id"] == "c" and feed.name == "weather_data"):
            continue
        position = json.dumps(
            [tick["latitude"], tick["longitude"]],
            separators=rng.choice([",:", (" , ", ":")]),
        )
        values = tick | {
            "id": f"r{rng.randrange(3000)}" if rng.random() < 0.97 else None
        }
        values["lat_lon"] = (
            position if rng.random() < 0.92 else rng.choice(_INVALID_LOCATIONS)
        )
        values["speed"] = tick["gps_speed" if feed.name == "gps_data" else "speed"]
        rows.append({name: values[name] for name in feed.columns})
        if rng.random() < 0.2:
            changed_col = rng.choice(feed.columns)
            rows.append(
                rows[-1]
                | rng.choice([{}, {changed_col: rng.choice(rows)[changed_col]}])
            )
    rng.shuffle(rows)
    return rows


def _generate_payload(rng: random.Random, feed: Feed, record: dict) -> bytes:
    payload = {}
    for field in feed.fields:
        value = record[field.name]
        if isinstance(value, float):
            value = (
                None
                if not math.isfinite(value)
                else rng.choice([value, value, int(value), str(value)])
            )
        elif field.name == "event_time" and value:
            iso_with_offset = value.astimezone(
                timezone(timedelta(hours=5, minutes=30))
            ).isoformat()
            value = rng.choice(
                [value.replace(tzinfo=None).isoformat()] * 9
                + [iso_with_offset, int(value.timestamp()), "-"]
            )
        elif field.name == "lat_lon" and value and value.startswith("["):
            value = json.loads(value)
        payload[field.wire_name if rng.random() < 0.98 else field.wire_name.upper()] = (
            value
        )
    if rng.random() < 0.05:
        payload["extra"] = rng.choice([{"id": 1}, [1], True, 1.0, 1])
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    ).encode()


def _generate_messages(rng: random.Random, ticks: list[dict]) -> list[dict]:
    messages = [
        (topic, payload)
        for topic in ("gps_data", "vehicle_data", "gps-data", "a/b=c", "")
        for payload in _MALFORMED_PAYLOADS
    ]
    for feed in FEEDS:
        messages += [
            (feed.topic, _generate_payload(rng, feed, record))
            for record in _records(rng, feed, ticks)
        ]
    rng.shuffle(messages)
    return [
        {
            "topic": topic,
            "partition_no": rng.randrange(2),
            "offset_no": 2**40 + index * 1009,
            "broker_time": timestamp_at(index // 3 * 10 - 900),
            "msg_key": rng.choice([b"key", b"", b"\xff", None]),
            "msg_value": payload,
        }
        for index, (topic, payload) in enumerate(messages)
    ]


def _generate_track_steps(rng: random.Random) -> list[tuple]:
    """Generate journeys that arrive immediately, stop one microdegree short, or random-walk with sparse sequence numbers."""
    destination_offset = (2_079_082, 3_974_395)
    steps = [("at once", 5, *destination_offset, 30), ("at once", 6, -1, 0, None)]
    steps.append(("short", 1, destination_offset[0] - 1, destination_offset[1], 0))
    for device_id in dict.fromkeys(_DEVICES):
        for seq in rng.sample(
            range(-50_000, 90_000), 200 if device_id == "hot" else 12
        ):
            deltas = [
                rng.choice([None, 0, -total // 3, total // 3, total // 2])
                for total in destination_offset
            ]
            steps.append(
                (device_id, seq, *deltas, rng.choice([30, 60, 0, -5, None, 2**28]))
            )
    return steps + steps[::5]


@cache
def tables() -> dict[str, list]:
    """Return deterministic test rows for every table, keyed by table name."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    coordinate_overrides = [{}] * 12 + [
        {"latitude": _NAN},
        {"longitude": None},
        {"latitude": 999.0, "longitude": 999.0},
    ]
    tick_log = [tick | rng.choice(coordinate_overrides) for tick in ticks]
    rows_by_table = {feed.name: _records(rng, feed, ticks) for feed in FEEDS}
    rows_by_table |= {
        "device_ticks": tick_log + tick_log[::7],
        "track_steps": _generate_track_steps(rng),
    }
    rows_by_table["topic_messages"] = _generate_messages(rng, ticks[len(ticks) // 3 :])
    return {name: rows_by_table[name] for name in SCHEMAS}
