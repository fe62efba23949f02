"""Helpers for building small test datasets and collecting results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import FEEDS
from kerbflow.sources.tables import TICK_LOG_SCHEMA, TRACK_STEP_SCHEMA
from kerbflow.sources.topics import MESSAGE_SCHEMA

MIDNIGHT = datetime(2025, 3, 10, tzinfo=timezone.utc)

SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "device_ticks": TICK_LOG_SCHEMA,
    "track_steps": TRACK_STEP_SCHEMA,
    **{
        feed.name: ", ".join(
            f"{f.name} {f.data_type.simpleString()}" for f in feed.fields
        )
        for feed in FEEDS
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` seconds after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, SCHEMAS.get(schema, schema).split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(table(schema, rows))


def add_file(directory: Path | str, arrow_table: pa.Table) -> None:
    """Atomically add a Parquet file to a directory, as a producer would for a streaming file source."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, directory / ".draft")
    (directory / ".draft").rename(
        directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Append rows to the named tables under ``data_dir`` and return its path as a string."""
    for name, rows in tables.items():
        add_file(data_dir / f"{name}.parquet", table(name, rows))
    return str(data_dir)


def make_message(topic: str, offset: int, payload: object, partition: int = 0) -> dict:
    """Build a topic message, serialising the payload as JSON unless it is bytes or None."""
    value = (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )
    return dict(
        topic=topic,
        partition_no=partition,
        offset_no=offset,
        broker_time=timestamp_at(offset),
        msg_value=value,
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(tuple(row.values()) for row in records(df))


def great_circle_distance_m(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
