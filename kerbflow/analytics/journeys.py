"""Journey analytics: track reconstruction and arrival detection between an origin and a destination.

Long-haul devices report steps instead of absolute positions: a displacement in microdegrees and the
elapsed seconds. These are integers, so their sums are exact regardless of summation order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from kerbflow.analytics.ticks import deduplicate_ticks, filter_valid_tick_keys
from kerbflow.functions.clock import add_seconds
from kerbflow.functions.geo import DESTINATION, MICRODEGREES, ORIGIN, Point, distance_m
from kerbflow.operators.sequences import (
    take_until_first,
    sequence_block,
    running_totals,
    time_slice,
)
from kerbflow.workspace import materialize

DEPARTURE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

# A device's steps are summed in blocks of 2 ** 14 sequence numbers.
_BLOCK_BITS = 14


def is_at_destination(destination: Point = DESTINATION) -> Column:
    """Check whether ``latitude`` and ``longitude`` are valid coordinates at or north-east of the destination."""
    latitude_reached = col("latitude").between(destination.latitude, 90)
    return latitude_reached & col("longitude").between(destination.longitude, 180)


def get_ticks_before_arrival(
    tick_log: DataFrame, destination: Point = DESTINATION
) -> DataFrame:
    """Return each device's deduplicated ticks strictly before its first arrival at the destination."""
    ticks = materialize(deduplicate_ticks(filter_valid_tick_keys(tick_log))).withColumn(
        "slice", time_slice(tick_log)
    )
    return take_until_first(
        ticks, ["device_id"], "slice", "event_time", is_at_destination(destination)
    ).drop("slice")


def _compute_cumulative_progress(steps: DataFrame, origin: Point) -> DataFrame:
    """Compute position, travel time and step count after each distinct step. Null deltas are treated as 0."""
    delta_columns = {"lat_micro": "dlat", "lon_micro": "dlon", "travel_s": "elapsed_s"}
    distinct_steps = steps.select(
        "device_id", "seq", *delta_columns.values()
    ).distinct()
    increments = distinct_steps.select(
        "device_id",
        "seq",
        sequence_block("seq", _BLOCK_BITS).alias("block"),
        lit(1).cast("bigint").alias("step_count"),
        *(
            coalesce(col(delta).cast("bigint"), lit(0)).alias(total)
            for total, delta in delta_columns.items()
        ),
    )
    aggregations = dict.fromkeys([*delta_columns, "step_count"], F.sum)
    progress = running_totals(increments, ["device_id"], "block", ["seq"], aggregations)
    origin_offsets = dict(zip(("lat_micro", "lon_micro"), origin.microdegrees))
    return progress.withColumns(
        {name: col(name) + offset for name, offset in origin_offsets.items()}
    )


def _has_arrived(destination: Point) -> Column:
    latitude, longitude = destination.microdegrees
    return (col("lat_micro") >= latitude) & (col("lon_micro") >= longitude)


def compute_track_positions(
    steps: DataFrame, origin: Point = ORIGIN, departure: datetime = DEPARTURE_TIME
) -> DataFrame:
    """Compute the position and event time after each step. A device's first row is one step from the origin."""
    event_time = add_seconds(lit(departure), col("travel_s")).alias("event_time")
    return _compute_cumulative_progress(steps, origin).select(
        "device_id", "seq", "lat_micro", "lon_micro", event_time
    )


def get_track_before_arrival(
    steps: DataFrame, origin: Point = ORIGIN, destination: Point = DESTINATION
) -> DataFrame:
    """Return each device's positions before its first arrival, even if it later leaves the destination."""
    track = _compute_cumulative_progress(steps, origin).select(
        "device_id", "seq", "lat_micro", "lon_micro", "block"
    )
    return take_until_first(
        track, ["device_id"], "block", "seq", _has_arrived(destination)
    ).drop("block")


def build_arrival_report(
    steps: DataFrame, origin: Point = ORIGIN, destination: Point = DESTINATION
) -> DataFrame:
    """Report each device's arrival step, step count and travel time, plus the remaining distance if it never arrived."""
    arrived = _has_arrived(destination)
    arrival_seq = when(arrived, col("seq"))

    def get_arrival_or_last_value(name: str) -> Column:
        return coalesce(min_by(name, arrival_seq), max_by(name, "seq")).alias(name)

    last_position = (
        max_by(name, "seq") / MICRODEGREES for name in ("lat_micro", "lon_micro")
    )
    remaining_km = (
        distance_m(
            *last_position, lit(destination.latitude), lit(destination.longitude)
        )
        / 1000
    )
    left_after_arrival = F.max(when(~arrived, col("seq"))) > F.min(arrival_seq)
    return (
        _compute_cumulative_progress(steps, origin)
        .groupBy("device_id")
        .agg(
            F.min(arrival_seq).alias("arrival_seq"),
            get_arrival_or_last_value("step_count"),
            get_arrival_or_last_value("travel_s"),
            coalesce(left_after_arrival, lit(False)).alias("left_again"),
            when(F.min(arrival_seq).isNull(), remaining_km)
            .otherwise(0.0)
            .alias("remaining_km"),
        )
    )
