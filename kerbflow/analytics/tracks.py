"""Vehicle trajectory analytics: position fixes, legs, trips, stops and convoys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    row_number,
    sequence,
    timestamp_seconds,
    when,
)

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import (
    MINUTE_S,
    follows_within,
    micros_between,
    seconds_between,
    time_bucket,
)
from kerbflow.functions.geo import (
    POSITION_COLUMNS,
    distance_m,
    grid_index,
    filter_valid_locations,
)
from kerbflow.functions.values import STOP_SPEED_THRESHOLD, in_range
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.grouping import min_row_per_key
from kerbflow.operators.polylines import simplify
from kerbflow.operators.proximity import proximity_join
from kerbflow.operators.sequences import (
    RunRule,
    find_runs,
    label_sessions,
    with_neighbours,
)
from kerbflow.workspace import materialize

# A gap between fixes longer than this ends a trip.
TRIP_GAP_S = 600


def get_position_fixes(vehicles: DataFrame) -> DataFrame:
    """Deduplicate valid positions by device and event time, keeping the smallest coordinates on conflict."""
    return min_row_per_key(
        filter_valid_locations(filter_valid_tick_keys(vehicles)),
        TICK_KEY,
        POSITION_COLUMNS,
    )


def with_legs(fixes: DataFrame) -> DataFrame:
    """Add the ``previous`` fix, the distance from it (``leg_m``) and the elapsed time (``leg_s``) to each fix."""
    with_previous = with_neighbours(
        fixes, ["device_id"], ["event_time", *POSITION_COLUMNS], {"previous": -1}
    )
    endpoints = [col(f"previous.{axis}") for axis in POSITION_COLUMNS] + [
        col(axis) for axis in POSITION_COLUMNS
    ]
    return with_previous.withColumns(
        {
            "leg_m": distance_m(*endpoints),
            "leg_s": seconds_between("previous.event_time", "event_time"),
        }
    )


def sessionize_trips(vehicles: DataFrame, max_gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Sessionize each device's fixes into trips, numbered in time order, with times, endpoints and distance."""
    rule = RunRule(
        keys=["device_id"], max_gap_s=max_gap_s, ends=POSITION_COLUMNS, step=distance_m
    )
    # Trips are more than max_gap_s apart, so the input's time span bounds the size of each window partition.
    trip_no = row_number().over(Window.partitionBy("device_id").orderBy("start_time"))
    return find_runs(get_position_fixes(vehicles), rule).select(
        "device_id",
        trip_no.alias("trip_no"),
        "start_time",
        "end_time",
        col("start_latitude").alias("start_lat"),
        col("start_longitude").alias("start_lon"),
        col("end_latitude").alias("end_lat"),
        col("end_longitude").alias("end_lon"),
        col("length").alias("fixes"),
        (col("steps") / 1000).alias("distance_km"),
    )


def count_trip_flows(trips: DataFrame) -> DataFrame:
    """Count trips by origin and destination area, excluding single-fix trips."""
    origin_key = ["origin_lat", "origin_lon"]
    endpoints = {
        "origin_lat": "start_lat",
        "origin_lon": "start_lon",
        "dest_lat": "end_lat",
        "dest_lon": "end_lon",
    }
    flows = (
        trips.filter(col("fixes") > 1)
        .groupBy(
            *(
                grid_index(degrees, 10).alias(name)
                for name, degrees in endpoints.items()
            )
        )
        .agg(
            count("*").alias("trips"),
            count_distinct("device_id").alias("devices"),
            avg(seconds_between("start_time", "end_time")).alias("mean_duration_s"),
        )
    )
    return flows.withColumn(
        "origin_share",
        col("trips") / F.sum("trips").over(Window.partitionBy(*origin_key)),
    )


def stops(
    vehicles: DataFrame, min_duration_s: int = 120, max_gap_s: int = TRIP_GAP_S
) -> DataFrame:
    """Return the location and time range of each vehicle stop. Duplicate readings resolve to the lowest speed."""
    readings = min_row_per_key(
        filter_valid_locations(
            filter_valid_tick_keys(vehicles).filter(in_range("speed"))
        ),
        TICK_KEY,
        ["speed", *POSITION_COLUMNS],
    )
    rule = RunRule(
        keys=["device_id"],
        state=["still"],
        max_gap_s=max_gap_s,
        totals=dict.fromkeys(POSITION_COLUMNS, F.sum),
    )
    runs = find_runs(
        readings.withColumn("still", col("speed") < STOP_SPEED_THRESHOLD), rule
    )
    return runs.filter(
        col("still") & (seconds_between("start_time", "end_time") >= min_duration_s)
    ).select(
        "device_id",
        "start_time",
        "end_time",
        col("length").alias("readings"),
        *((col(axis) / col("length")).alias(axis) for axis in POSITION_COLUMNS),
    )


def detect_position_jumps(
    vehicles: DataFrame, min_distance_m: float = 200, max_speed: float = 80
) -> DataFrame:
    """Return legs whose implied speed exceeds ``max_speed``. ``min_distance_m`` filters out GPS jitter."""
    legs = with_legs(get_position_fixes(vehicles)).select(
        *TICK_KEY,
        col("previous.event_time").alias("previous_time"),
        col("leg_m").alias("distance_m"),
        (col("leg_m") / col("leg_s")).alias("implied_speed"),
    )
    return legs.filter(
        (col("distance_m") > min_distance_m) & (col("implied_speed") > max_speed)
    )


def interpolate_positions_by_minute(
    vehicles: DataFrame, max_gap_s: int = TRIP_GAP_S
) -> DataFrame:
    """Resample positions to whole UTC minutes by linear interpolation within each trip, without extrapolating."""
    legs = with_legs(get_position_fixes(vehicles))
    # Each fix generates the minute boundaries in the interval (previous.event_time, event_time].
    last_minute = time_bucket("event_time", MINUTE_S)
    same_trip = follows_within("previous.event_time", "event_time", max_gap_s)
    on_boundary = timestamp_seconds(last_minute * MINUTE_S) == col("event_time")
    first_minute = when(
        same_trip, time_bucket("previous.event_time", MINUTE_S) + 1
    ).when(on_boundary, last_minute)
    minutes = when(first_minute <= last_minute, sequence(first_minute, last_minute))
    samples = legs.select("*", explode(minutes).alias("minute"))

    minute_time = timestamp_seconds(col("minute") * MINUTE_S)
    interpolated = minute_time != col("event_time")
    fraction = micros_between("previous.event_time", minute_time) / micros_between(
        "previous.event_time", "event_time"
    )
    coordinates = []
    for axis in POSITION_COLUMNS:
        before = col(f"previous.{axis}")
        after = col(axis)
        coordinates.append(
            when(interpolated, before + (after - before) * fraction)
            .otherwise(after)
            .alias(axis)
        )
    return samples.select(
        "device_id",
        minute_time.alias("minute_time"),
        *coordinates,
        interpolated.alias("interpolated"),
    )


def simplify_trips(
    vehicles: DataFrame, tolerance: float = 0.0005, max_gap_s: int = TRIP_GAP_S
) -> DataFrame:
    """Simplify each trip's polyline to within ``tolerance`` degrees, always keeping its first and last fix."""
    trip_fixes = label_sessions(
        materialize(get_position_fixes(vehicles)), ["device_id"], max_gap_s
    )
    simplified = simplify(trip_fixes, ["device_id", "session_start"], tolerance)
    return simplified.select(
        *TICK_KEY, col("session_start").alias("trip_start"), *POSITION_COLUMNS
    )


def detect_convoys(
    vehicles: DataFrame,
    radius_m: float = 100,
    within_s: int = 30,
    min_encounters: int = 10,
) -> DataFrame:
    """Find connected components of devices with repeated close encounters, each keyed by its minimum device id."""
    fixes = materialize(get_position_fixes(vehicles))
    encounters = proximity_join(fixes, fixes, radius_m, within_s, ascending="device_id")
    pair_counts = encounters.groupBy(
        col("probe.device_id").alias("src"), col("target.device_id").alias("dst")
    ).count()
    edges = materialize(pair_counts.filter(col("count") >= min_encounters))

    node_degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        members.join(materialize(groups), "component")
        .join(node_degrees, "node")
        .select(
            col("node").alias("device_id"),
            "group_id",
            "group_size",
            col("count").alias("partners"),
        )
    )
