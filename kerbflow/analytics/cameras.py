"""Traffic camera analytics: health checks, location estimates and the road graph inferred from device sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    max_by,
    min_by,
    octet_length,
    posexplode,
    sha2,
    when,
)

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import follows_within, seconds_between
from kerbflow.functions.geo import POSITION_COLUMNS, filter_valid_locations
from kerbflow.operators.graphs import page_rank, shortest_paths
from kerbflow.operators.grouping import exact_percentiles
from kerbflow.operators.sequences import RunRule, find_runs
from kerbflow.workspace import materialize

LINK_COLUMNS = ("from_camera", "to_camera")

# Session timeout: a device with no sightings for longer than this is assumed to have left the road.
MAX_SIGHTING_GAP_S = 600


def sessionize_camera_visits(
    traffic: DataFrame, max_gap_s: int = MAX_SIGHTING_GAP_S
) -> DataFrame:
    """Sessionize each device's sightings into visits to ``from_camera``, with the next camera if within ``max_gap_s``.

    ``travel_s`` is the time from the start of the visit to the first sighting at ``to_camera``, rounded up.
    """
    valid_records = filter_valid_tick_keys(traffic).filter(col("camera_id").isNotNull())
    sightings = valid_records.groupBy(*TICK_KEY).agg(F.min("camera_id").alias("camera"))
    visits = find_runs(
        sightings,
        RunRule(
            keys=["device_id"], state=["camera"], max_gap_s=max_gap_s, ahead=["camera"]
        ),
    )
    has_transition = follows_within("end_time", "next_time", max_gap_s)
    return visits.select(
        "device_id",
        "start_time",
        col("camera").alias("from_camera"),
        when(has_transition, col("next_camera")).alias("to_camera"),
        when(has_transition, col("next_time")).alias("arrival_time"),
        when(has_transition, ceil(seconds_between("start_time", "next_time"))).alias(
            "travel_s"
        ),
    )


def get_camera_transitions(traffic: DataFrame) -> DataFrame:
    """Return the visits that end in a transition to another camera."""
    return sessionize_camera_visits(traffic).filter(col("to_camera").isNotNull())


def compute_link_travel_times(traffic: DataFrame) -> DataFrame:
    """Compute transition count, distinct devices, and exact median and p90 travel time per directed camera pair."""
    counts = materialize(
        get_camera_transitions(traffic)
        .groupBy(*LINK_COLUMNS, "device_id", "travel_s")
        .count()
    )
    usage = counts.groupBy(*LINK_COLUMNS).agg(
        F.sum("count").alias("moves"), count_distinct("device_id").alias("devices")
    )
    percentiles = exact_percentiles(
        counts, LINK_COLUMNS, "travel_s", {"median_s": 50, "p90_s": 90}, weight="count"
    )
    return usage.join(percentiles, list(LINK_COLUMNS))


def compute_shortest_travel_times(
    traffic: DataFrame, max_travel_s: int = 900, min_devices: int = 2
) -> DataFrame:
    """Compute all-pairs shortest paths between cameras, up to ``max_travel_s``, weighted by median travel time.

    Links with fewer than ``min_devices`` devices are excluded so one faulty device cannot create a false shortcut.
    """
    links = compute_link_travel_times(traffic).filter(col("devices") >= min_devices)
    paths = shortest_paths(
        links.select(*LINK_COLUMNS, "median_s").toDF("src", "dst", "cost"), max_travel_s
    )
    return paths.toDF(*LINK_COLUMNS, "travel_s", "hops")


def compute_camera_pagerank(
    traffic: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each camera's PageRank in the transition graph and its inbound transition count."""
    flows = materialize(
        sessionize_camera_visits(traffic)
        .groupBy(*LINK_COLUMNS)
        .count()
        .toDF("src", "dst", "weight")
    )
    edges = flows.filter(col("dst").isNotNull())
    scores = page_rank(
        flows.select(col("src").alias("node")).distinct(), edges, damping, tolerance
    )
    inflow = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        scores.join(inflow, "node", "left")
        .fillna({"moves_in": 0})
        .withColumnRenamed("node", "camera_id")
    )


def estimate_camera_locations(traffic: DataFrame) -> DataFrame:
    """Estimate each camera's location as the median position of its sightings, which is robust to GPS outliers."""
    sightings = filter_valid_locations(traffic.filter(col("camera_id").isNotNull()))
    coordinates = sightings.select(
        "camera_id", posexplode(array(*POSITION_COLUMNS)).alias("axis", "degrees")
    )
    medians = exact_percentiles(
        coordinates, ["camera_id", "axis"], "degrees", {"median": 50}, band_width=1e-4
    )
    return medians.groupBy("camera_id").agg(
        min_by("median", "axis").alias("latitude"),
        max_by("median", "axis").alias("longitude"),
    )


def detect_camera_freezes(traffic: DataFrame, min_frames: int = 3) -> DataFrame:
    """Find runs in which a camera sent the same snapshot at ``min_frames`` or more distinct timestamps."""
    valid_records = traffic.dropna(subset=["camera_id", "event_time"]).filter(
        col("snapshot_b64") != ""
    )
    frames = valid_records.groupBy("camera_id", "event_time").agg(
        F.min("snapshot_b64").alias("snapshot")
    )
    # Replace long snapshots with their SHA-256. Unhashed snapshots are shorter than a digest, so cannot collide with one.
    digest = when(octet_length("snapshot") >= 64, sha2("snapshot", 256)).otherwise(
        col("snapshot")
    )
    runs = find_runs(
        frames.withColumn("snapshot", digest),
        RunRule(keys=["camera_id"], state=["snapshot"]),
    )
    return runs.filter(col("length") >= min_frames).select(
        "camera_id",
        "start_time",
        "end_time",
        col("length").alias("frames"),
        col("next_time").isNull().alias("ongoing"),
    )
