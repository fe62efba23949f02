"""Incident analytics: lifecycles, locations, hotspots and impact on nearby traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from kerbflow.analytics.cameras import estimate_camera_locations
from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.analytics.tracks import get_position_fixes
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import add_seconds, seconds_between, time_bucket
from kerbflow.functions.geo import (
    CELL_KEY,
    POSITION_COLUMNS,
    cell_columns,
    filter_valid_locations,
    great_circle_distance_m,
)
from kerbflow.functions.values import normalize_label, in_range
from kerbflow.operators.density import density_clusters
from kerbflow.operators.grouping import min_row_per_key, union_by_name, top_n_per_key
from kerbflow.operators.nearest import knn_join
from kerbflow.operators.proximity import proximity_join
from kerbflow.operators.sequences import RunRule, find_runs, running_totals, time_slice
from kerbflow.workspace import materialize


def get_incident_reports(emergencies: DataFrame) -> DataFrame:
    """Return the records that report an incident (most do not), with ``incident_type`` normalized."""
    normalized = emergencies.withColumn(
        "incident_type", normalize_label("incident_type")
    )
    return normalized.filter(
        "incident_id IS NOT NULL AND event_time IS NOT NULL AND incident_type != 'none'"
    )


def get_status_reports(emergencies: DataFrame) -> DataFrame:
    """Return the reports whose status is active or resolved, adding a boolean ``resolved`` column."""
    status = normalize_label("status")
    return (
        get_incident_reports(emergencies)
        .filter(status.isin("active", "resolved"))
        .withColumn("resolved", status == "resolved")
    )


def get_incident_locations(emergencies: DataFrame) -> DataFrame:
    """Return each incident's time and position from its earliest report with a valid location."""
    return min_row_per_key(
        filter_valid_locations(get_incident_reports(emergencies)),
        ["incident_id"],
        ["event_time", *POSITION_COLUMNS],
    )


def _get_status_intervals(emergencies: DataFrame) -> DataFrame:
    """Return each incident's active and ``resolved`` intervals. Resolved takes precedence on timestamp ties."""
    states = (
        get_status_reports(emergencies)
        .groupBy("incident_id", "event_time")
        .agg(F.max("resolved").alias("resolved"))
    )
    return find_runs(states, RunRule(keys=["incident_id"], state=["resolved"]))


def summarize_lifecycles(emergencies: DataFrame) -> DataFrame:
    """Return one row per incident with its initial type, current status, reopen count and time to resolution."""
    report_summary = (
        get_status_reports(emergencies)
        .groupBy("incident_id")
        .agg(
            F.min(struct("event_time", "incident_type")).alias("first"),
            count_distinct("device_id").alias("devices"),
        )
    )
    is_resolved = col("resolved")
    status_summary = (
        _get_status_intervals(emergencies)
        .groupBy("incident_id")
        .agg(
            F.sum("length").alias("updates"),
            count_if(~is_resolved & ~col("is_first")).alias("reopenings"),
            F.max(
                when(is_resolved & col("next_time").isNull(), col("start_time"))
            ).alias("resolved_at"),
        )
    )
    return report_summary.join(status_summary, "incident_id").select(
        "incident_id",
        "first.incident_type",
        col("first.event_time").alias("opened_at"),
        "updates",
        "devices",
        when(col("resolved_at").isNull(), "active")
        .otherwise("resolved")
        .alias("status"),
        "reopenings",
        "resolved_at",
        seconds_between("first.event_time", "resolved_at").alias("resolution_s"),
    )


def build_open_incident_timeline(emergencies: DataFrame) -> DataFrame:
    """Count incidents opened and closed at each timestamp, with the resulting running total of open incidents."""
    is_resolved = col("resolved")
    # An initial resolved status is not a closure, because the incident was never counted as open.
    changes = _get_status_intervals(emergencies).filter(
        ~(is_resolved & col("is_first"))
    )
    change_counts = changes.groupBy(col("start_time").alias("change_time")).agg(
        count_if(~is_resolved).alias("opened"), count_if(is_resolved).alias("closed")
    )
    net_changes = change_counts.withColumns(
        {
            "open_incidents": col("opened") - col("closed"),
            "slice": time_slice(change_counts, "change_time"),
        }
    )
    return running_totals(
        net_changes, [], "slice", ["change_time"], {"open_incidents": F.sum}
    ).drop("slice")


def find_top_incident_cells(emergencies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` grid cells by distinct incident count for each incident type."""
    cells = (
        filter_valid_locations(get_incident_reports(emergencies))
        .groupBy("incident_type", *cell_columns())
        .agg(
            count_distinct("incident_id").alias("incidents"),
            F.max("event_time").alias("last_report"),
        )
    )
    ranked = top_n_per_key(
        cells, ["incident_type"], [desc("incidents"), *CELL_KEY], top_n, "cell_rank"
    )
    return ranked.select(
        "incident_type", "cell_rank", *CELL_KEY, "incidents", "last_report"
    )


def compute_speed_changes(
    emergencies: DataFrame, vehicles: DataFrame, window_s: int = 900
) -> DataFrame:
    """Compute reading count and mean speed in each incident's cell for ``window_s`` seconds before and after it.

    Each incident adds three boundary markers to its cell's running totals, and the differences between markers
    give the window sums. This avoids a range join that would fan out when many incidents share a busy cell.
    """
    incidents = materialize(
        get_incident_locations(emergencies).select(
            "incident_id", "event_time", *cell_columns()
        )
    )
    markers = incidents.withColumn("mark", explode(array(lit(-1), lit(0), lit(1))))
    markers = markers.withColumn(
        "event_time", add_seconds("event_time", col("mark").cast("bigint") * window_s)
    )
    markers = markers.withColumn("slot", time_bucket("event_time", window_s))

    readings = filter_valid_locations(
        filter_valid_tick_keys(vehicles).filter(in_range("speed"))
    )
    readings = readings.select(
        *TICK_KEY,
        *cell_columns(),
        "speed",
        time_bucket("event_time", window_s).alias("slot"),
    )
    readings = (
        readings.join(markers, [*CELL_KEY, "slot"], "left_semi")
        .distinct()
        .drop("device_id")
    )
    # Use decimals to avoid floating-point cancellation when subtracting large running totals.
    readings = readings.withColumns(
        {"speed": col("speed").cast("decimal(18,16)"), "readings": lit(1)}
    )

    # Markers sort before readings with the same timestamp, which makes the windows half-open.
    order_by = ["event_time", "readings"]
    sliced = union_by_name([markers, readings]).withColumn(
        "slice", time_slice(readings)
    )
    totals = running_totals(
        sliced, CELL_KEY, "slice", order_by, {"readings": F.sum, "speed": F.sum}
    )

    def sum_window(name: str, start_marker: int) -> Column:
        signed = when(col("mark") == start_marker, -col(name)).when(
            col("mark") == start_marker + 1, col(name)
        )
        return coalesce(F.sum(signed), lit(0))

    agg_exprs = [
        F.max(when(col("mark") == 0, col("event_time"))).alias("incident_time")
    ]
    agg_exprs += [F.max(name).alias(name) for name in CELL_KEY]
    for period, start_marker in (("before", -1), ("after", 0)):
        count = sum_window("readings", start_marker)
        speed_sum = sum_window("speed", start_marker).cast("double")
        agg_exprs += [
            count.alias(f"readings_{period}"),
            try_divide(speed_sum, count).alias(f"speed_{period}"),
        ]
    return totals.filter(col("mark").isNotNull()).groupBy("incident_id").agg(*agg_exprs)


def find_nearby_vehicles(
    emergencies: DataFrame,
    vehicles: DataFrame,
    radius_m: float = 500,
    within_s: int = 300,
) -> DataFrame:
    """Find the devices near each incident around the time of its first report, with their minimum distance."""
    pairs = proximity_join(
        get_incident_locations(emergencies),
        get_position_fixes(vehicles),
        radius_m,
        within_s,
    )
    return pairs.groupBy("probe.incident_id", "target.device_id").agg(
        F.count("*").alias("fixes"),
        F.min("target.event_time").alias("first_time"),
        F.round(F.min(great_circle_distance_m("probe", "target")))
        .cast("int")
        .alias("closest_m"),
    )


def find_nearest_cameras(
    emergencies: DataFrame, traffic: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest cameras to each incident, with no distance limit."""
    nearest = knn_join(
        get_incident_locations(emergencies),
        "incident_id",
        estimate_camera_locations(traffic),
        "camera_id",
        k,
    )
    return nearest.select(
        "incident_id",
        col("rank").alias("camera_rank"),
        "camera_id",
        (col("distance_m") / 1000).alias("distance_km"),
    )


def cluster_hotspots(
    emergencies: DataFrame, radius_m: float = 500, min_incidents: int = 4
) -> DataFrame:
    """Group incidents into arbitrarily shaped hotspots using density-based clustering, ignoring event time."""
    points = get_incident_locations(emergencies).withColumnRenamed(
        "incident_id", "point"
    )
    return density_clusters(points, radius_m, min_incidents).toDF(
        "incident_id", "point_kind", "hotspot_id"
    )
