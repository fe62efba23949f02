"""Road network inference from vehicle tracks, and map matching against that network.

Position fixes are aggregated into fine grid cells, which become nodes. Two nodes are linked if vehicles
drove from one to the other without passing a third. After the initial aggregations, the cost scales with
the area covered rather than with the number of fixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    radians,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbflow.analytics.tracks import with_legs
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.geo import (
    EARTH_RADIUS_M,
    POSITION_COLUMNS,
    distance_m,
    grid_index,
    great_circle_distance_m,
)
from kerbflow.functions.values import unpack_once
from kerbflow.models.common import clamp
from kerbflow.operators.grouping import min_row_per_key
from kerbflow.operators.nearest import knn_join
from kerbflow.operators.proximity import proximity_join
from kerbflow.workspace import materialize

ON_ROAD_M = 50

_CELLS_PER_DEGREE = 400
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
_CELL_M = _METRES_PER_DEGREE / _CELLS_PER_DEGREE
_MAX_SEGMENT_M = 1500
_MAX_LEG_S = 120
_MAX_LEG_SPEED = 45
# Maximum spacing of the sample points used to index segments.
_SAMPLE_SPACING_M = 150

_ENDPOINT_COLUMNS = ("from_lat", "from_lon", "to_lat", "to_lon")


def _cell_id(point_col: str) -> Column:
    row, column = (
        grid_index(f"{point_col}.{axis}", _CELLS_PER_DEGREE).cast("bigint")
        for axis in POSITION_COLUMNS
    )
    return row * (1000 * _CELLS_PER_DEGREE) + column


def _interpolate(start_col: str, end_col: str, fraction: Column) -> Column:
    endpoints = {
        axis: (col(f"{start_col}.{axis}"), col(f"{end_col}.{axis}"))
        for axis in POSITION_COLUMNS
    }
    return struct(
        *(
            (start + (end - start) * fraction).alias(axis)
            for axis, (start, end) in endpoints.items()
        )
    )


def _sample_line_points(lines: DataFrame, spacing_m: float) -> DataFrame:
    """Explode each line from ``start`` to ``end`` into numbered ``point`` rows at most ``spacing_m`` apart."""
    with_steps = lines.withColumn(
        "steps", floor(great_circle_distance_m("start", "end") / spacing_m) + 1
    )
    exploded = with_steps.withColumn("step", explode(sequence(lit(0), "steps")))
    return exploded.withColumn(
        "point", _interpolate("start", "end", col("step") / col("steps"))
    )


def learn_segments(fixes: DataFrame) -> DataFrame:
    """Infer road segments from ``get_position_fixes`` output, with ids, nodes, endpoints, length and ``passages``."""
    cell_pairs = materialize(_aggregate_legs(fixes))
    nodes = materialize(_assign_cells_to_nodes(cell_pairs))

    samples = _sample_line_points(
        cell_pairs.filter("start_cell != end_cell"), _CELL_M / 3
    ).withColumn("cell", _cell_id("point"))
    step_window = Window.partitionBy("start_cell", "end_cell").orderBy("step")
    links = (
        samples.join(nodes, "cell")
        .withColumn("before", lag("node").over(step_window))
        .filter("before.id != node.id")
        .groupBy(
            least("before", "node").alias("start"),
            greatest("before", "node").alias("end"),
        )
        .agg(F.sum("legs").alias("passages"))
        .withColumn("length_m", great_circle_distance_m("start", "end"))
    )
    return _split_long_links(_remove_shortcuts(materialize(links))).select(
        concat_ws(":", "start.id", "end.id").alias("segment_id"),
        col("start.id").alias("from_node"),
        col("end.id").alias("to_node"),
        col("start.latitude").alias("from_lat"),
        col("start.longitude").alias("from_lon"),
        col("end.latitude").alias("to_lat"),
        col("end.longitude").alias("to_lon"),
        "length_m",
        "passages",
    )


def _aggregate_legs(fixes: DataFrame) -> DataFrame:
    """Aggregate plausible legs by start and end cell. The plausibility filter also excludes outlier fixes."""
    is_plausible = (col("leg_s") <= _MAX_LEG_S) & (
        col("leg_m") <= _MAX_LEG_SPEED * col("leg_s")
    )
    # Interpolation is linear in degrees, so a leg crossing the antimeridian would go the long way round the globe.
    no_wraparound = F.abs(col("longitude") - col("previous.longitude")) < 180
    legs = with_legs(fixes).filter(is_plausible & no_wraparound)
    legs = legs.select(
        col("previous").alias("start"), struct(*POSITION_COLUMNS).alias("end")
    )
    means = (
        struct(*(avg(f"{name}.{axis}").alias(axis) for axis in POSITION_COLUMNS)).alias(
            name
        )
        for name in legs.columns
    )
    cell_ids = (_cell_id(name).alias(f"{name}_cell") for name in legs.columns)
    return legs.groupBy(*cell_ids).agg(count("*").alias("legs"), *means)


def _assign_cells_to_nodes(cell_pairs: DataFrame) -> DataFrame:
    """Map each ``cell`` to a ``node``. Cells that a road barely intersects map to a neighbour with more traffic."""
    endpoints = cell_pairs.select("legs", explode(array("start", "end")).alias("point"))
    centroid = [
        (F.sum(col(f"point.{axis}") * col("legs")) / F.sum("legs")).alias(axis)
        for axis in POSITION_COLUMNS
    ]
    cells = endpoints.groupBy(_cell_id("point").alias("id")).agg(
        F.sum("legs").alias("legs"), *centroid
    )
    neighbours = proximity_join(cells, cells, _CELL_M / 2, targets_per_task=None)
    busiest_cell = max_by(
        col("target").dropFields("legs"), struct("target.legs", "target.id")
    )
    return neighbours.groupBy(col("probe.id").alias("cell")).agg(
        busiest_cell.alias("node")
    )


def _remove_shortcuts(links: DataFrame) -> DataFrame:
    """Drop a link if a neighbour of either endpoint lies between the two, e.g. where a leg cuts a corner.

    Node degree is bounded because nodes are spaced apart and no link is longer than a leg.
    """
    directions = (
        struct(col(a).alias("here"), col(b).alias("there"))
        for a, b in (("start", "end"), ("end", "start"))
    )
    directed = links.select("*", inline(array(*directions)))
    neighbours = directed.select(
        "here", col("there").alias("via"), col("length_m").alias("via_m")
    )
    is_between = (col("via_m") < col("length_m")) & (
        great_circle_distance_m("via", "there") < col("length_m")
    )
    shortcuts = (
        directed.join(neighbours, "here").filter(is_between).select("start", "end")
    )
    return links.join(shortcuts, ["start", "end"], "left_anti")


def _split_long_links(links: DataFrame) -> DataFrame:
    """Split long links into equal parts short enough for a planar approximation. Inserted nodes have negative ids."""
    parts = links.withColumn("parts", floor(col("length_m") / _MAX_SEGMENT_M) + 1)
    parts = parts.withColumn("part", explode(sequence(lit(1), "parts")))

    def build_node(index: Column) -> Column:
        node_id = xxhash64("start.id", "end.id", index).bitwiseOR(lit(-(2**63)))
        split_point = _interpolate("start", "end", index / col("parts"))
        split_point = struct(
            node_id.alias("id"),
            *(split_point[axis].alias(axis) for axis in POSITION_COLUMNS),
        )
        return (
            when(index == 0, col("start"))
            .when(index == col("parts"), col("end"))
            .otherwise(split_point)
        )

    endpoints = {"start": build_node(col("part") - 1), "end": build_node(col("part"))}
    return parts.withColumns(endpoints).withColumn(
        "length_m", great_circle_distance_m("start", "end")
    )


def match_positions(fixes: DataFrame, segments: DataFrame) -> DataFrame:
    """Match each fix to a segment, adding the closest point on it and the distance ``offset_m`` to that point.

    A fix within ``ON_ROAD_M`` of the network is flagged ``on_road`` and matched to the closest segment. Other fixes
    fall back to the segment with the nearest sample point at any distance, or to nulls if there are no segments.
    """
    lines = segments.select(
        struct("segment_id", *_ENDPOINT_COLUMNS).alias("segment"),
        struct(
            col("from_lat").alias("latitude"), col("from_lon").alias("longitude")
        ).alias("start"),
        struct(col("to_lat").alias("latitude"), col("to_lon").alias("longitude")).alias(
            "end"
        ),
    )
    samples = _sample_line_points(lines, _SAMPLE_SPACING_M).select("segment", "point.*")
    candidates = proximity_join(
        samples,
        fixes,
        math.hypot(ON_ROAD_M, _SAMPLE_SPACING_M / 2) + 1,
        targets_per_task=100_000,
    )
    matches = _project_onto_segment(
        candidates.select("target.*", "probe.segment.*")
    ).filter(col("offset_m") <= ON_ROAD_M)
    match_columns = [
        "offset_m",
        "segment_id",
        *_ENDPOINT_COLUMNS,
        "road_lat",
        "road_lon",
    ]
    on_road = materialize(min_row_per_key(matches, fixes.columns, match_columns))

    unmatched = materialize(
        fixes.join(on_road, list(TICK_KEY), "left_anti")
    ).withColumn("tick", struct(*TICK_KEY))
    nearest_segments = knn_join(unmatched, "tick", samples, "segment", 1).select(
        "tick", "segment.*"
    )
    off_road = _project_onto_segment(
        unmatched.join(nearest_segments, "tick", "left")
    ).select(*on_road.columns)
    is_on_road = coalesce(col("offset_m") <= ON_ROAD_M, lit(False)).alias("on_road")
    return on_road.unionByName(off_road).select(
        *fixes.columns, *match_columns[1:], "offset_m", is_on_road
    )


def _project_onto_segment(pairs: DataFrame) -> DataFrame:
    """Add the point on the segment closest to the position, using a local planar approximation."""
    from_lat, from_lon, to_lat, to_lon = map(col, _ENDPOINT_COLUMNS)
    lon_scale = cos(radians(from_lat))
    dy = to_lat - from_lat
    dx = (to_lon - from_lon) * lon_scale
    dot_product = (col("latitude") - from_lat) * dy + (
        col("longitude") - from_lon
    ) * lon_scale * dx
    fraction = clamp(try_divide(dot_product, dy * dy + dx * dx), 0, 1)
    projected_point = struct(
        (from_lat + fraction * dy).alias("road_lat"),
        (from_lon + fraction * (to_lon - from_lon)).alias("road_lon"),
    )
    offset = distance_m(*map(col, (*POSITION_COLUMNS, "road_lat", "road_lon")))
    return pairs.select("*", unpack_once(projected_point)).withColumn(
        "offset_m", offset
    )
