"""Exact density clustering (DBSCAN) of positions, without enumerating all pairs in dense regions.

Space is partitioned into cubes small enough that all points in a cube are neighbours. Points in a dense cube
are therefore core points without further checks, and one core pair within the radius connects two cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from kerbflow.functions.boxes import (
    TOLERANCE_M,
    bounding_box_aggregates,
    cube_index,
    norm,
)
from kerbflow.functions.geo import (
    AXES,
    POSITION_COLUMNS,
    chord_length_m,
    great_circle_distance_m,
    with_cartesian,
)
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.grouping import filter_small_groups, union_by_name
from kerbflow.operators.proximity import proximity_join
from kerbflow.workspace import materialize

# Boxes with at most this many distinct positions use exact pairwise comparison.
_SMALL_BOX_SIZE = 32


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Run DBSCAN on positions with unique ``point`` ids, returning ``point``, ``kind`` and ``cluster``.

    A point is ``core`` if at least ``min_points`` points, itself included, lie within the radius. Connected
    core points form a cluster, identified by its minimum core point id. A ``border`` point takes the minimum
    cluster id among its core neighbours, and a ``noise`` point has a null cluster.
    """
    side_m = (chord_length_m(radius_m) - TOLERANCE_M) / math.sqrt(3)
    points = materialize(points.select("point", *POSITION_COLUMNS))
    indexed_points = with_cartesian(points).withColumn("cube", cube_index(side_m))

    # Sparse cubes hold few points each, so the join fan-out per target point is bounded.
    sparse_points = filter_small_groups(
        indexed_points.select("cube", *points.columns), ["cube"], min_points
    ).drop("cube")
    pairs = proximity_join(sparse_points, points, radius_m).select(
        "probe.point", col("target.point").alias("neighbour")
    )
    non_core_pairs = materialize(filter_small_groups(pairs, ["point"], min_points))
    core_points = indexed_points.join(non_core_pairs, "point", "left_anti")

    components = connected_components(
        _find_cube_edges(core_points, radius_m, side_m)
    ).withColumnRenamed("node", "cube")
    core_points = core_points.join(components, "cube", "left").select(
        "point", coalesce("component", "cube").alias("component")
    )
    cluster_ids = materialize(
        core_points.groupBy("component").agg(F.min("point").alias("cluster"))
    )
    clustered = core_points.join(cluster_ids, "component").select(
        "point", lit("core").alias("kind"), "cluster"
    )

    neighbour_clusters = non_core_pairs.join(
        clustered.select(col("point").alias("neighbour"), "cluster"),
        "neighbour",
        "left",
    )
    non_core_points = neighbour_clusters.groupBy("point").agg(
        F.min("cluster").alias("cluster")
    )
    kind = when(col("cluster").isNull(), "noise").otherwise("border")
    return clustered.unionByName(non_core_points.withColumn("kind", kind))


def _find_cube_edges(
    core_points: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Return edges between cubes that have a pair of core points within the radius.

    A pair of boxes is accepted if their representative points (``witness``) are within the radius, and pruned
    if their bounds are too far apart. Only unresolved pairs are subdivided into smaller boxes and rechecked.
    """
    positions = core_points.select("cube", *POSITION_COLUMNS, *AXES).distinct()

    def build_boxes(parent_key: Column, box_key: Column) -> DataFrame:
        grouped = positions.groupBy(
            "cube", parent_key.alias("parent"), box_key.alias("part")
        )
        summary = grouped.agg(
            *bounding_box_aggregates(),
            F.min(struct(*POSITION_COLUMNS)).alias("witness"),
        )
        return summary.select("*", "witness.*").drop("witness")

    gaps = [
        expr(
            f"greatest(probe.low_{a} - target.high_{a}, target.low_{a} - probe.high_{a}, 0D)"
        )
        for a in AXES
    ]
    is_candidate = expr("probe.cube < target.cube") & (
        norm(gaps) <= chord_length_m(radius_m) + TOLERANCE_M
    )
    pair_columns = (
        col("probe.cube").alias("src"),
        col("target.cube").alias("dst"),
        col("probe.part").alias("probe_part"),
        col("target.part").alias("target_part"),
        greatest("probe.size", "target.size").alias("size"),
        (great_circle_distance_m("probe", "target") <= radius_m).alias("touch"),
    )

    # Every point in a cube is within the radius of its representative point, and each cube has few neighbours.
    cubes = build_boxes(col("cube"), col("cube"))
    pairs = proximity_join(
        cubes, cubes, 3 * radius_m, targets_per_task=None, only=is_candidate
    )
    edges, is_exact_pass = [], False
    while True:
        evaluated = pairs.filter(is_candidate).select(*pair_columns)
        if is_exact_pass:
            return union_by_name(
                [*edges, evaluated.filter("touch").select("src", "dst")]
            ).distinct()
        evaluated = materialize(evaluated)
        edges.append(evaluated.filter("touch").select("src", "dst"))
        unresolved = evaluated.join(edges[-1], ["src", "dst"], "left_anti")
        max_box_size = unresolved.agg(F.max("size")).first()[0]
        if max_box_size is None:
            return union_by_name(edges).distinct()
        is_exact_pass = max_box_size <= _SMALL_BOX_SIZE or side_m < TOLERANCE_M
        sub_boxes = build_boxes(
            cube_index(side_m),
            array(*POSITION_COLUMNS) if is_exact_pass else cube_index(side_m / 4),
        )
        side_m /= 4
        pairs = unresolved.select("probe_part", "target_part")
        for side in ("probe", "target"):
            children = sub_boxes.select(
                col("parent").alias(f"{side}_part"),
                struct(*sub_boxes.columns).alias(side),
            )
            pairs = pairs.join(children, f"{side}_part")
