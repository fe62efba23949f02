"""Exact k-nearest-neighbour search by great-circle distance. Inputs have ``latitude`` and ``longitude`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nth_value,
    shiftright,
    struct,
    xxhash64,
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
    great_circle_distance_m,
    with_cartesian,
)
from kerbflow.operators.grouping import top_n_per_key
from kerbflow.operators.skew import repartition_by_keys
from kerbflow.workspace import materialize

# The search tree's root cube encloses the Earth. Each level divides the side length by eight, down to a metre.
_ROOT_SIDE_M = 2.0**24
_BITS_PER_LEVEL = 3
_MAX_LEVEL = 8
_NODE_SIZE = 64


def knn_join(
    queries: DataFrame, query_id: str, sites: DataFrame, site_id: str, k: int
) -> DataFrame:
    """Return each query's ``k`` nearest sites, with no distance limit: both ids, ``rank`` and ``distance_m``.

    Ties are broken by site id. Sites are indexed in a bounding-box tree, which all queries traverse
    together with one join per level. A box is pruned once ``k`` sites are known to be closer than
    anything in it, so even a query far from every site needs only a few distance calculations.
    """
    # Among sites with identical coordinates, only the first k by id can appear in a result.
    sites = top_n_per_key(
        sites.select(site_id, *POSITION_COLUMNS),
        POSITION_COLUMNS,
        [site_id],
        k,
        "_rank",
    ).drop("_rank")
    sites = with_cartesian(materialize(sites))
    nodes = _assign_tree_nodes(sites, range(1, _MAX_LEVEL + 1)).groupBy("level", "node")
    tree = materialize(
        nodes.agg(
            *bounding_box_aggregates(),
            min_by(struct(*AXES), xxhash64(*AXES)).alias("witness"),
        )
    )
    levels = _levels_to_search(tree)

    # A node containing the query and at least k sites gives an initial search radius, usually a tight one.
    queries = with_cartesian(
        repartition_by_keys(queries.select(query_id, *POSITION_COLUMNS), query_id)
    )
    enclosing_nodes = _assign_tree_nodes(queries, levels).join(
        tree.filter(col("size") >= k), ["level", "node"], "left"
    )
    frontier = (
        enclosing_nodes.groupBy(*queries.columns)
        .agg(F.min(_max_box_distance()).alias("horizon"))
        .withColumn("parent", _node_id(0))
    )
    for parent_level, level in pairwise([0, *levels]):
        parent = array(
            *(
                shiftright(col("node")[axis], _BITS_PER_LEVEL * (level - parent_level))
                for axis in range(3)
            )
        )
        boxes = tree.filter(col("level") == level).withColumn("parent", parent)
        frontier = _prune_boxes(frontier.join(boxes, "parent"), query_id, k)
        frontier = frontier.select(
            *queries.columns, "horizon", col("node").alias("parent")
        )

    leaves = sites.select(
        _node_id(levels[-1]).alias("parent"),
        site_id,
        struct(*POSITION_COLUMNS, *AXES).alias("site"),
    )
    candidates = (
        frontier.withColumn("query", struct(*POSITION_COLUMNS))
        .join(leaves, "parent")
        .filter(_within_search_radius(_distance_to("site")))
    )
    candidates = candidates.select(
        query_id, site_id, great_circle_distance_m("query", "site").alias("distance_m")
    )
    return top_n_per_key(candidates, [query_id], ["distance_m", site_id], k, "rank")


def _node_id(level: Column | int) -> Column:
    return cube_index(_ROOT_SIDE_M / 2 ** (_BITS_PER_LEVEL * level), _ROOT_SIDE_M / 2)


def _assign_tree_nodes(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``node`` that contains it at that level."""
    return points.withColumn("level", explode(lit(list(levels)))).withColumn(
        "node", _node_id(col("level"))
    )


def _levels_to_search(tree: DataFrame) -> range:
    """Return the levels from the last with few nodes to the first with few sites per node (see ``_NODE_SIZE``)."""
    level_stats = (
        tree.groupBy("level")
        .agg(count("*").alias("nodes"), F.max("size").alias("fullest"))
        .collect()
    )
    first_level = max(
        (row.level for row in level_stats if row.nodes <= _NODE_SIZE), default=1
    )
    last_dense_level = max(
        (row.level for row in level_stats if row.fullest > _NODE_SIZE), default=0
    )
    return range(
        first_level, max(first_level, min(last_dense_level + 1, _MAX_LEVEL)) + 1
    )


def _box_axis_offsets() -> list[tuple[Column, Column]]:
    """Return, per axis, a point's signed distance below a box's lower bound and above its upper bound."""
    return [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in AXES
    ]


def _max_box_distance() -> Column:
    return norm([least(below, above) for below, above in _box_axis_offsets()])


def _distance_to(point_col: str) -> Column:
    return norm([col(f"{point_col}.{axis}") - col(axis) for axis in AXES])


def _within_search_radius(distance: Column) -> Column:
    return col("horizon").isNull() | (distance <= col("horizon") + TOLERANCE_M)


def _prune_boxes(candidates: DataFrame, query_id: str, k: int) -> DataFrame:
    """Tighten each query's search radius (``horizon``) around ``k`` sites and drop the boxes outside it.

    A box's ``witness`` is one of its sites, so the distance to the k-th nearest witness bounds the radius.
    """
    box_in_range = _within_search_radius(
        norm([greatest(below, above, lit(0.0)) for below, above in _box_axis_offsets()])
    )
    distance_window = Window.partitionBy(query_id).orderBy("witness_m")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.filter(box_in_range)
        .withColumn("witness_m", _distance_to("witness"))
        .withColumn(
            "horizon", least("horizon", nth_value("witness_m", k).over(full_window))
        )
        .filter(box_in_range)
    )
