"""Spatial joins by great-circle distance. Inputs have ``latitude`` and ``longitude`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnull,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from kerbflow.functions.boxes import TOLERANCE_M
from kerbflow.functions.clock import MICROS_PER_SECOND, micros_between
from kerbflow.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    great_circle_distance_m,
    with_cartesian,
)
from kerbflow.operators.skew import SALT, broadcast_if_small, salt_hot_groups

_DENSE_GROUP_THRESHOLD = 32


def proximity_join(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    within_s: int | None = None,
    targets_per_task: int | None = 2_000,
    only: Column | None = None,
    ascending: str | None = None,
) -> DataFrame:
    """Return pairs at most ``radius_m`` apart and, optionally, at most ``within_s`` seconds apart in ``event_time``.

    The two rows are returned as the structs ``probe`` and ``target``. Each target is assigned to one cell
    of a spatiotemporal grid, and each probe is replicated to the cells in its range, so pass the smaller
    input first. Cells with more than ``targets_per_task`` targets are salted; None disables salting.
    ``only`` is an additional predicate on the two structs, evaluated before any distance check.
    ``ascending`` names a column that must be less in the probe than in the target. Rows with the same
    value in that column take linear work, however densely they are clustered.
    """
    dimensions = {axis: (col(axis), radius_m + TOLERANCE_M) for axis in AXES}
    if within_s is not None:
        dimensions["t"] = (unix_seconds("event_time"), within_s + 1)

    # A probe overlaps 1.25 cells per dimension on average. Replicating it costs far more than rejecting a candidate.
    def cell_index(value: Column, radius: float) -> Column:
        return floor(value / (8 * radius))

    target_cell = xxhash64(
        *(cell_index(value, radius) for value, radius in dimensions.values())
    )
    binned_targets = with_cartesian(targets).select(
        target_cell.alias("_cell"), struct(*targets.columns).alias("target")
    )
    binned_probes = with_cartesian(probes)
    for name, (value, radius) in dimensions.items():
        overlapping_cells = sequence(
            cell_index(value - radius, radius), cell_index(value + radius, radius)
        )
        binned_probes = binned_probes.select(
            "*", explode(overlapping_cells).alias(f"_{name}")
        )
    probe_cell = xxhash64(*(f"_{name}" for name in dimensions))
    binned_probes = binned_probes.select(
        probe_cell.alias("_cell"), struct(*probes.columns).alias("probe")
    )

    if ascending:
        binned_targets, binned_probes = _isolate_dense_groups(
            binned_targets, binned_probes, ascending
        )
        is_ascending = col(f"probe.{ascending}") < col(f"target.{ascending}")
        only = is_ascending if only is None else is_ascending & only

    join_keys = ["_cell"]
    if targets_per_task:
        binned_targets, binned_probes = salt_hot_groups(
            binned_targets, binned_probes, join_keys, targets_per_task
        )
        join_keys = [*join_keys, SALT]
    # Apply the cheap predicates first, so that most candidates skip the great-circle calculation.
    radius_degrees = math.degrees((radius_m + TOLERANCE_M) / EARTH_RADIUS_M)
    is_match = F.abs(col("probe.latitude") - col("target.latitude")) <= radius_degrees
    if only is not None:
        is_match = only & is_match
    if within_s is not None:
        is_match &= (
            F.abs(micros_between("probe.event_time", "target.event_time"))
            <= within_s * MICROS_PER_SECOND
        )
    is_match &= great_circle_distance_m("probe", "target") <= radius_m
    # Force a sort-merge join: size estimates ignore the replication above and could trigger an oversized broadcast.
    return (
        binned_probes.join(binned_targets.hint("merge"), join_keys)
        .filter(is_match)
        .select("probe", "target")
    )


def _isolate_dense_groups(
    binned_targets: DataFrame, binned_probes: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Move each dense group of targets in a cell to its own cell, joined only to probes with a lower ``group_col``."""
    keyed_targets = binned_targets.withColumn("_owner", col(f"target.{group_col}"))
    group_cell = xxhash64("_cell", "_owner")
    dense_groups = broadcast_if_small(
        keyed_targets.groupBy("_cell", "_owner")
        .count()
        .filter(col("count") > _DENSE_GROUP_THRESHOLD),
        row_bytes=256,
    )
    rekeyed_targets = keyed_targets.join(dense_groups, ["_cell", "_owner"], "left")
    rekeyed_targets = rekeyed_targets.select(
        when(isnull("count"), col("_cell")).otherwise(group_cell).alias("_cell"),
        "target",
    )
    replicated_probes = binned_probes.join(dense_groups, "_cell").filter(
        col(f"probe.{group_col}") < col("_owner")
    )
    return rekeyed_targets, binned_probes.union(
        replicated_probes.select(group_cell, "probe")
    )
