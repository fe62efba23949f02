"""Distributed Douglas-Peucker polyline simplification."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    hypot,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
)

from kerbflow.workspace import IterationState, materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VERTEX_COLUMNS = ("event_time", "latitude", "longitude")
_PASSES_PER_HALVING = 12


def simplify(
    vertices: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    max_vertices: int = 16_384,
) -> DataFrame:
    """Return the vertices needed to keep each line within ``tolerance`` degrees of all dropped vertices.

    A line is the rows of one key, numbered from 0 in ``position``. No task holds more than ``max_vertices``
    vertices of a line: for longer lines, the initial splits run in Spark until the segments fit that limit.
    """
    vertices = materialize(vertices.select(*keys, "position", *_VERTEX_COLUMNS))
    lines = vertices.groupBy(*keys).agg(
        F.min(_vertex_struct()).alias("first"), F.max(_vertex_struct()).alias("last")
    )
    is_oversized = col("last.position") - col("first.position") >= max_vertices
    state = IterationState(vertices.sparkSession)
    segments = state.save(lines.filter(is_oversized).withColumn("straight", lit(False)))
    if segments.isEmpty():
        return _simplify_lines(vertices.withColumn("piece", lit(0)), keys, tolerance)

    needs_split = is_oversized & ~col("straight")
    for iteration in count(1):
        # On a spiral, each pass splits off only one vertex. A periodic midpoint split bounds the number of passes.
        split_at_midpoint = iteration % _PASSES_PER_HALVING == 0
        new_segments = _split_segments(
            _join_to_segments(
                vertices, segments.filter(needs_split), keys, max_vertices
            ),
            keys,
            tolerance,
            split_at_midpoint,
        )
        segments = state.save(segments.filter(~needs_split).unionByName(new_segments))
        if segments.filter(needs_split).isEmpty():
            break
    segment_vertices = _join_to_segments(vertices, segments, keys, max_vertices, "left")
    candidates = segment_vertices.filter(
        "straight IS NOT TRUE OR position IN (first.position, last.position)"
    )
    return _simplify_lines(
        candidates.withColumn("piece", col("first.position")), keys, tolerance
    ).distinct()


def _vertex_struct() -> Column:
    return struct("position", "latitude", "longitude")


def _join_to_segments(
    vertices: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    block_size: int,
    how: str = "inner",
) -> DataFrame:
    """Join each vertex to the segments containing it. The join key includes a position block to avoid skew."""
    blocks = expr(
        f"explode(sequence(first.position div {block_size}, last.position div {block_size}))"
    )
    joined = vertices.withColumn("block", expr(f"position div {block_size}"))
    joined = joined.join(segments.withColumn("block", blocks), [*keys, "block"], how)
    return joined.filter(
        "first IS NULL OR position BETWEEN first.position AND last.position"
    )


def _split_segments(
    segment_vertices: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    split_at_midpoint: bool,
) -> DataFrame:
    """Mark each segment as ``straight`` if within tolerance, or split it at its farthest or middle vertex."""
    (offset_lat, offset_lon), (span_lat, span_lon) = (
        [
            col(f"{prefix}{axis}") - col(f"first.{axis}")
            for axis in ("latitude", "longitude")
        ]
        for prefix in ("", "last.")
    )
    projection = try_divide(
        offset_lat * span_lat + offset_lon * span_lon,
        span_lat * span_lat + span_lon * span_lon,
    )
    projection = least(greatest(projection, lit(0.0)), lit(1.0))
    distance = hypot(
        offset_lat - projection * span_lat, offset_lon - projection * span_lon
    )
    split_score = (
        -F.abs(expr("2 * position - first.position - last.position"))
        if split_at_midpoint
        else distance
    )
    segment_stats = segment_vertices.groupBy(*keys, "first", "last").agg(
        (F.max(distance) <= tolerance).alias("straight"),
        max_by(_vertex_struct(), struct(split_score, -col("position"))).alias("joint"),
    )
    subsegments_sql = (
        "array(struct(first, joint AS last), struct(joint AS first, last))"
    )
    return segment_stats.selectExpr(
        *keys,
        f"inline(if(straight, array(struct(first, last)), {subsegments_sql}))",
        "straight",
    )


def _simplify_lines(
    vertices: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    lines = vertices.groupBy(*keys, "piece").agg(
        sort_array(collect_list(struct(*_VERTEX_COLUMNS))).alias("line")
    )

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_ids = batch["line"].value_parent_indices().to_numpy()
            times, latitudes, longitudes = batch["line"].flatten().flatten()
            keep_indices = douglas_peucker_indices(
                latitudes.to_numpy() + 1j * longitudes.to_numpy(), line_ids, tolerance
            )
            columns = [batch[key].take(line_ids[keep_indices]) for key in keys]
            columns += [
                column.take(keep_indices) for column in (times, latitudes, longitudes)
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keys, *_VERTEX_COLUMNS])

    return lines.select(*keys, "line").mapInArrow(
        simplify_batches, vertices.select(*keys, *_VERTEX_COLUMNS).schema
    )


def douglas_peucker_indices(
    points: np.ndarray, line_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices of the vertices to keep, given concatenated lines with ``points`` as complex numbers.

    Each pass is vectorised over all lines and splits every segment exceeding ``tolerance`` at its farthest vertex.
    """
    keep_mask = (np.diff(line_ids, prepend=-1) != 0) | (
        np.diff(line_ids, append=-1) != 0
    )
    pending = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint = np.searchsorted(endpoints, pending)
    start = endpoints[next_endpoint - 1]
    stop = endpoints[next_endpoint]
    while pending.size:
        span = points[stop] - points[start]
        offset = points[pending] - points[start]
        projection = np.divide(
            offset, span, out=np.zeros_like(span), where=span != 0
        ).real
        distance = np.abs(offset - np.clip(projection, 0, 1) * span)

        is_segment_start = np.diff(start, prepend=-1) != 0
        bounds = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, bounds)[segment_ids]
        split = np.minimum.reduceat(
            np.where(distance == max_distance, pending, points.size), bounds
        )[segment_ids]

        exceeds_tolerance = max_distance > tolerance
        keep_mask[split[exceeds_tolerance]] = True
        start = np.where(pending > split, split, start)
        stop = np.where(pending < split, split, stop)
        still_pending = exceeds_tolerance & (pending != split)
        pending = pending[still_pending]
        start = start[still_pending]
        stop = stop[still_pending]
    return np.flatnonzero(keep_mask)
