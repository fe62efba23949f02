"""Compare trip simplification with a recursive Douglas-Peucker reference implementation."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from kerbflow.operators.polylines import simplify
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.tracks import simplify_tracks
from tests.compare import run_query
from tests.rows import timestamp_at, to_multiset, create_df

TOLERANCE = 0.0005


def find_max_deviation(line, first, last):
    """Return the distance and index of the inner vertex farthest from the segment joining `first` and `last`."""
    (ax, ay), (bx, by) = line[first], line[last]
    farthest = (0.0, 0)
    for n in range(first + 1, last):
        x, y = line[n]
        projection = ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / (
            (bx - ax) ** 2 + (by - ay) ** 2 or 1
        )
        projection = min(max(projection, 0), 1)
        farthest = max(
            farthest,
            (
                math.hypot(
                    x - ax - projection * (bx - ax), y - ay - projection * (by - ay)
                ),
                -n,
            ),
        )
    return farthest[0], -farthest[1]


def count_required_inner_vertices(line, first, last):
    distance, split_index = find_max_deviation(line, first, last)
    if distance <= TOLERANCE:
        return 0
    return (
        1
        + count_required_inner_vertices(line, first, split_index)
        + count_required_inner_vertices(line, split_index, last)
    )


def assert_shape_preserved(line, retained_indices):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(line) - 1)
    assert all(
        find_max_deviation(line, first, last)[0] <= TOLERANCE
        for first, last in pairwise(retained_indices)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_simplified_trips_preserve_shape_and_approximate_reference_vertex_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    trips = defaultdict(list)
    query = f"FROM {sql.numbered_runs(sql.FIXES, 'device_id', max_gap_s=600)} ORDER BY event_time"
    for fix in run_query(data_dir, query).to_pylist():
        trips[fix["device_id"], fix["run"]].append(fix)

    actual = to_multiset(simplify_tracks(spark, data_dir))
    matched_count = 0
    expected_count = 0
    for (device_id, _), trip in trips.items():
        line, start_time = [(fix["lat"], fix["lon"]) for fix in trip], trip[0][
            "event_time"
        ]
        retained_indices = [
            n
            for n, fix in enumerate(trip)
            if (device_id, fix["event_time"], start_time, *line[n]) in actual
        ]
        assert_shape_preserved(line, retained_indices)
        matched_count += len(retained_indices)
        expected_count += min(len(line), 2) + count_required_inner_vertices(
            line, 0, len(line) - 1
        )
    assert actual.total() == matched_count == pytest.approx(expected_count, rel=0.02)


def test_chunked_simplification_of_long_lines_matches_reference(spark):
    lines = {
        "wave": [(n / 1000, math.sin(n / 20) / 100) for n in range(500)],
        "parked": [(26.5, 73.1)] * 40_000,
        "short": [(0, 0), (1, 1), (2, 0)],
    }
    schema = "key string, position int, event_time timestamp, latitude double, longitude double"
    rows = [
        (key, n, timestamp_at(n), *vertex)
        for key, line in lines.items()
        for n, vertex in enumerate(line)
    ]
    chunked, unchunked = (
        to_multiset(simplify(create_df(spark, schema, rows), ["key"], TOLERANCE, size))
        for size in (128, 10**6)
    )
    assert chunked == unchunked
    expected_counts = {
        key: 2 + count_required_inner_vertices(line, 0, len(line) - 1)
        for key, line in lines.items()
    }
    assert (
        Counter(key for key, *_ in chunked.elements()) == expected_counts
        and expected_counts["parked"] == 2
    )
