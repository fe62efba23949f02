"""Compare spatial operators with brute-force results for points in a town, near a pole and on the antimeridian."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kerbflow.operators.density import density_clusters
from kerbflow.operators.nearest import knn_join
from kerbflow.operators.polylines import douglas_peucker_indices
from kerbflow.operators.proximity import proximity_join
from tests.rows import (
    timestamp_at,
    to_multiset,
    create_df,
    great_circle_distance_m,
    records,
)

POINT_SCHEMA = "point int, latitude double, longitude double"


def generate_locations(rng, count, stddev):
    locations = []
    for _ in range(count):
        lat_offset = rng.gauss(0, stddev)
        lon_offset = rng.gauss(0, stddev)
        town = (28.5 + lat_offset, 77 + lon_offset)
        antimeridian = (lat_offset - 16, (lon_offset + 360) % 360 - 180)
        locations.append(
            rng.choice(
                [
                    town,
                    town,
                    antimeridian,
                    (90 - abs(lat_offset), rng.uniform(-180, 180)),
                ]
            )
        )
    return locations


def create_points_df(spark, locations):
    return create_df(
        spark, POINT_SCHEMA, [(n, *location) for n, location in enumerate(locations)]
    )


@pytest.mark.parametrize("targets_per_task", [None, 5])
def test_proximity_join_matches_pairs_within_distance_and_time_limits(
    spark, targets_per_task
):
    rng = random.Random(1)
    locations = generate_locations(rng, 400, 0.002)
    events = [
        (n, *location, timestamp_at(rng.randrange(9) * 30 + n % 2 / 1e6))
        for n, location in enumerate(locations)
    ]
    df = create_df(spark, f"{POINT_SCHEMA}, event_time timestamp", events)
    pairs_df = proximity_join(df, df, 150, 30, targets_per_task).selectExpr(
        "probe.point AS a", "target.point AS b"
    )
    assert to_multiset(pairs_df) == Counter(
        (a[0], b[0])
        for a, b in product(events, repeat=2)
        if abs((a[3] - b[3]).total_seconds()) <= 30
        and great_circle_distance_m(a[1:3], b[1:3]) <= 150
    )


@pytest.mark.parametrize("site_count", [0, 2, 900])
def test_knn_join_finds_nearest_sites_at_any_distance(spark, site_count):
    rng = random.Random(2)
    sites = (
        [(28.5, 77.0)] * 90
        + generate_locations(rng, 500, 0.001)
        + generate_locations(rng, 310, 3)
    )[:site_count]
    queries = [
        (28.5, 77.0),
        (-28.5, -103.1),
        (77.0, 28.5),
        *generate_locations(rng, 40, 0.001),
        *generate_locations(rng, 40, 9),
    ]
    nearest_df = knn_join(
        create_points_df(spark, queries).withColumnRenamed("point", "id"),
        "id",
        create_points_df(spark, sites),
        "point",
        3,
    )
    expected = []
    for query_id, query in enumerate(queries):
        nearest_sites = sorted(
            (great_circle_distance_m(query, site), n) for n, site in enumerate(sites)
        )[:3]
        expected += [
            {
                "id": query_id,
                "point": n,
                "distance_m": pytest.approx(distance, abs=1e-3),
                "rank": rank,
            }
            for rank, (distance, n) in enumerate(nearest_sites, start=1)
        ]
    assert records(nearest_df.orderBy("id", "rank")) == expected


def brute_force_dbscan(locations, radius_m, min_points):
    adjacency = [
        [
            n
            for n, other in enumerate(locations)
            if great_circle_distance_m(location, other) <= radius_m
        ]
        for location in locations
    ]
    core_labels = {}
    for seed in range(len(locations)):
        stack = [seed]
        while stack:
            point = stack.pop()
            if point not in core_labels and len(adjacency[point]) >= min_points:
                core_labels[point] = seed
                stack += adjacency[point]
    for point, neighbours in enumerate(adjacency):
        cluster_id = min(
            (core_labels[n] for n in neighbours if n in core_labels), default=None
        )
        yield point, (
            "core"
            if point in core_labels
            else "noise" if cluster_id is None else "border"
        ), cluster_id


def test_density_clusters_match_brute_force_dbscan(spark):
    locations = (
        generate_locations(random.Random(3), 450, 0.02)
        + [(10.0, 10.0)] * 150
        + [(11.0, 11.0)] * 3
    )
    expected = Counter(brute_force_dbscan(locations, 500, 4))
    assert {point_type for _, point_type, _ in expected} == {"core", "border", "noise"}
    assert (
        to_multiset(density_clusters(create_points_df(spark, locations), 500, 4))
        == expected
    )


def test_dense_clusters_merge_only_when_a_pair_is_within_radius(spark):
    road_points = [
        (28.5 + road * 0.00452, 77 + n * 1e-5) for road in range(3) for n in range(200)
    ]
    locations = [*road_points, (28.50003, 77.00123)]
    expected = Counter(brute_force_dbscan(locations, 500, 4))
    assert {cluster_id for _, _, cluster_id in expected} == {0, 400}
    assert (
        to_multiset(density_clusters(create_points_df(spark, locations), 500, 4))
        == expected
    )


def test_douglas_peucker_retains_vertex_beyond_segment_endpoint():
    backtracking_vertices = np.array([0, 5, 1, 7j, 3 + 7j, 7j], dtype=complex)
    assert douglas_peucker_indices(
        backtracking_vertices, np.array([0, 0, 0, 1, 1, 1]), 0.5
    ).tolist() == [0, 1, 2, 3, 4, 5]


def test_proximity_join_skips_same_owner_pairs_for_hot_key(spark):
    """Self-joining the rows of the hot key would take 90 billion comparisons."""
    owner_expr = "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'z' ELSE 'parked' END AS owner"
    df = spark.range(300_002).selectExpr(
        owner_expr, "28.5D AS latitude", "77D AS longitude"
    )
    pairs_df = proximity_join(df, df, 100, ascending="owner")
    counts_df = (
        pairs_df.selectExpr("probe.owner AS one", "target.owner AS other")
        .groupBy("one", "other")
        .count()
    )
    assert set(to_multiset(counts_df)) == {
        ("a", "parked", 300_000),
        ("parked", "z", 300_000),
        ("a", "z", 1),
    }
