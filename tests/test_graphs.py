"""Tests for the iterative operators against directly computed reference solutions."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbflow.operators.graphs import connected_components, page_rank, shortest_paths
from kerbflow.plans.cameras import CAMERA_MOVES_SQL, camera_flow_rank
from kerbflow.plans.weather import AREA_HOUR_READINGS_SQL, calibrate_temperature_sensors
from tests.compare import run_query
from tests.rows import timestamp_at, to_multiset, create_df, records, write_tables


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, 1000 + n) for n in range(1, 300)]
    nodes_by_component = defaultdict(set)
    for node, component in to_multiset(
        connected_components(
            create_df(spark, "src int, dst int", chain + star * 2 + [(-1, -1)])
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1},
        set(range(1000, 1300)),
        set(range(601)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def compute_stationary_distribution(nodes, edges):
    node_index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[node_index[src], node_index[dst]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def test_page_rank_with_hub_rank_sink_and_dangling_and_isolated_nodes(spark):
    edges = [(n, 0, 1) for n in range(1, 30)] + [
        (0, 30, 3),
        (0, 32, 1),
        (30, 31, 1),
        (31, 30, 1),
    ]
    nodes_df = create_df(spark, "node int", [(n,) for n in range(34)])
    scores_df = page_rank(
        nodes_df, create_df(spark, "src int, dst int, weight int", edges)
    )
    assert dict(to_multiset(scores_df).keys()) == pytest.approx(
        compute_stationary_distribution(range(34), edges), rel=1e-3
    )


def test_camera_ranks_match_stationary_distribution(spark, awkward_dir):
    edges = [
        (move["from_camera"], move["to_camera"], 1)
        for move in run_query(awkward_dir, CAMERA_MOVES_SQL).to_pylist()
    ]
    ranks = records(camera_flow_rank(spark, awkward_dir))
    expected = compute_stationary_distribution([f"cam-{n}" for n in range(7)], edges)
    assert {row["camera_id"]: row["score"] for row in ranks} == pytest.approx(
        expected, rel=1e-3
    )
    assert {row["camera_id"]: row["moves_in"] for row in ranks} == Counter(
        dst for _, dst, _ in edges
    )


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    rng = random.Random(1)
    edges = [(n, n + 1, 1) for n in range(40)]
    edges += [
        (rng.randrange(41), rng.randrange(41), rng.randrange(2, 25)) for _ in range(30)
    ] + [(0, 5, 5)]
    expected = set()
    for origin in range(41):
        settled, heap = {}, [(0, 0, origin)]
        while heap:
            cost, hops, node = heapq.heappop(heap)
            if node not in settled and cost <= 20:
                settled[node] = (cost, hops)
                for _, dst, edge_cost in (edge for edge in edges if edge[0] == node):
                    heapq.heappush(heap, (cost + edge_cost, hops + 1, dst))
        expected |= {
            (origin, node, *cost_and_hops)
            for node, cost_and_hops in settled.items()
            if node != origin
        }
    assert to_multiset(
        shortest_paths(create_df(spark, "src int, dst int, cost int", edges), budget=20)
    ) == Counter(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_sensor_biases_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"FROM ({AREA_HOUR_READINGS_SQL}) WHERE device_id IS NOT NULL AND temperature BETWEEN -5 AND 34"
    readings = run_query(data_dir, query).to_pandas()
    device_index, devices = readings["device_id"].factorize()
    area_hour_index = (
        readings.groupby(["area_lat", "area_lon", "hour_start"]).ngroup().to_numpy()
    )
    design = np.hstack(
        [
            np.eye(len(devices))[device_index],
            np.eye(area_hour_index.max() + 1)[area_hour_index],
        ]
    )
    penalty = np.diag(10.0 * (np.arange(design.shape[1]) < len(devices)))
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ readings["temperature"].to_numpy()
    )

    actual = records(calibrate_temperature_sensors(spark, data_dir))
    assert {row["device_id"]: row["bias"] for row in actual} == pytest.approx(
        dict(zip(devices, solution)), abs=0.01
    )
    assert {row["device_id"]: row["readings"] for row in actual} == Counter(
        readings["device_id"]
    )


def test_sensor_with_no_shared_area_hour_has_zero_bias(spark, tmp_path):
    rows = [
        {
            "device_id": "alone",
            "event_time": timestamp_at(n),
            "lat_lon": "[1,2]",
            "temperature": 9.0 * n,
        }
        for n in range(3)
    ]
    actual = records(
        calibrate_temperature_sensors(spark, write_tables(tmp_path, weather_data=rows))
    )
    assert actual == [{"device_id": "alone", "readings": 3, "bias": 0.0}]
