"""Tests that iterative, model-training and stateful plans complete on empty input tables."""

import pytest

from kerbflow.plans.index import all_plans
from tests.rows import SCHEMAS, write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "fleet_usage_rollup": 1,
    "approx_active_devices": 1,
    "catalog_lake": 40,
    "compact_lake": 0,
    "publish_journeys": 0,
    "camera_flow_rank": 0,
    "camera_reach_times": 0,
    "incident_hotspot_clusters": 0,
    "calibrate_temperature_sensors": 0,
    "stream_device_sessions": 0,
    "stream_speeding_episodes": 0,
    "driving_style_clusters": 0,
    "sensor_anomaly_scores": 0,
    "infer_road_map": 0,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_plan_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()))
    assert (
        len(all_plans()[name](spark, data_dir).collect())
        == EMPTY_INPUT_ROW_COUNTS[name]
    )
