"""Tests for congestion metrics across a mix of dense and sparse grid cells. All readings are synthetic."""

import random

from kerbflow.plans.fleet import CONGESTION_BY_CELL_SQL, congestion_by_cell
from tests.compare import assert_matches_sql
from tests.rows import timestamp_at, to_multiset, write_tables


def test_congestion_matches_sql_with_skewed_cells(spark, tmp_path):
    rng = random.Random(1)
    readings = [
        dict(
            event_time=timestamp_at(rng.randrange(4 * 3600)),
            lat_lon=f"[{rng.randrange(1, 300) / 10 if n % 3 else 50},7]",
            speed=rng.choice([0.0, 12.5, rng.uniform(0, 40)]),
        )
        for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, vehicle_data=readings)
    assert_matches_sql(
        congestion_by_cell(spark, data_dir), data_dir, CONGESTION_BY_CELL_SQL
    )


def test_drops_only_exact_duplicates_and_invalid_rows(spark, tmp_path):
    base_reading = dict(
        id="a", device_id="van", event_time=timestamp_at(0), lat_lon="[1,2]", speed=10.0
    )
    valid_overrides = [
        {},
        {"id": "b"},
        {"id": None, "device_id": None},
        {"make": ""},
        {"speed": 20.0},
    ]
    valid_overrides += [
        {"lat_lon": "[3,4]", "speed": 0.0},
        {"lat_lon": "[3,4]", "speed": -0.0},
    ]
    invalid_overrides = [{"event_time": None}, dict.fromkeys(base_reading)]
    invalid_overrides += [{"speed": speed} for speed in (None, float("nan"), 40.5)]
    invalid_overrides += [
        {"lat_lon": lat_lon} for lat_lon in (None, "", "[0,0]", "[91,2]")
    ]
    data_dir = write_tables(
        tmp_path,
        vehicle_data=[
            base_reading | override for override in valid_overrides + invalid_overrides
        ]
        * 2,
    )
    assert to_multiset(congestion_by_cell(spark, data_dir)) == {
        (100, 200, 0, 5, 12.0, 20.0, 0.6): 1,
        (300, 400, 0, 1, 0.0, 0.0, None): 1,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not to_multiset(
        congestion_by_cell(spark, write_tables(tmp_path, vehicle_data=[]))
    )
