"""Tests that approximate plans match the exact results within their error bounds."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from kerbflow.analytics.fleet import (
    estimate_active_devices,
    build_device_sketches,
    compute_speed_percentiles,
)
from kerbflow.feeds import ENVELOPE
from kerbflow.plans import sql_parts as sql
from kerbflow.plans.fleet import approx_active_devices, approx_speed_quantiles
from kerbflow.plans.live import approx_chatty_devices
from tests.compare import run_query
from tests.rows import timestamp_at, to_multiset, records


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows_by_key(data_dir, query, key_length):
    rows = [tuple(row.values()) for row in run_query(data_dir, query).to_pylist()]
    return {row[:key_length]: row[key_length:] for row in rows}


def test_active_device_estimates_are_within_error_bounds(spark, data_dir):
    query = f"""
        SELECT area_lat, area_lon, {sql.utc_date()} AS day, count(*), count(DISTINCT device_id)
        FROM {sql.with_valid_position('vehicle_data')} WHERE {sql.HAS_TICK_KEY} GROUP BY CUBE ((area_lat, area_lon), day)"""
    exact = query_rows_by_key(data_dir, query, 3)
    actual = {
        row[:3]: row[3:] for row in to_multiset(approx_active_devices(spark, data_dir))
    }
    assert actual == {
        key: (row_count, pytest.approx(device_count, rel=0.05, abs=2))
        for key, (row_count, device_count) in exact.items()
    }


def test_high_cardinality_sketches_stay_small_and_count_distinct_devices(spark):
    vehicles_df = spark.range(400_000).select(
        (col("id") % 150_001).cast("string").alias("device_id"),
        timestamp_seconds(col("id") % 2 * 86400).alias("event_time"),
        lit("[1,2]").alias("lat_lon"),
    )
    sketches_df = build_device_sketches(vehicles_df)
    assert max(len(row["sketch"]) for row in records(sketches_df)) < 17_000
    [total] = records(
        estimate_active_devices(sketches_df).filter(
            "area_lat IS NULL AND event_date IS NULL"
        )
    )
    assert (total["row_count"], total["devices"]) == (
        400_000,
        pytest.approx(150_001, rel=0.05),
    )


def test_speed_percentiles_are_within_rank_error_bounds(spark, data_dir):
    query = f"""
        SELECT {sql.normalise_label('vehicle_type')}, hour(event_time), list(speed) FROM gps_data
        WHERE event_time IS NOT NULL AND speed BETWEEN 0 AND 40 GROUP BY ALL"""
    speeds_by_key = query_rows_by_key(data_dir, query, 2)
    actual = {
        row[:2]: row[2:] for row in to_multiset(approx_speed_quantiles(spark, data_dir))
    }
    assert actual.keys() == speeds_by_key.keys()
    for key, (reading_count, *estimates) in actual.items():
        [speeds] = speeds_by_key[key]
        assert reading_count == len(speeds) and set(estimates) <= set(speeds)
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.005) * reading_count
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.005) * reading_count
            )


def test_speed_percentiles_for_single_large_group(spark):
    speed = (col("id") * 7919 % 400_000 / 10_000).alias("speed")
    gps_df = spark.range(400_000).select(
        speed,
        lit(timestamp_at(0)).alias("event_time"),
        lit("bus").alias("vehicle_type"),
    )
    [actual] = to_multiset(compute_speed_percentiles(gps_df))
    assert actual[3:] == pytest.approx((20, 34, 39.6), abs=0.005 * 40)


def test_heavy_hitter_device_estimates_are_within_error_bounds(spark, data_dir):
    query = f"""
        SELECT topic, device_id, count(*), (sum(count(*)) OVER (PARTITION BY topic))::BIGINT
        FROM {sql.decoded(ENVELOPE, 'topic')} WHERE device_id IS NOT NULL GROUP BY topic, device_id"""
    exact = query_rows_by_key(data_dir, query, 2)
    actual = {
        row[:2]: row[2:] for row in to_multiset(approx_chatty_devices(spark, data_dir))
    }
    assert (
        actual.keys()
        >= {key for key, (count, total) in exact.items() if count >= 0.02 * total}
        != set()
    )
    for key, estimate in actual.items():
        count, total = exact[key]
        assert count >= 0.01 * total and estimate == (
            pytest.approx(count, abs=0.005 * total),
            total,
        )
