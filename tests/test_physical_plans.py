"""Tests for physical plan properties that keep jobs efficient on large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import expr

from kerbflow.analytics.fleet import compute_congestion
from kerbflow.analytics.ticks import detect_outages
from kerbflow.feeds import GPS, VEHICLE
from kerbflow.functions.geo import filter_valid_locations
from kerbflow.operators.offsets import fit_offsets
from kerbflow.operators.skew import join_aggregate
from kerbflow.plans import cameras, health, journeys, ticks, tracks, weather
from kerbflow.sources.tables import get_landing_lake, read_feed, get_topic_log
from kerbflow.workspace import IterationState
from tests.rows import timestamp_at, create_df, setting


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return each shuffle's output row count, to three significant digits."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]


def test_decoding_pushes_down_topic_filter_parses_once_and_does_not_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(
        get_topic_log(spark, sample_dir)
        .read_records(GPS)
        .filter("speed > 1 AND id IS NOT NULL")
    )
    assert (
        "EqualTo(topic,gps_data)" in plan
        and "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    )
    assert plan.count("StructField(speed,") == 1 and "Exchange" not in plan


def test_position_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(
            filter_valid_locations(read_feed(spark, sample_dir, VEHICLE))
        ).count("RLIKE")
        == 1
    )


def test_lake_sql_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_final_plan(
        get_landing_lake(spark, sample_dir).sql(
            "SELECT device_id FROM vehicle_data WHERE speed > 30"
        )
    )
    assert (
        "GreaterThan(speed,30.0)" in plan
        and "ReadSchema: struct<device_id:string,speed:double>" in plan
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (health.parse_locations, 0),
        (health.reconcile_topics_with_lake, 1),
        (ticks.traffic_by_weather, 2),
    ],
)
def test_feeds_are_combined_without_join(spark, sample_dir, plan, shuffles):
    plan_text = get_final_plan(plan(spark, sample_dir))
    assert "Join" not in plan_text and plan_text.count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "plan",
    [
        tracks.position_jumps,
        tracks.resample_tracks,
        tracks.detect_stops,
        cameras.frozen_cameras,
        journeys.accumulate_track,
        journeys.cut_at_arrival,
        journeys.journey_arrivals,
        weather.air_quality_rolling_day,
    ],
)
def test_sequence_plans_scan_once_and_aggregate_before_first_shuffle(
    spark, sample_dir, plan
):
    plan_text = get_final_plan(plan(spark, sample_dir))
    assert plan_text.count("FileScan") == 1
    first_stage = re.split(
        r"- Exchange hashpartitioning.*", plan_text[: plan_text.index("FileScan")]
    )[-1]
    assert "Aggregate" in first_stage
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan_text
    )


def test_simplification_reads_staged_fixes_without_reparsing_positions(
    spark, sample_dir
):
    plan_text = get_final_plan(tracks.simplify_tracks(spark, sample_dir))
    assert "MapInArrow" in plan_text and not re.search(
        "lat_lon|SinglePartition|CartesianProduct|NestedLoop", plan_text
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 64),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert "skew=true" in get_final_plan(
            join_aggregate(df, df.groupBy("key").count(), ["key"])
        )


def test_fit_offsets_never_broadcasts(spark, monkeypatch):
    plans, original_save = [], IterationState.save

    def spy_save(state, df):
        plans.append(get_final_plan(df))
        return original_save(state, df)

    monkeypatch.setattr(IterationState, "save", spy_save)
    readings = create_df(
        spark,
        "sensor string, slot int, value double",
        [("warm", 1, 16.0), ("cold", 1, 10.0)],
    )
    offsets = fit_offsets(readings, penalty=2.0, tolerance=1e-6).select(
        "sensor", "offset"
    )
    assert dict(offsets.collect()) == pytest.approx({"warm": 1.0, "cold": -1.0})
    assert sum("Join" in plan for plan in plans) > 1 and not any(
        "Broadcast" in plan for plan in plans
    )


@pytest.mark.parametrize("cells", [400, 1])
def test_congestion_limits_full_shuffles_for_sparse_and_dense_cells(
    spark, monkeypatch, cells
):
    shuffle_row_counts = []
    original_save = IterationState.save

    def spy_save(state, df):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return original_save(state, df)

    monkeypatch.setattr(IterationState, "save", spy_save)
    readings = [
        dict(event_time=timestamp_at(0), lat_lon=f"[{n % cells / 10},7]", speed=n / 200)
        for n in range(8000)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        shuffle_row_counts.extend(
            get_shuffle_row_counts(
                compute_congestion(create_df(spark, VEHICLE.name, readings))
            )
        )
    # One shuffle each to deduplicate, count by speed and sort the counts. A dense cell adds one to count its speeds first.
    assert shuffle_row_counts.count(len(readings)) == (4 if cells == 1 else 3)


@pytest.mark.parametrize(
    ("step_s", "lost", "large_shuffles"),
    [(1, range(1, 900, 3), 2), (700, (), 3)],
    ids=["lone misses do not cut stretches", "heard stretches are not passed on"],
)
def test_outage_detection_prunes_non_candidate_ticks_from_later_shuffles(
    spark, step_s, lost, large_shuffles
):
    vehicle_ticks = [
        dict(device_id="van", event_time=timestamp_at(n * step_s)) for n in range(900)
    ]
    gps = create_df(
        spark,
        GPS.name,
        [tick for n, tick in enumerate(vehicle_ticks[:-3]) if n not in lost],
    )
    shuffle_row_counts = get_shuffle_row_counts(
        detect_outages(create_df(spark, VEHICLE.name, vehicle_ticks), {GPS.name: gps})
    )
    assert sum(row_count > 100 for row_count in shuffle_row_counts) == large_shuffles


def test_outage_detection_deduplicates_before_first_shuffle_and_sorts_ticks_once(spark):
    vehicle_ticks = [
        dict(device_id="van", event_time=timestamp_at(n)) for n in range(4)
    ]
    result = detect_outages(
        create_df(spark, VEHICLE.name, vehicle_ticks * 500).coalesce(1),
        {GPS.name: create_df(spark, GPS.name, vehicle_ticks[:1])},
    )
    assert max(get_shuffle_row_counts(result)) == 5
    # Before tick runs are replicated per feed, there is one sort for the ticks and one for their slice boundaries.
    assert (
        len(
            re.findall(
                r"Sort \[device_id#\d+ ASC NULLS FIRST, (?!feed)",
                get_final_plan(result),
            )
        )
        == 2
    )
