"""Live tables converge to the same result regardless of batching, input order and restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.feeds import GPS, VEHICLE, WEATHER
from kerbflow.plans import live
from kerbflow.plans.index import get_reference_sql
from kerbflow.sources.lake import Lake
from kerbflow.sources.tables import stream_feed, get_topic_log
from kerbflow.sources.versioned import VersionedTable
from kerbflow.streaming.episodes import SpeedingEpisodes, VehicleHistory
from kerbflow.streaming.heavy_hitters import ChattyDevices
from kerbflow.streaming.matching import DistinctRecords, VehicleGpsJoin
from kerbflow.streaming.windows import AirQualityAlerts, SpeedWindows
from tests import awkward
from tests.compare import assert_matches_sql
from tests.rows import (
    timestamp_at,
    to_multiset,
    create_df,
    make_message,
    records,
    write_tables,
)

STREAMED_TABLES = {
    live.merge_messages_into_lake: "topic_messages",
    live.stream_latest_position: "topic_messages",
    live.stream_device_sessions: "topic_messages",
    live.vehicle_history: "topic_messages",
    live.stream_dedupe_records: "topic_messages",
    live.stream_join_vehicle_gps: "topic_messages",
    live.stream_open_incidents: "emergency_data",
    live.stream_arrival_events: "vehicle_data",
    live.stream_speeding_episodes: "gps_data",
    live.stream_air_quality_alerts: "weather_data",
}


@pytest.mark.parametrize("plan", STREAMED_TABLES, ids=lambda plan: plan.__name__)
def test_matches_reference_sql_after_late_batches_crash_and_restarts(
    spark, tmp_path, monkeypatch, plan
):
    """The input is shuffled, so the second batch contains many records that arrive days late."""
    monkeypatch.setattr(live, "scratch_folder", lambda *_: str(tmp_path / "job"))
    tables = awkward.tables()
    source_table = STREAMED_TABLES[plan]
    plan(
        spark,
        write_tables(tmp_path, **tables | {source_table: tables[source_table][::2]}),
    )
    data_dir = write_tables(tmp_path, **{source_table: tables[source_table][1::2]})

    original_replace = VersionedTable.replace

    def write_then_crash(table, df, partitions=None, batch=None):
        if not table.has(batch):
            original_replace(table, df, partitions, batch)
            raise OSError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patcher.setattr(VersionedTable, "replace", write_then_crash)
        plan(spark, data_dir)
    assert_matches_sql(plan(spark, data_dir), data_dir, get_reference_sql(plan))


def make_speed_reading(seconds, speed):
    return {"device_id": "a", "event_time": timestamp_at(seconds), "speed": speed}


def test_late_reading_splits_episode_and_rewrites_only_its_partition(spark, tmp_path):
    episodes = SpeedingEpisodes(spark, str(tmp_path), period_s=100)
    episodes.add(
        create_df(
            spark,
            GPS.name,
            [make_speed_reading(seconds, 30) for seconds in range(0, 400, 40)],
        )
    )
    assert to_multiset(episodes.read()) == {
        ("a", timestamp_at(0), timestamp_at(360), 10, 30): 1
    }
    episodes.add(create_df(spark, GPS.name, [make_speed_reading(130, 5)]))
    assert to_multiset(episodes.read()) == {
        ("a", timestamp_at(0), timestamp_at(120), 4, 30): 1,
        ("a", timestamp_at(160), timestamp_at(360), 6, 30): 1,
    }
    assert sorted(
        Counter(path.name for path in tmp_path.glob("runs/*/period*")).values()
    ) == [1, 1, 1, 2]


def test_returning_vehicle_gets_new_history_row_and_merge_is_idempotent(
    spark, tmp_path
):
    def make_vehicle_record(day, make):
        return dict(
            device_id="a",
            event_time=timestamp_at(day * 86400),
            make=make,
            model="m",
            model_year=2020,
            fuel_type="f",
        )

    history = VehicleHistory(spark, str(tmp_path))
    history.fill(
        create_df(
            spark,
            VEHICLE.name,
            [make_vehicle_record(0, "Acme"), make_vehicle_record(2, " ACME")],
        )
    )
    for _ in range(2):
        history.add(create_df(spark, VEHICLE.name, [make_vehicle_record(1, "Bolt")]))
    expected = [
        (timestamp_at(0), timestamp_at(86400), "acme"),
        (timestamp_at(86400), timestamp_at(172800), "bolt"),
        (timestamp_at(172800), None, "acme"),
    ]
    assert to_multiset(
        history.read().select("valid_from", "valid_to", "make")
    ) == Counter(expected)


def test_open_window_survives_restart_and_is_emitted_once(spark, tmp_path):
    windows = SpeedWindows(spark, str(tmp_path / "job"))
    batches = [
        [
            make_speed_reading(0, 10),
            make_speed_reading(419.999999, 1),
            make_speed_reading(9000, -999),
        ],
        [make_speed_reading(299, 0.5), make_speed_reading(420, 1)],
        [],
    ]
    emitted = []
    for batch in batches:
        windows.follow(stream_feed(spark, write_tables(tmp_path, gps_data=batch), GPS))
        emitted.append(to_multiset(windows.read()))
    assert emitted == [{}, *[{(timestamp_at(0), None, 2, 5.25, 10, 1): 1}] * 2]


def test_backlog_windows_are_independent_of_batch_size_and_late_readings_are_retained(
    spark, tmp_path
):
    pre_epoch_offset_s = -60 * 365 * 86400
    for batch in (
        [make_speed_reading(9000, 1)],
        [make_speed_reading(0, 2), make_speed_reading(pre_epoch_offset_s, 3)],
        [make_speed_reading(1, 4)],
    ):
        write_tables(tmp_path, gps_data=batch)
    expected = {
        (timestamp_at(0), None, 2, 3, 4, 0): 1,
        (timestamp_at(pre_epoch_offset_s), None, 1, 3, 3, 0): 1,
    }
    for files_per_batch in (None, 1):
        lake = Lake(spark, str(tmp_path), "{name}.parquet", files_per_batch)
        windows = SpeedWindows(spark, str(tmp_path / f"job-{files_per_batch}"))
        windows.follow(lake.stream(GPS))
        assert (to_multiset(windows.read()), windows.late_readings().count()) == (
            expected,
            0,
        )
    write_tables(
        tmp_path, gps_data=[make_speed_reading(8699, 5), make_speed_reading(8700, 6)]
    )
    windows.follow(lake.stream(GPS))
    assert (
        to_multiset(windows.read()),
        to_multiset(windows.late_readings().select("speed")),
    ) == (expected, {(5,): 1})


def test_event_time_ahead_of_broker_time_does_not_close_windows(spark, tmp_path):
    windows = SpeedWindows(spark, str(tmp_path / "job"), most_ahead_s=60)
    for arrivals in ({0: 0, 1: 10_800}, {2: 2, 500: 500}):
        messages = [
            make_message(
                "gps_data", n, {"timestamp": timestamp_at(t).isoformat(), "speed": 9}
            )
            for n, t in arrivals.items()
        ]
        log = get_topic_log(spark, write_tables(tmp_path, topic_messages=messages))
        windows.follow(log.stream_records(GPS, keep=["broker_time"]))
    assert (to_multiset(windows.read()), windows.late_readings().count()) == (
        {(timestamp_at(0), None, 2, 9, 9, 0): 1},
        0,
    )


def get_rows_scanned_by_stage(spark):
    """Return the number of rows each stage has read from files or caches so far, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList([], False, False, no_quantiles, [])
        .take(200)
        .toIndexedSeq()
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize("kind", [DistinctRecords, AirQualityAlerts])
def test_rows_scanned_by_small_batch_do_not_scale_with_history(spark, tmp_path, kind):
    def make_weather_reading(seconds):
        return {
            "id": str(seconds),
            "event_time": timestamp_at(seconds),
            "lat_lon": f"[{seconds % 80},5]",
            "air_quality_index": 9,
        }

    rows_scanned = []
    for history_size in (3000, 30_000):
        data_dir = tmp_path / str(history_size)
        table = kind(spark, str(data_dir / "job"))
        table.follow(
            stream_feed(
                spark,
                write_tables(
                    data_dir,
                    weather_data=map(make_weather_reading, range(history_size)),
                ),
                WEATHER,
            )
        )
        last_stage_id = max(get_rows_scanned_by_stage(spark))
        table.follow(
            stream_feed(
                spark,
                write_tables(data_dir, weather_data=[make_weather_reading(80_000)]),
                WEATHER,
            )
        )
        rows_scanned.append(
            sum(
                row_count
                for stage_id, row_count in get_rows_scanned_by_stage(spark).items()
                if stage_id > last_stage_id
            )
        )
    assert 0 < rows_scanned[1] <= 2 * rows_scanned[0] < 500


def test_batch_rewrites_only_affected_partitions(spark, tmp_path):
    episodes = SpeedingEpisodes(spark, str(tmp_path), period_s=100)
    episodes.add(
        create_df(
            spark,
            GPS.name,
            [
                make_speed_reading(start + n, 30)
                for start in (0, 1000, 2000)
                for n in range(3)
            ],
        )
    )
    episodes.add(create_df(spark, GPS.name, [make_speed_reading(1100, 31)]))
    assert ("a", timestamp_at(1000), timestamp_at(1100), 4, 31) in to_multiset(
        episodes.read()
    ) and episodes.read().count() == 3
    assert sorted(
        Counter(path.name for path in tmp_path.glob("table/*/period*")).values()
    ) == [1, 1, 2]


def test_out_of_range_timestamps_share_two_partitions_without_data_loss(
    spark, tmp_path
):
    year_s = 365 * 86400
    starts = [years * year_s for years in (-70, -60, -30, 0, 80, 90, 200)]
    episodes = SpeedingEpisodes(spark, str(tmp_path))
    for steps in ((0, 2), (1,)):
        episodes.add(
            create_df(
                spark,
                GPS.name,
                [
                    make_speed_reading(start + step, 30)
                    for start in starts
                    for step in steps
                ],
            )
        )
    assert sorted(to_multiset(episodes.read())) == [
        ("a", timestamp_at(start), timestamp_at(start + 2), 3, 30) for start in starts
    ]
    assert len({path.name for path in tmp_path.glob("readings/*/period*")}) == 3


def test_salted_join_keeps_all_pairs_for_key_duplicated_on_both_sides(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(VehicleGpsJoin, "_RESENDS_PER_TASK", 4)
    duplicates = [make_speed_reading(0, 1) | {"id": str(n)} for n in range(30)]
    data_dir = write_tables(tmp_path, vehicle_data=duplicates, gps_data=duplicates)
    joined = VehicleGpsJoin(spark, str(tmp_path / "job"))
    joined.follow(
        stream_feed(spark, data_dir, VEHICLE), stream_feed(spark, data_dir, GPS)
    )
    assert Counter(
        to_multiset(joined.read().select("vehicle_id", "gps_id")).values()
    ) == {1: 900}


def test_heavy_hitter_estimates_stay_within_error_bounds_with_few_counters(
    spark, tmp_path
):
    summary = ChattyDevices(spark, str(tmp_path / "job"), counters=19)
    true_counts = Counter()
    for batch in range(3):
        devices = (
            ["steady"] * 30
            + ["burst"] * 120 * (batch == 1)
            + [f"quiet-{batch}-{n % 60}" for n in range(200)]
        )
        messages = [
            make_message("gps_data", true_counts.total() + n, {"deviceID": device})
            for n, device in enumerate(devices)
        ]
        summary.follow(
            get_topic_log(
                spark, write_tables(tmp_path, topic_messages=messages)
            ).stream_envelopes()
        )
        true_counts.update(devices)
        assert summary.read(share=0).count() <= 19

    heavy_hitters = records(summary.read(share=0.1))
    assert {row["device_id"] for row in heavy_hitters} == {"steady", "burst"}
    for row in heavy_hitters:
        assert row["topic_total"] == true_counts.total()
        assert (
            0
            < true_counts[row["device_id"]] - row["estimated_messages"]
            <= true_counts.total() / 20
        )
