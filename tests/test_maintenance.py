"""Tests for the on-disk output of the maintenance jobs. The corrupt snapshots are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from kerbflow.feeds import GPS, TRAFFIC, VEHICLE, WEATHER
from kerbflow.maintenance import catalog, dated
from kerbflow.maintenance.bulk_load import load_tick_log
from kerbflow.maintenance.frames import extract_frames
from kerbflow.maintenance.validation import quarantine_invalid_records
from kerbflow.plans.common import read_until_caught_up
from kerbflow.sources.lake import Lake
from kerbflow.sources.tables import get_landing_lake
from kerbflow.sources.versioned import VersionedTable
from tests.rows import (
    add_file,
    timestamp_at,
    to_multiset,
    create_df,
    records,
    table,
    write_tables,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def list_parquet_files(versioned_table, partitions=None):
    return [
        path
        for folder in versioned_table.folders(partitions)
        for path in Path(folder).glob("*.parquet")
    ]


def ids(df):
    return sorted(row["id"] for row in records(df))


def test_backfill_overwrites_only_target_date_partition(spark, lake):
    def make_gps_df(**event_times):
        return create_df(
            spark,
            GPS.name,
            [
                {"id": record_id, "event_time": event_time}
                for record_id, event_time in event_times.items()
            ],
        )

    gps_table = lake.dated_table(GPS.name)
    dated.write_by_date(
        make_gps_df(eve=timestamp_at(-0.000001), stale=timestamp_at(0), untimed=None),
        gps_table,
    )
    other_file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in list_parquet_files(gps_table)
        if "2025-03-10" not in str(path)
    }
    for _ in range(2):
        dated.overwrite_date_partition(
            gps_table,
            make_gps_df(
                fresh=timestamp_at(86399), tomorrow=timestamp_at(86400), stray=None
            ),
            date(2025, 3, 10),
        )
        assert ids(lake.read(GPS)) == ["eve", "fresh", "untimed"]
    dated.overwrite_date_partition(gps_table, make_gps_df(), date(2025, 3, 10))
    assert ids(lake.read(GPS)) == ["eve", "untimed"]
    assert {
        path: path.stat().st_mtime_ns for path in list_parquet_files(gps_table)
    } == other_file_mtimes


def test_compaction_respects_target_file_size_and_rerun_overwrites_output(
    spark, large_sample_dir, lake
):
    source = get_landing_lake(spark, large_sample_dir)
    report = to_multiset(dated.compact_feeds(source, lake, [GPS], file_bytes=40_000))
    assert len(list_parquet_files(lake.dated_table(GPS.name), ["2025-03-05"])) >= 4
    assert to_multiset(dated.compact_feeds(source, lake, [GPS])) == report
    assert len(list_parquet_files(lake.dated_table(GPS.name), ["2025-03-05"])) == 1
    assert to_multiset(lake.read(GPS).drop("speed")) == to_multiset(
        source.read(GPS).distinct().dropna(how="all").drop("speed")
    )


def test_recompaction_removes_no_rows_and_in_place_compaction_is_rejected(
    spark, awkward_dir, lake, tmp_path
):
    dated.compact_feeds(get_landing_lake(spark, awkward_dir), lake, [GPS])
    second_report = dated.compact_feeds(
        lake, Lake(spark, str(tmp_path / "again")), [GPS]
    )
    assert set(to_multiset(second_report.select("empty_rows", "copies_removed"))) == {
        (0, 0)
    }
    with pytest.raises(ValueError, match="in place"):
        dated.compact_feeds(lake, lake, [GPS])


def test_compaction_avoids_collecting_per_date_rows_and_splits_large_null_partition(
    spark, lake, tmp_path, monkeypatch
):
    daily_rows = [
        {"id": str(n), "event_time": timestamp_at(n * 86400)} for n in range(30)
    ]
    df = create_df(
        spark, GPS.name, [*daily_rows, *({"id": f"undated {n}"} for n in range(300))]
    )
    df.coalesce(1).write.parquet(lake.dataset(GPS.name))
    collected, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    compacted_lake = Lake(spark, str(tmp_path / "tidy"))
    dated.compact_feeds(lake, compacted_lake, [GPS], file_bytes=500)
    assert max(map(len, collected)) == 1 and compacted_lake.read(GPS).count() == 330
    assert (
        len(
            list_parquet_files(
                compacted_lake.dated_table(GPS.name), ["__HIVE_DEFAULT_PARTITION__"]
            )
        )
        >= 4
    )


def test_date_partitions_are_pruned_for_views_and_persistent_tables(spark, lake):
    gps_df = create_df(
        spark,
        GPS.name,
        [
            {"id": "untimed"},
            *({"id": str(n), "event_time": timestamp_at(n * 86400)} for n in range(3)),
        ],
    )
    dated.write_by_date(gps_df, lake.dated_table(GPS.name))
    dated.with_event_date(gps_df).write.partitionBy("event_date").parquet(
        lake.dataset("plain")
    )
    for _ in range(2):
        dated.overwrite_date_partition(
            lake.dated_table(GPS.name), gps_df, date(2025, 3, 10)
        )
        catalog.register_tables(lake, "city", [GPS.name, "plain"])
    lake.register([GPS])
    for df in (
        spark.table(GPS.name),
        *map(spark.newSession().table, ("city.gps_data", "city.plain")),
    ):
        single_day_df = df.filter("event_date = '2025-03-11'")
        assert (ids(df), ids(single_day_df)) == (["0", "1", "2", "untimed"], ["1"])
        assert (
            "PartitionFilters: [isnotnull(event_date"
            in single_day_df._jdf.queryExecution().executedPlan().toString()
        )


def test_legacy_schema_preserves_device_time_and_position_and_unknown_schema_is_rejected(
    spark, lake, tmp_path
):
    weather = create_df(
        spark,
        WEATHER.name,
        [
            {
                "device_id": "a",
                "event_time": timestamp_at(5),
                "lat_lon": "[1,2]",
                "humidity": 55,
            }
        ],
    )
    legacy_feed = WEATHER.in_legacy_layout()
    weather.toDF(*legacy_feed.columns).to(legacy_feed.schema).write.parquet(
        lake.dataset(WEATHER.name)
    )
    compacted_lake = Lake(spark, str(tmp_path / "tidy"))
    dated.compact_feeds(lake, compacted_lake, [WEATHER])
    assert (
        to_multiset(compacted_lake.read(WEATHER))
        == to_multiset(read_until_caught_up(lake.stream(WEATHER)))
        == to_multiset(weather)
    )
    weather.write.parquet(lake.dataset(GPS.name))
    with pytest.raises(
        ValueError, match="lacks the columns speed, direction, vehicle_type"
    ):
        lake.read(GPS)


def test_crawl_discovers_undeclared_datasets_and_is_idempotent(spark, lake, tmp_path):
    schema = "year int, short string, long string, unused string, seen timestamp"
    add_file(
        lake.dataset("permits"),
        table(schema, [(2024, "😀" * 255, "x" * 256, None, timestamp_at(0))]),
    )
    catalog_table = VersionedTable(spark, str(tmp_path / "catalog"))
    for _ in range(2):
        catalog.crawl(lake, catalog_table, ["permits"])
    assert (catalog_table.read().count(), spark.table("permits").count()) == (5, 1)
    assert catalog.create_statements(catalog_table.read()) == {
        "permits": "CREATE TABLE IF NOT EXISTS `permits` "
        "(`year` INT, `short` VARCHAR(255), `long` LONGTEXT, `unused` VARCHAR(255), `seen` DATETIME(6));"
    }


def test_frames_are_deduplicated_and_undecodable_records_are_quarantined(
    spark, tmp_path
):
    snapshots = {
        "a": "QQ==",
        "b": "QR==",
        "c": None,
        "d": "",
        "e": "QUJ\n",
        "f": "Q===",
        "g": "QQ=Q",
    }
    traffic = create_df(
        spark,
        TRAFFIC.name,
        [
            {"id": record_id, "snapshot_b64": encoded}
            for record_id, encoded in snapshots.items()
        ],
    )
    result = extract_frames(traffic, str(tmp_path))
    digest = hashlib.sha256(b"A").hexdigest()
    assert to_multiset(result.frames) == {(b"A", digest, 1): 1}
    assert set(to_multiset(result.records.select("id", "frame_hash"))) == {
        ("a", digest),
        ("b", digest),
        ("c", None),
    }
    assert to_multiset(result.undecodable) == to_multiset(traffic.filter("id >= 'd'"))


def test_validation_routes_each_record_intact_to_exactly_one_output(
    spark, lake, tmp_path
):
    valid_record = {
        "id": "sound",
        "device_id": "a",
        "event_time": timestamp_at(0),
        "speed": 40.0,
    }
    invalid_record = {
        "id": "faulty",
        "event_time": timestamp_at(0),
        "speed": 40.5,
        "direction": "kept",
    }
    source = get_landing_lake(
        spark, write_tables(tmp_path, gps_data=[valid_record, invalid_record])
    )
    quarantine = Lake(spark, str(tmp_path / "quarantine"))
    violations = quarantine_invalid_records(source, lake, quarantine, [GPS])
    assert set(to_multiset(violations.select("column_name", "problem"))) == {
        ("device_id", "missing"),
        ("speed", "out_of_range"),
    }
    assert to_multiset(lake.open(GPS.name)) == to_multiset(
        create_df(spark, GPS.name, [valid_record])
    )
    assert to_multiset(quarantine.read(GPS)) == to_multiset(
        create_df(spark, GPS.name, [invalid_record])
    )


def test_validation_accepts_boundary_values_and_rejects_out_of_range_values(
    spark, lake, tmp_path
):
    limits = {"temperature": (-5, 34), "precipitation": (0, 25), "wind_speed": (0, 100)}
    limits |= {"humidity": (0, 100), "air_quality_index": (0, 500)}
    rows = [
        {"id": "at", "weather_condition": "Storm"},
        {"id": "beyond", "weather_condition": "storm"},
    ]
    for column, (low, high) in limits.items():
        rows += [{"id": "at", column: low}, {"id": "at", column: high}]
        rows += [
            {"id": "beyond", column: low - 0.01},
            {"id": "beyond", column: high + 0.01},
        ]
    data_dir = write_tables(
        tmp_path,
        weather_data=[
            row | {"device_id": "a", "event_time": timestamp_at(0)} for row in rows
        ],
    )
    violations = quarantine_invalid_records(
        get_landing_lake(spark, data_dir),
        lake,
        Lake(spark, str(tmp_path / "aside")),
        [WEATHER],
    )
    expected = {("beyond", column, "out_of_range"): 2 for column in limits}
    expected["beyond", "weather_condition", "unknown_label"] = 1
    assert to_multiset(violations.select("id", "column_name", "problem")) == expected


def test_bulk_load_writes_landing_schema_and_does_not_overwrite(spark, lake):
    ticks = create_df(
        spark, "device_ticks", [{"tick_id": 7, "latitude": 26.5, "longitude": 73.1}] * 2
    )
    load_tick_log(ticks, lake, [VEHICLE])
    assert lake.open(VEHICLE.name).schema == VEHICLE.schema
    assert to_multiset(lake.read(VEHICLE).select("id", "lat_lon")) == {
        ("vehicle_data-7", "[26.5,73.1]"): 1
    }
    with pytest.raises(Exception, match="already exists"):
        load_tick_log(ticks, lake, [VEHICLE])
