"""End-to-end tests that chain jobs through the CLI."""

from pathlib import Path

import pytest

from kerbflow.cli import main
from kerbflow.feeds import GPS
from kerbflow.sources.lake import Lake
from kerbflow.sources.topics import TopicLog
from kerbflow.sources.versioned import RETENTION_SETTING
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.upserts import DeviceSessions, LatestPositions
from tests.rows import timestamp_at, to_multiset, setting, write_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("kerbflow.cli.build_session", lambda name, settings: spark)
    return lambda command, *extra_args: main([*command.split(), *extra_args])


@pytest.fixture
def ticks(tmp_path):
    rows = [
        {
            "tick_id": n,
            "device_id": "a",
            "event_time": timestamp_at(n),
            "latitude": n,
            "longitude": 9,
        }
        for n in range(9)
    ]
    return f"{write_tables(tmp_path, device_ticks=rows)}/device_ticks.parquet"


def test_pipeline_from_tick_log_to_warehouse(spark, tmp_path, run, ticks, capsys):
    topic_args = f"--message-log {tmp_path}/log --topic gps_data=receivers"
    lake_args = f"--lake {tmp_path}/lake"
    warehouse = Warehouse.embedded(spark)
    run(f"publish --ticks {ticks} --destination 5 5 {topic_args}")
    run(f"ingest {topic_args} {lake_args}")
    run(f"replicate {lake_args} --feeds gps_data --url {warehouse.url}")
    query = "SELECT concat(count(*), ' ticks') FROM gps_data JOIN weather_data USING (device_id, event_time)"
    run(f"sql {lake_args}", query)
    run(f"follow device-sessions {topic_args} --output {tmp_path}/sessions")
    assert "5 ticks" in capsys.readouterr().out
    assert warehouse.count(GPS.name) == 5
    assert to_multiset(DeviceSessions(spark, f"{tmp_path}/sessions").read()) == {
        ("a", timestamp_at(0), timestamp_at(4), 25, 5, False): 1
    }


def test_load_replay_compact_and_backfill(spark, tmp_path, run, ticks, capsys):
    log_args = f"--message-log {tmp_path}/log"
    lake_args = f"--lake {tmp_path}/lake"
    compacted_dir = f"{tmp_path}/tidy"
    run(f"load --ticks {ticks} {lake_args}")
    run(f"replay {lake_args} {log_args} --feeds gps_data")
    run(f"archive {log_args} {lake_args}")
    run(f"compact {lake_args} --target {compacted_dir}")
    run(f"backfill {log_args} --lake {compacted_dir} --feeds gps_data --day 2025-03-10")
    run(f"crawl --lake {compacted_dir} --catalog {tmp_path}/catalog --database tidy")
    assert "CREATE TABLE IF NOT EXISTS `gps_data`" in capsys.readouterr().out
    assert spark.newSession().table("tidy.gps_data").count() == 9
    with setting(spark, RETENTION_SETTING, 0):
        run(f"unused {compacted_dir}/data/gps_data")
    assert capsys.readouterr().out.count("event_date=2025-03-10\n") == 1
    assert to_multiset(Lake(spark, compacted_dir).read(GPS)) == to_multiset(
        TopicLog(spark, f"{tmp_path}/lake/data/archive").read_records(GPS)
    )


def test_live_table_is_bootstrapped_from_lake_before_consuming_topic(
    spark, tmp_path, run, ticks
):
    log_args = f"--message-log {tmp_path}/log"
    run(f"load --ticks {ticks} --lake {tmp_path}/lake")
    run(f"publish --ticks {ticks} --destination 5 5 --feeds vehicle_data {log_args}")
    run(
        f"follow latest-positions {log_args} --fill-from {tmp_path}/lake --output {tmp_path}/positions"
    )
    assert to_multiset(LatestPositions(spark, f"{tmp_path}/positions").read()) == {
        ("a", timestamp_at(8), 8, 9, None): 1
    }


def test_live_tables_accept_only_supported_options(spark, tmp_path, run, ticks):
    log_args = f"--message-log {tmp_path}/log"
    run(f"publish --ticks {ticks} --feeds gps_data {log_args}")
    run(f"follow distinct-gps {log_args} --period 3 --output {tmp_path}/distinct")
    assert len(list(tmp_path.glob("distinct/table/*/period_3s=*"))) == 3
    with pytest.raises(SystemExit, match="does not take"):
        run(
            f"follow latest-positions {log_args} --most-ahead 60 --output {tmp_path}/positions"
        )


def test_lists_and_runs_plans(tmp_path, sample_dir, run, capsys):
    run("plans")
    assert "\nbuild_trips: Write the table" in capsys.readouterr().out
    run(f"run delivery_counts --tables {sample_dir} --output {tmp_path}/counts")
    assert Path(tmp_path, "counts", "_SUCCESS").exists()


def test_rejects_topic_mapping_for_unknown_feed(run):
    with pytest.raises(SystemExit):
        run("ingest --message-log log --lake lake --topic gps=receivers")
