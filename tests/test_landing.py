"""Tests for streaming ingestion across micro-batches, stops and failures. Corrupt payloads are synthetic."""

import shutil
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error
from kerbflow.sources.lake import Lake
from kerbflow.sources.topics import TopicLog
from kerbflow.streaming.runner import parquet_sink, run_streams
from tests.rows import add_file, timestamp_at, to_multiset, make_message, table


@pytest.fixture
def source(spark, tmp_path):
    return TopicLog(spark, str(tmp_path / "log"), files_per_batch=1).create()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def send(source, *messages):
    add_file(source.path, table("topic_messages", messages))


def record(record_id, seconds=0):
    return {
        "id": record_id,
        "deviceID": "unit",
        "timestamp": timestamp_at(seconds).isoformat(),
    }


def ids(df):
    return Counter(
        record_id for (record_id,) in to_multiset(df.select("id")).elements()
    )


def test_stream_failure_fails_job_and_stops_other_streams(spark, source, lake):
    send(source, make_message("gps_data", 0, record("a")))
    healthy_df = source.stream()
    failing_df = healthy_df.withColumn("topic", raise_error("disk full").cast("string"))
    streams = {"first": healthy_df, "second": failing_df, "third": healthy_df}
    sinks = [
        parquet_sink(df, lake.dataset(name), lake.checkpoint(name))
        for name, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_streams(sinks, interval="1 second")
    assert spark.streams.active == []
