import json
import math
import re
from datetime import datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from kerbflow.feeds import FEEDS, GPS, VEHICLE
from kerbflow.functions.geo import Point
from kerbflow.plans.publishing import publish_journeys
from kerbflow.sources.lake import Lake
from kerbflow.sources.topics import KafkaTopics, TopicLog
from kerbflow.streaming.publishing import publish_records, publish_ticks, replay_feeds
from tests import awkward
from tests.rows import add_file, timestamp_at, to_multiset, create_df, records, table


def expected_payload(feed, tick):
    values = tick | {
        "id": f"{feed.name}-{tick['tick_id']}",
        "speed": tick["gps_speed" if feed == GPS else "speed"],
    }
    values = {
        name: None if isinstance(v, float) and not math.isfinite(v) else v
        for name, v in values.items()
    }
    position = [values["latitude"], values["longitude"]]
    values["lat_lon"] = None if None in position else position
    return {
        field.wire_name: values[field.name]
        for field in feed.fields
        if values[field.name] is not None
    }


def test_journeys_are_published_until_arrival(spark, awkward_dir):
    ticks = [
        tick
        for tick in awkward.tables()["device_ticks"]
        if None not in (tick["device_id"], tick["event_time"])
    ]
    arrival_ticks = [
        t
        for t in ticks
        if 28.551141 <= t["latitude"] <= 90
        and 77.088411 <= (t["longitude"] or 0) <= 180
    ]
    expected = {
        (feed.topic, f"{feed.name}-{tick['tick_id']}"): expected_payload(feed, tick)
        for tick in ticks
        if all(
            tick["event_time"] < arrival["event_time"]
            for arrival in arrival_ticks
            if arrival["device_id"] == tick["device_id"]
        )
        for feed in FEEDS
    }
    published = records(publish_journeys(spark, awkward_dir))
    assert 0 < len(published) == len(expected) < len(FEEDS) * len(ticks) / 2
    for message in published:
        payload = json.loads(message["msg_value"])
        payload["timestamp"] = datetime.fromisoformat(payload["timestamp"]).replace(
            tzinfo=timezone.utc
        )
        assert payload == expected[message["topic"], message["msg_key"]]
        assert (message["device_id"], message["event_time"]) == (
            payload["deviceID"],
            payload["timestamp"],
        )


def test_delivery_report_counts_messages_per_partition(spark, tmp_path):
    ticks = [
        {
            "tick_id": n,
            "device_id": "a",
            "event_time": timestamp_at(n),
            "latitude": n,
            "longitude": 5,
        }
        for n in range(40)
    ]
    log = TopicLog(spark, str(tmp_path), partitions=3)
    report = publish_ticks(
        create_df(spark, "device_ticks", ticks),
        log,
        Point(30, 5),
        [GPS.on_topic("receivers")],
    )
    assert {delivery[:2]: delivery.messages for delivery in report} == to_multiset(
        log.read().select("topic", "partition_no")
    )
    assert (
        {d.topic for d in report},
        len(report),
        sum(d.messages for d in report),
    ) == ({"receivers"}, 3, 30)


def test_delivery_failure_fails_job(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where the log's folder should be")
    with pytest.raises(Exception, match="taken"):
        publish_records(
            create_df(spark, GPS.name, [{"id": "a"}]),
            GPS,
            TopicLog(spark, str(tmp_path / "taken" / "log")),
        )


def test_restarted_replay_publishes_only_new_records_at_higher_offsets(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    log = TopicLog(spark, str(tmp_path / "log"))
    for record_id in ("first", "second"):
        for feed in (GPS, VEHICLE):
            add_file(
                lake.dataset(feed.name),
                table(feed.name, [{"id": record_id}, {"id": None}]),
            )
        replay_feeds(lake, log, lake.checkpoint("replay"), [GPS, VEHICLE])
    assert [row["msg_key"] for row in records(log.read().orderBy("offset_no"))] == [
        b"first"
    ] * 2 + [b"second"] * 2


def test_kafka_source_reads_from_earliest_offsets(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(
        spark, schema, [(b"a", b'{"id": "a"}', "gps_data", 2, 7, timestamp_at(0))]
    )
    with patch.object(DataStreamReader, "format") as mock_format:
        mock_format.return_value.options.return_value.load.return_value = kafka_df
        decoded_df = KafkaTopics(spark, "broker.invalid:9092").stream_records(
            GPS, keep=["partition_no", "offset_no"]
        )
    mock_format.assert_called_once_with("kafka")
    options = {
        "subscribe": "gps_data",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    mock_format.return_value.options.assert_called_once_with(**options)
    assert to_multiset(decoded_df.select("partition_no", "offset_no", "id")) == {
        (2, 7, "a"): 1
    }


def test_default_subscription_excludes_only_internal_topics(spark):
    with patch.object(DataStreamReader, "format") as mock_format:
        KafkaTopics(spark, "broker.invalid:9092").stream()
    pattern = mock_format.return_value.options.call_args.kwargs["subscribePattern"]
    topics = [
        "gps_data",
        "_gps_data",
        "__consumer_offsets_copy",
        "__consumer_offsets",
        "__transaction_state",
    ]
    assert [topic for topic in topics if re.fullmatch(pattern, topic)] == topics[:3]


@pytest.mark.parametrize("partitions", [1, None])
def test_kafka_sink_writes_binary_keys_and_values_to_existing_partitions(
    spark, partitions
):
    transport = KafkaTopics(spark, "broker.invalid:9092", partitions)
    with patch.object(
        DataFrameWriter, "save", autospec=True
    ) as mock_save, patch.object(KafkaTopics, "_producer") as mock_producer:
        mock_producer.return_value.partitionsFor.return_value = ["the only partition"]
        report = publish_records(
            create_df(spark, GPS.name, [{"id": "a"}]), GPS, transport
        )
    published = records(mock_save.call_args.args[0]._df)
    assert published == [
        {"topic": "gps_data", "partition": 0, "key": b"a", "value": b'{"id":"a"}'}
    ]
    assert (report, mock_producer.called) == ([("gps_data", 0, 1)], partitions is None)


def test_tick_log_is_read_once(spark, tmp_path):
    ticks = create_df(
        spark,
        "device_ticks",
        [
            {"tick_id": n, "device_id": "a", "event_time": timestamp_at(n)}
            for n in range(9)
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    publish_ticks(
        ticks.mapInArrow(count_rows, ticks.schema), TopicLog(spark, str(tmp_path))
    )
    assert rows_read.value == 9
