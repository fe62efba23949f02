"""Publish table records to message topics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, when, xxhash64

from kerbflow.analytics.journeys import get_ticks_before_arrival
from kerbflow.analytics.ticks import get_record_columns
from kerbflow.feeds import FEEDS, Feed
from kerbflow.functions.geo import DESTINATION, Point, position_array
from kerbflow.functions.values import map_lookup
from kerbflow.functions.wire import encode, payload
from kerbflow.sources.lake import Lake
from kerbflow.sources.topics import Topics
from kerbflow.sources.versioned import BatchId
from kerbflow.streaming.runner import batch_sink, run_streams
from kerbflow.workspace import cached

log = logging.getLogger(__name__)


class DeliveryReport(NamedTuple):
    """The number of messages delivered to a topic partition."""

    topic: str
    partition_no: int
    messages: int


def publish_messages(
    messages_df: DataFrame, topics: Sequence[str], transport: Topics
) -> list[DeliveryReport]:
    """Publish messages, hash-partitioned by key, and return delivery counts per topic partition.

    A failed delivery raises, so the reports only cover messages that the transport has accepted.
    The messages are cached so that sending and counting do not compute them twice.
    """
    num_partitions = map_lookup(
        {topic: transport.partition_count(topic) for topic in topics}, col("topic")
    )
    with cached(
        messages_df.withColumn(
            "partition_no", pmod(xxhash64("msg_key"), num_partitions).cast("int")
        )
    ) as routed_df:
        transport.send(routed_df)
        reports = sorted(
            DeliveryReport(*row)
            for row in routed_df.groupBy("topic", "partition_no").count().collect()
        )
    for report in reports:
        log.info("topic %s, partition %s: %d messages delivered", *report)
    return reports


def publish_records(
    records_df: DataFrame, feed: Feed, transport: Topics
) -> list[DeliveryReport]:
    """Publish a feed's records keyed by id. Records with a null id have no message key and are dropped."""
    return publish_messages(
        encode(records_df.dropna(subset=["id"]), feed), [feed.topic], transport
    )


def publish_ticks(
    tick_log_df: DataFrame,
    transport: Topics,
    destination: Point = DESTINATION,
    feeds: Sequence[Feed] = FEEDS,
) -> list[DeliveryReport]:
    """Publish each device's ticks up to its arrival, as one message per tick on each feed's topic."""
    ticks_df = get_ticks_before_arrival(tick_log_df, destination)
    key_exprs, value_exprs = [], []
    for feed in feeds:
        record_cols = get_record_columns(feed) | {"lat_lon": position_array()}
        is_feed_topic = col("topic") == feed.topic
        key_exprs.append(when(is_feed_topic, record_cols["id"].cast("binary")))
        value_exprs.append(when(is_feed_topic, payload(feed, record_cols)))
    exploded_df = ticks_df.withColumn(
        "topic", explode(lit([feed.topic for feed in feeds]))
    )
    messages_df = exploded_df.select(
        "topic",
        coalesce(*key_exprs).alias("msg_key"),
        coalesce(*value_exprs).alias("msg_value"),
    )
    return publish_messages(messages_df, [feed.topic for feed in feeds], transport)


def replay_feeds(
    lake: Lake,
    transport: Topics,
    checkpoint_root: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    interval: str | None = None,
) -> None:
    """Replay each feed's landed records to its topic, with one checkpoint per feed under ``checkpoint_root``.

    Delivery is at-least-once: a clean restart sends no duplicates, but the last batch may be resent after a crash.
    """

    def publish_batch(feed: Feed, batch_df: DataFrame, _: BatchId) -> None:
        publish_records(batch_df, feed, transport)

    sinks = (
        batch_sink(
            lake.stream(feed),
            f"{checkpoint_root}/{feed.name}",
            partial(publish_batch, feed),
        )
        for feed in feeds
    )
    run_streams(sinks, interval)
