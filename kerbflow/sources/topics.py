"""A common interface for topics backed by a Kafka cluster or a Parquet message log."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from kerbflow.feeds import ENVELOPE, FEEDS, Feed
from kerbflow.functions.values import map_lookup
from kerbflow.functions.wire import decode
from kerbflow.sources.files import Folder, read_parquet_stream

MESSAGE_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, broker_time timestamp, "
    "msg_key binary, msg_value binary"
)
LOG_POSITION = ("topic", "partition_no", "offset_no")

# Maps message columns to their names in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "offset_no": "offset",
    "broker_time": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}
# Matches every topic except Kafka's internal topics.
_ALL_USER_TOPICS = "(?!(__consumer_offsets|__transaction_state|__share_group_state|__cluster_metadata)$).*"


class Topics(ABC):
    """Base class for reading and writing messages with ``MESSAGE_SCHEMA``."""

    spark: SparkSession

    @abstractmethod
    def partition_count(self, topic: str) -> int:
        """Return the number of topic partitions available for writing."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the retained messages of the given topics, or of all topics if none are given."""

    @abstractmethod
    def stream(self, *topics: str) -> DataFrame:
        """Stream the given topics, or all topics if none are given, from the earliest offsets."""

    @abstractmethod
    def send(self, messages: DataFrame) -> None:
        """Append rows of ``topic``, ``partition_no``, ``msg_key`` and ``msg_value``. Raise on failure."""

    def read_records(self, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
        """Read and decode the feed's retained messages."""
        return decode(self.read(feed.topic), feed, keep)

    def stream_records(self, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
        """Stream and decode the feed's messages."""
        return decode(self.stream(feed.topic), feed, keep)

    def stream_envelopes(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Combine several feeds into one stream of each message's ``feed``, ``topic``, ID, device and time."""
        envelopes = decode(
            self.stream(*(feed.topic for feed in feeds)), ENVELOPE, keep=["topic"]
        )
        return envelopes.withColumn(
            "feed", map_lookup({feed.topic: feed.name for feed in feeds}, col("topic"))
        )


@dataclass(frozen=True)
class KafkaTopics(Topics):
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    If ``partitions`` is unset, the partition count is fetched from the brokers. ``options`` are passed to
    the connector unchanged, for example its ``kafka.sasl.*`` settings.
    """

    spark: SparkSession
    bootstrap_servers: str
    partitions: int | None = None
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def partition_count(self, topic: str) -> int:
        if self.partitions:
            return self.partitions
        with closing(self._producer()) as producer:
            return len(producer.partitionsFor(topic))

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, topics)

    def stream(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self._load(reader, topics)

    def send(self, messages: DataFrame) -> None:
        records = messages.select("topic", "partition_no", "msg_key", "msg_value")
        writer = records.withColumnsRenamed(_KAFKA_COLUMNS).write.format("kafka")
        writer.options(**self._connection()).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _producer(self):
        jvm = self.spark._jvm
        options = self._connection().items()
        config = {
            name.removeprefix("kafka."): value
            for name, value in options
            if name.startswith("kafka.")
        }
        serializer = getattr(
            jvm, "org.apache.kafka.common.serialization.ByteArraySerializer"
        )()
        return getattr(jvm, "org.apache.kafka.clients.producer.KafkaProducer")(
            config, serializer, serializer
        )

    def _load(self, reader, topics: Sequence[str]) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": _ALL_USER_TOPICS}
        )
        options = {"startingOffsets": "earliest", **subscription, **self._connection()}
        records = reader.format("kafka").options(**options).load()
        return records.select(
            *(
                col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_COLUMNS.items()
            )
        )


@dataclass
class TopicLog(Topics):
    """A multi-topic message log in a Parquet file or directory, such as an export or a raw archive."""

    spark: SparkSession
    path: str
    partitions: int = 4
    files_per_batch: int | None = None
    _sending: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)
    _known_offset: int = field(default=-1, init=False, repr=False, compare=False)

    def partition_count(self, topic: str) -> int:
        return self.partitions

    def read(self, *topics: str) -> DataFrame:
        return self._subscribe(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def stream(self, *topics: str) -> DataFrame:
        messages = read_parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        return self._subscribe(messages, topics)

    def send(self, messages: DataFrame) -> None:
        """Append messages with increasing, non-consecutive offsets. Only one application may write at a time."""
        with self._sending:
            # Parquet statistics let the scan skip offsets already seen by an earlier send.
            recent_df = (
                self.create().read().filter(col("offset_no") > self._known_offset)
            )
            self._known_offset = recent_df.agg(
                coalesce(F.max("offset_no"), lit(self._known_offset))
            ).first()[0]
            offset = monotonically_increasing_id() + (self._known_offset + 1)
            output_df = messages.withColumns(
                {"offset_no": offset, "broker_time": current_timestamp()}
            )
            output_df.select(*_KAFKA_COLUMNS).write.mode("append").parquet(self.path)

    def create(self) -> TopicLog:
        """Create an empty log if it does not exist."""
        Folder(self.spark, self.path).create()
        return self

    @staticmethod
    def _subscribe(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
        messages = messages.selectExpr(*_KAFKA_COLUMNS)
        return messages.filter(col("topic").isin(*topics)) if topics else messages
