"""Detect each topic's heavy-hitter devices using a fixed number of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, desc, explode, lit, when

from kerbflow.operators.grouping import top_n_per_key
from kerbflow.sources.versioned import BatchId, VersionedTable
from kerbflow.streaming.runner import batch_sink, run_streams


class ChattyDevices:
    """A Misra-Gries summary per topic, stored under ``root``.

    Each summary tracks at most ``counters`` devices, plus a null-device row with the topic's exact total.
    Counts are never overestimated, and are underestimated by at most ``total / (counters + 1)``,
    regardless of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, counters: int = 400) -> None:
        self._counters = counters
        self._checkpoint = f"{root}/checkpoint"
        self._summary = VersionedTable(spark, f"{root}/table")

    def follow(self, envelopes: DataFrame, *, interval: str | None = None) -> None:
        """Update the summaries from a ``Topics.stream_envelopes`` stream."""
        senders = envelopes.select("topic", "device_id").dropna()
        run_streams([batch_sink(senders, self._checkpoint, self._add)], interval)

    def read(self, share: float = 0.02) -> DataFrame:
        """Return all devices with at least ``share`` of their topic's messages.

        The result may include false positives within the error bound.
        """
        total = F.max("messages").over(Window.partitionBy("topic"))
        counts = self._summary.read().withColumn("topic_total", total).dropna()
        is_candidate = col("messages") >= col("topic_total") * (
            share - 1 / (self._counters + 1)
        )
        return counts.filter(is_candidate).withColumnRenamed(
            "messages", "estimated_messages"
        )

    def _add(self, senders: DataFrame, batch: BatchId) -> None:
        device_and_total = explode(array("device_id", lit(None))).alias("device_id")
        increments = senders.select(
            "topic", device_and_total, lit(1).cast("bigint").alias("messages")
        )
        merged_df = increments.unionByName(self._summary.read(schema=increments.schema))
        counts = merged_df.groupBy("topic", "device_id").agg(
            F.sum("messages").alias("messages")
        )

        # The total row ranks first. Decrement every device counter by the count of the highest-ranked evicted device.
        cutoff = self._counters + 2
        top_df = top_n_per_key(
            counts,
            ["topic"],
            [desc("messages"), asc_nulls_first("device_id")],
            cutoff,
            "rank",
        )
        decrement = F.max(
            when(col("rank") == cutoff, col("messages")).otherwise(0)
        ).over(Window.partitionBy("topic"))
        new_count = col("messages") - when(col("device_id").isNull(), 0).otherwise(
            decrement
        )
        self._summary.replace(
            top_df.withColumn("messages", new_count)
            .filter("messages > 0")
            .drop("rank"),
            batch=batch,
        )
