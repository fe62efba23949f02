"""Topic delivery monitoring: partition statistics, schema drift, lateness and reconciliation with landed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    substring,
    transform,
    transform_values,
    when,
)

from kerbflow.feeds import ENVELOPE, EVENT_TIME_DELAY_S, FEEDS, Feed
from kerbflow.functions.clock import follows_within, seconds_between
from kerbflow.functions.values import map_lookup, unpack_once
from kerbflow.functions.wire import decode, parse_json_object, decode_utf8
from kerbflow.operators.grouping import union_by_name
from kerbflow.operators.sequences import sequence_block, running_totals
from kerbflow.workspace import materialize

_PARTITION_KEY = ("topic", "partition_no")

# A partition's log is scanned in blocks of 2 ** 16 offsets.
_BLOCK_BITS = 16


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Summarize message counts, payload bytes and offset gaps per topic partition."""
    payload_size = coalesce(length("msg_value"), lit(0))
    return messages.groupBy(*_PARTITION_KEY).agg(
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        (F.max("offset_no") - F.min("offset_no") - count("*") + 1).alias(
            "missing_offsets"
        ),
        F.sum(payload_size).alias("payload_bytes"),
        count_if(payload_size == 0).alias("empty_payloads"),
        F.max("broker_time").alias("last_delivery"),
    )


def _filter_by_feeds(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return messages.filter(col("topic").isin([feed.topic for feed in feeds]))


def _infer_json_type(name: Column, value: Column) -> Column:
    """Infer the JSON type of the variant ``value``, parsed from field ``name`` of the object in column ``text``."""
    type_prefix = substring(schema_of_variant(value), 1, 3)
    # Variants lose the original literal and store integers beyond 64 bits like fractions, so check the JSON text.
    raw_value = from_json("text", "map<string, string>")[name]
    is_large_integer = (F.abs(value.try_cast("double")) >= 2.0**63) & raw_value.rlike(
        r"\A-?\d+\z"
    )
    json_types = {
        "STR": "string",
        "BIG": "integer",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    return coalesce(
        map_lookup(json_types, type_prefix),
        when(is_large_integer, "integer").otherwise("fraction"),
    )


def detect_schema_drift(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count messages per topic, field and JSON type. Missing declared fields are reported as ``absent``.

    Messages are aggregated by schema first, so only the few distinct schemas are exploded into fields.
    """
    payloads = _filter_by_feeds(messages, feeds).select(
        "topic", "broker_time", decode_utf8("msg_value").alias("text")
    )
    fields = parse_json_object(col("text")).cast("map<string, variant>")
    observed_schema = map_entries(transform_values(fields, _infer_json_type))
    schema_counts = (
        payloads.select(
            "topic", "broker_time", unpack_once(struct(observed_schema.alias("sent")))
        )
        .filter(col("sent").isNotNull())
        .groupBy("topic", "sent")
        .agg(
            count("*").alias("count"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    declared = map_lookup(
        {feed.topic: [field.wire_name for field in feed.fields] for feed in feeds},
        col("topic"),
    )
    absent = transform(
        array_except(declared, col("sent.key")),
        lambda name: struct(name.alias("key"), lit("absent").alias("value")),
    )
    return (
        schema_counts.select(
            "*", inline(concat("sent", absent)).alias("field_name", "json_kind")
        )
        .groupBy(
            "topic",
            "field_name",
            "json_kind",
            array_contains(declared, col("field_name")).alias("declared"),
        )
        .agg(
            F.sum("count").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def compute_lateness(
    messages: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    delay_s: int = EVENT_TIME_DELAY_S,
) -> DataFrame:
    """Measure how far records lag behind their partition's running maximum event time, in offset order.

    ``late`` counts records that a watermark of ``delay_s`` could drop. ``ahead`` counts records whose event
    time is over ``delay_s`` ahead of the broker time; one such record can make many others late.
    """
    metadata_columns = [*_PARTITION_KEY, "offset_no", "broker_time"]
    events = materialize(
        decode(
            _filter_by_feeds(messages, feeds),
            ENVELOPE.only("event_time"),
            metadata_columns,
        )
    )
    blocks = events.filter(col("event_time").isNotNull()).withColumns(
        {"block": sequence_block("offset_no", _BLOCK_BITS), "newest": col("event_time")}
    )
    return (
        running_totals(
            blocks, _PARTITION_KEY, "block", ["offset_no"], {"newest": F.max}
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            count("*").alias("messages"),
            count_if(col("event_time") < col("newest")).alias("out_of_order"),
            count_if(~follows_within("event_time", "newest", delay_s)).alias("late"),
            F.max(seconds_between("event_time", "newest")).alias("max_lag_s"),
            count_if(~follows_within("broker_time", "event_time", delay_s)).alias(
                "ahead"
            ),
        )
    )


def reconcile_records(
    messages: DataFrame, landed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compare each record id's message count on its topic with its row count in the feed's landed dataset.

    Ids found only in the landed data are omitted, because the broker expires old messages.
    """
    ids = decode(
        _filter_by_feeds(messages, list(landed)),
        ENVELOPE.only("id"),
        keep=["topic", "broker_time"],
    )
    feed_name = map_lookup({feed.topic: feed.name for feed in landed}, col("topic"))
    source_df = ids.select(feed_name.alias("feed"), "id", "broker_time")
    landed_dfs = [
        df.select(lit(feed.name).alias("feed"), "id", lit(True).alias("landed"))
        for feed, df in landed.items()
    ]
    counts = (
        union_by_name([source_df, *landed_dfs])
        .filter(col("id").isNotNull())
        .groupBy("feed", "id")
        .agg(
            count_if(col("landed").isNull()).alias("messages"),
            F.min("broker_time").alias("first_delivery"),
            count("landed").alias("landed_rows"),
        )
    )
    outcome = (
        when(col("landed_rows") == 0, "missing")
        .when(col("landed_rows") < col("messages"), "behind")
        .when(col("landed_rows") == col("messages"), "matched")
        .otherwise("surplus")
    )
    return counts.filter(col("messages") > 0).withColumn("outcome", outcome)
