"""Cross-feed analytics. A tick is one device at one event time, and produces one record on each feed.

Feeds are combined with a union and grouped by tick key. This takes a single shuffle for any number of
feeds, and duplicate records are aggregated map-side instead of fanning out in a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    to_json,
    try_divide,
)

from kerbflow.feeds import EMERGENCY, GPS, TICK_KEY, TRAFFIC, VEHICLE, WEATHER, Feed
from kerbflow.functions.geo import position_array
from kerbflow.functions.values import normalize_label, in_range
from kerbflow.operators.grouping import union_by_name
from kerbflow.operators.sequences import RunRule, find_runs, merge_spans, time_slice
from kerbflow.operators.skew import repartition_by_keys

# Per-feed mapping of source column name to wide table column name.
_WIDE_COLUMNS = {
    VEHICLE.name: {"lat_lon": "lat_lon", "speed": "speed"},
    GPS.name: {"speed": "gps_speed", "vehicle_type": "vehicle_type"},
    TRAFFIC.name: {"camera_id": "camera_id"},
    WEATHER.name: {
        name: name for name in ("temperature", "weather_condition", "air_quality_index")
    },
    EMERGENCY.name: {name: name for name in ("incident_id", "incident_type", "status")},
}


def deduplicate_ticks(tick_log: DataFrame) -> DataFrame:
    """Deduplicate the wide tick log on ``tick_id`` to remove re-uploaded rows."""
    return tick_log.dropDuplicates(["tick_id"])


def get_record_columns(feed: Feed) -> dict[str, Column]:
    """Return the expressions that project a wide tick log row onto the feed's schema, keyed by column name.

    The record id is derived from ``tick_id``, so reloading or republishing a tick produces identical records.
    """
    derived = {
        "id": concat(lit(f"{feed.name}-"), col("tick_id").cast("string")),
        "lat_lon": to_json(position_array()),
        "speed": col("gps_speed" if feed.name == GPS.name else "speed"),
    }
    return {name: derived.get(name, col(name)) for name in feed.columns}


def filter_valid_tick_keys(records: DataFrame) -> DataFrame:
    """Keep records with a non-null ``device_id`` and ``event_time``."""
    return records.filter("device_id IS NOT NULL AND event_time IS NOT NULL")


def get_speed_readings(records: DataFrame) -> DataFrame:
    """Return one in-range ``speed`` per tick, taking the maximum when duplicates conflict."""
    return (
        filter_valid_tick_keys(records)
        .filter(in_range("speed"))
        .groupBy(*TICK_KEY)
        .agg(F.max("speed").alias("speed"))
    )


def build_wide_ticks(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per tick found in any feed, with each feed's main columns and the number of feeds reporting it.

    When a feed has several records for a tick, the maximum by struct ordering is kept, so values from
    different duplicates are never mixed.
    """
    feed_dfs = []
    for name, mapping in _WIDE_COLUMNS.items():
        columns = feeds[name].columns
        # Structs compare field by field, so columns after the last selected one cannot affect the output.
        sort_columns = [
            c
            for c in columns[: max(map(columns.index, mapping)) + 1]
            if c not in TICK_KEY
        ]
        feed_dfs.append(
            filter_valid_tick_keys(feeds[name]).select(
                *TICK_KEY, struct(*sort_columns).alias(name)
            )
        )
    ticks = (
        union_by_name(feed_dfs)
        .groupBy(*TICK_KEY)
        .agg(*(F.max(name).alias(name) for name in _WIDE_COLUMNS))
    )
    return ticks.select(
        *TICK_KEY,
        *(
            col(name)[src].alias(dst)
            for name, mapping in _WIDE_COLUMNS.items()
            for src, dst in mapping.items()
        ),
        sum(col(name).isNotNull().cast("int") for name in _WIDE_COLUMNS).alias(
            "feed_count"
        ),
    )


def _fill_single_tick_gaps(ticks: DataFrame) -> DataFrame:
    """Set a feed's bit in the ``heard`` bitmask if it is set on both adjacent ticks in the same time slice."""
    partition_keys = ("device_id", time_slice(ticks))
    # Run detection uses the same partitioning and ordering, so it reuses this shuffle and sort.
    sorted_ticks = repartition_by_keys(ticks, *partition_keys).sortWithinPartitions(
        *partition_keys, "event_time"
    )
    window = Window.partitionBy(*partition_keys).orderBy("event_time")
    prev_mask = lag("heard", default=0).over(window)
    next_mask = lead("heard", default=0).over(window)
    return sorted_ticks.withColumn(
        "heard", col("heard").bitwiseOR(prev_mask.bitwiseAND(next_mask))
    )


def detect_outages(
    vehicles: DataFrame,
    other_feeds: Mapping[str, DataFrame],
    max_gap_s: int = 600,
    min_ticks: int = 3,
) -> DataFrame:
    """Find runs of a device's vehicle ticks that are missing from one of its other feeds.

    A device that never reports on a feed is assumed to lack that sensor, so it has no outages for that feed.
    """
    bits = {name: 2 << index for index, name in enumerate(other_feeds)}
    reports = union_by_name(
        df.select(*TICK_KEY, lit(bits[name]).alias("heard"))
        for name, df in other_feeds.items()
    )
    feed_rows = inline(
        array(
            *(
                struct(lit(n).alias("feed"), lit(b).alias("bit"))
                for n, b in bits.items()
            )
        )
    )
    is_missing = col("heard").bitwiseAND(col("bit")) == 0
    is_next_missing = col("next_heard").bitwiseAND(col("bit")) == 0

    ticks = filter_valid_tick_keys(
        reports.unionByName(vehicles.select(*TICK_KEY, lit(1).alias("heard")))
    )
    ticks = (
        ticks.groupBy(*TICK_KEY)
        .agg(bit_or("heard").alias("heard"))
        .filter(col("heard") % 2 == 1)
    )
    if min_ticks > 1:
        # A single missed tick is not an outage, but would split one span into three.
        ticks = _fill_single_tick_gaps(ticks)
    # Collapse consecutive ticks with the same bitmask into spans before exploding to one row per feed.
    spans = find_runs(
        ticks,
        RunRule(
            keys=["device_id"], state=["heard"], max_gap_s=max_gap_s, ahead=["heard"]
        ),
    )
    # Keep a span where the feed is present only if a missing span follows; that is enough to separate outages.
    feed_spans = (
        spans.select("*", feed_rows)
        .filter(is_missing | is_next_missing)
        .withColumn("missed", is_missing)
    )
    runs = merge_spans(
        feed_spans,
        RunRule(keys=["device_id", "feed"], state=["missed"], max_gap_s=max_gap_s),
    )

    sensors = (
        reports.groupBy("device_id")
        .agg(bit_or("heard").alias("heard"))
        .select("*", feed_rows)
        .filter(~is_missing)
    )
    return (
        runs.filter(col("missed") & (col("length") >= min_ticks))
        .join(sensors, ["feed", "device_id"], "left_semi")
        .select(
            "feed",
            "device_id",
            "start_time",
            "end_time",
            col("length").alias("missed_ticks"),
        )
    )


def compute_speed_discrepancy(vehicles: DataFrame, gps: DataFrame) -> DataFrame:
    """Compare each device's speedometer and GPS speeds over the ticks present in both feeds."""
    speeds = union_by_name(
        filter_valid_tick_keys(records)
        .filter(in_range("speed"))
        .select(*TICK_KEY, col("speed").alias(name))
        for name, records in (("wheel", vehicles), ("receiver", gps))
    )
    pairs = (
        speeds.groupBy(*TICK_KEY)
        .agg(F.max("wheel").alias("wheel"), F.max("receiver").alias("receiver"))
        .dropna()
    )
    abs_diff = F.abs(col("wheel") - col("receiver"))
    return pairs.groupBy("device_id").agg(
        count("*").alias("pairs"),
        avg(abs_diff).alias("mean_abs_gap"),
        F.max(abs_diff).alias("max_abs_gap"),
        try_divide(F.sum("wheel"), F.sum("receiver")).alias("speed_ratio"),
    )


def summarize_traffic_by_weather(
    gps: DataFrame, weather: DataFrame, emergencies: DataFrame
) -> DataFrame:
    """Compute mean speed and incident rate by weather condition and vehicle type.

    The rate's denominator includes only ticks covered by the emergency feed, since many devices lack that feed.
    """
    has_incident = coalesce(normalize_label("incident_type") != "none", lit(False))
    records = union_by_name(
        [
            gps.filter(in_range("speed")).select(
                *TICK_KEY,
                "speed",
                normalize_label("vehicle_type").alias("vehicle_type"),
            ),
            weather.select(
                *TICK_KEY,
                normalize_label("weather_condition").alias("weather_condition"),
            ),
            emergencies.select(*TICK_KEY, has_incident.alias("incident")),
        ]
    )
    ticks = (
        filter_valid_tick_keys(records)
        .groupBy(*TICK_KEY)
        .agg(
            F.max("speed").alias("speed"),
            F.min("vehicle_type").alias("vehicle_type"),
            F.min("weather_condition").alias("weather_condition"),
            F.max("incident").alias("incident"),
        )
        .dropna(subset=["speed", "weather_condition"])
    )
    return ticks.groupBy("weather_condition", "vehicle_type").agg(
        count("*").alias("ticks"),
        avg("speed").alias("mean_speed"),
        count("incident").alias("covered_ticks"),
        count_if("incident").alias("incident_ticks"),
        try_divide(count_if("incident"), count("incident")).alias("incident_rate"),
    )
