"""Fleet-wide analytics: usage, congestion, speed percentiles and active device counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.functions.clock import hour_of_day, utc_date
from kerbflow.functions.geo import (
    AREA_KEY,
    CELL_KEY,
    area_columns,
    cell_columns,
    filter_valid_locations,
)
from kerbflow.functions.values import in_range_or_null, normalize_label, in_range
from kerbflow.operators.grouping import exact_percentiles, union_by_name
from kerbflow.operators.skew import find_hot_keys, join_aggregate
from kerbflow.workspace import materialize

_VEHICLE_LEVELS = ("fuel_type", "make", "model")

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def compute_usage_rollup(vehicles: DataFrame) -> DataFrame:
    """Roll up fleet usage by fuel type, make and model. ``depth`` is the number of grouping dimensions in a row."""
    records = filter_valid_tick_keys(vehicles).distinct()
    dimensions = [normalize_label(name).alias(name) for name in _VEHICLE_LEVELS]
    device_days = records.groupBy(
        *dimensions, "device_id", utc_date("event_time").alias("day")
    ).agg(
        count("*").alias("rows"),
        count(in_range_or_null("speed")).alias("speeds"),
        F.sum(in_range_or_null("speed")).alias("speed_sum"),
        F.max(in_range_or_null("speed")).alias("fastest"),
    )
    exploded = device_days.withColumn(
        "depth", explode(sequence(lit(0), lit(len(dimensions))))
    )
    group_keys = [
        when(col("depth") > level, col(name)).alias(name)
        for level, name in enumerate(_VEHICLE_LEVELS)
    ]
    device_totals = exploded.groupBy("depth", *group_keys, "device_id").agg(
        count_distinct("day").alias("days"),
        *(F.sum(name).alias(name) for name in ("rows", "speeds", "speed_sum")),
        F.max("fastest").alias("fastest"),
    )
    # Ensure the grand total row exists even when the input is empty.
    zero_row = vehicles.sparkSession.sql("SELECT 0 AS depth, 0L AS rows, 0L AS days")
    return (
        union_by_name([device_totals, zero_row])
        .groupBy("depth", *_VEHICLE_LEVELS)
        .agg(
            F.sum("rows").alias("readings"),
            count("device_id").alias("devices"),
            F.sum("days").alias("device_days"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            F.max("fastest").alias("max_speed"),
        )
    )


def compute_congestion(
    vehicles: DataFrame, free_flow_percentile: int = 85
) -> DataFrame:
    """Compare mean speed per grid cell and UTC hour of day with the cell's free-flow speed."""
    records = vehicles.filter(
        in_range("speed") & col("event_time").isNotNull()
    ).distinct()
    hour = hour_of_day("event_time").alias("hour_of_day")
    counts = materialize(
        filter_valid_locations(records).groupBy(*cell_columns(), hour, "speed").count()
    )
    hourly = counts.groupBy(*CELL_KEY, "hour_of_day").agg(
        F.sum("count").alias("readings"),
        (F.sum(col("speed") * col("count")) / F.sum("count")).alias("mean_speed"),
    )
    hourly = materialize(hourly)
    hot_keys = find_hot_keys(hourly, CELL_KEY, weight="readings")
    percentiles = {"free_flow_speed": free_flow_percentile}
    free_flow = exact_percentiles(
        counts,
        CELL_KEY,
        "speed",
        percentiles,
        band_width=0.05,
        weight="count",
        hot=hot_keys,
    )
    # Both sides grow with the number of cells, so use a sort-merge join instead of a broadcast.
    speeds = join_aggregate(hourly, free_flow.hint("merge"), CELL_KEY)
    return speeds.withColumn("speed_index", try_divide("mean_speed", "free_flow_speed"))


def compute_speed_percentiles(gps: DataFrame) -> DataFrame:
    """Compute approximate p50, p85 and p99 speeds by vehicle type and UTC hour of day."""
    readings = gps.filter(in_range("speed") & col("event_time").isNotNull())
    group_keys = [
        normalize_label("vehicle_type").alias("vehicle_type"),
        hour_of_day("event_time").alias("hour_of_day"),
    ]
    quantiles = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
    summary = readings.groupBy(*group_keys).agg(
        count("*").alias("readings"),
        percentile_approx(
            "speed", list(quantiles.values()), _PERCENTILE_ACCURACY
        ).alias("speeds"),
    )
    return summary.withColumns(
        {name: col("speeds")[index] for index, name in enumerate(quantiles)}
    ).drop("speeds")


def build_device_sketches(vehicles: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of device ids per area and UTC date."""
    valid_records = filter_valid_locations(filter_valid_tick_keys(vehicles))
    # Hash ids first because the sketch ignores empty strings.
    return valid_records.groupBy(
        *area_columns(), utc_date("event_time").alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("device_id"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices by area and date, by area, by date and overall from ``build_device_sketches`` output."""
    agg_exprs = (
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
    )
    keys = [*AREA_KEY, "event_date"]
    subtotals = sketches.groupingSets(
        [keys, list(AREA_KEY), ["event_date"]], *keys
    ).agg(*agg_exprs)
    return union_by_name([subtotals, sketches.agg(*agg_exprs)])
