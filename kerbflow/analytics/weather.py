"""Weather and air quality analytics over mobile sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from kerbflow.functions.clock import HOUR_S, hour_start
from kerbflow.functions.geo import (
    AREA_KEY,
    area_columns,
    filter_valid_locations,
    with_position,
)
from kerbflow.functions.values import in_range_or_null, normalize_label, in_range
from kerbflow.operators.asof import asof_join
from kerbflow.operators.offsets import fit_offsets

AREA_HOUR_KEY = (*AREA_KEY, "hour_start")


def assign_area_hours(weather: DataFrame) -> DataFrame:
    """Return distinct records that have an event time and a valid location, with area and UTC hour added."""
    deduplicated = weather.filter(col("event_time").isNotNull()).distinct()
    return filter_valid_locations(deduplicated).select(
        "*", *area_columns(), hour_start("event_time").alias("hour_start")
    )


def build_hourly_grid(weather: DataFrame) -> DataFrame:
    """Aggregate weather by area and hour, ignoring out-of-range values without dropping their records."""
    by_condition = (
        assign_area_hours(weather)
        .groupBy(
            *AREA_HOUR_KEY, normalize_label("weather_condition").alias("condition")
        )
        .agg(
            count("*").alias("rows"),
            F.min(in_range_or_null("temperature")).alias("coldest"),
            F.max(in_range_or_null("temperature")).alias("warmest"),
            F.max(in_range_or_null("wind_speed")).alias("windiest"),
            *(
                F.sum(in_range_or_null(name)).alias(f"{name}_sum")
                for name in ("precipitation", "humidity")
            ),
            *(
                count(in_range_or_null(name)).alias(f"{name}_count")
                for name in ("precipitation", "humidity")
            ),
        )
    )
    most_frequent_first = when(
        col("condition").isNotNull(), struct(-col("rows"), "condition")
    )
    return by_condition.groupBy(*AREA_HOUR_KEY).agg(
        F.sum("rows").alias("readings"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        try_divide(F.sum("precipitation_sum"), F.sum("precipitation_count")).alias(
            "mean_precipitation"
        ),
        F.max("windiest").alias("max_wind_speed"),
        try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "mean_humidity"
        ),
        F.min(most_frequent_first)["condition"].alias("main_condition"),
    )


def compute_hourly_air_quality(weather: DataFrame) -> DataFrame:
    """Compute the mean air quality index (``hourly_aqi``) and the number of ``readings`` per area and hour."""
    readings = assign_area_hours(weather.filter(in_range("air_quality_index")))
    return readings.groupBy(*AREA_HOUR_KEY).agg(
        avg("air_quality_index").alias("hourly_aqi"), count("*").alias("readings")
    )


def compute_rolling_air_quality(weather: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each area's hourly AQI and its rolling mean and peak over ``hours`` hours, ignoring missing hours."""
    area_window = Window.partitionBy(*AREA_KEY).orderBy(unix_seconds("hour_start"))
    rolling_window = area_window.rangeBetween(-(hours - 1) * HOUR_S, Window.currentRow)
    return compute_hourly_air_quality(weather).select(
        *AREA_HOUR_KEY,
        "hourly_aqi",
        count("*").over(rolling_window).cast("int").alias("hours_covered"),
        avg("hourly_aqi").over(rolling_window).alias("rolling_aqi"),
        F.max("hourly_aqi").over(rolling_window).alias("peak_aqi"),
    )


def with_latest_weather(
    records: DataFrame, weather: DataFrame, max_age_s: int = 1800
) -> DataFrame:
    """As-of join each record's id, device and time to the latest weather reading from any device in its area."""
    records_with_area = with_position(records).select(
        "id", "device_id", "event_time", *area_columns()
    )
    readings = filter_valid_locations(weather.filter(in_range("temperature"))).select(
        "*", *area_columns()
    )
    matched = asof_join(
        records_with_area,
        readings,
        AREA_KEY,
        ["temperature", "weather_condition"],
        max_age_s,
    )
    return matched.select(
        "id",
        "device_id",
        "event_time",
        col("latest.event_time").alias("weather_time"),
        "latest.temperature",
        "latest.weather_condition",
    )


def estimate_thermometer_biases(
    weather: DataFrame, penalty: float = 10.0, tolerance: float = 0.009
) -> DataFrame:
    """Estimate each device's temperature bias relative to other devices in the same areas and hours.

    ``penalty`` regularizes biases towards zero, more strongly for devices with few overlapping readings.
    """
    readings = assign_area_hours(
        weather.filter(in_range("temperature") & col("device_id").isNotNull())
    )
    observations = readings.select(
        "device_id", struct(*AREA_HOUR_KEY), "temperature"
    ).toDF("sensor", "slot", "value")
    return fit_offsets(observations, penalty, tolerance).toDF(
        "device_id", "readings", "bias"
    )
