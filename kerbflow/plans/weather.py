"""Analytics on the landed weather and air quality readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import weather
from kerbflow.feeds import VEHICLE, WEATHER
from kerbflow.plans import sql_parts as sql
from kerbflow.sources.tables import read_feed

AREA_HOUR_READINGS_SQL = f"""
SELECT DISTINCT *, {sql.slot_start(3600)} AS hour_start FROM {sql.with_valid_position('weather_data')}
WHERE event_time IS NOT NULL
"""


def weather_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mobile sensor readings into an hourly weather grid."""
    return weather.build_hourly_grid(read_feed(spark, data_dir, WEATHER))


WEATHER_GRID_HOURLY_SQL = f"""
SELECT area_lat, area_lon, hour_start, count(*) AS readings,
       min(temperature) FILTER (temperature BETWEEN -5 AND 34) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -5 AND 34) AS max_temperature,
       avg(precipitation) FILTER (precipitation BETWEEN 0 AND 25) AS mean_precipitation,
       max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 100) AS max_wind_speed,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
       first(label ORDER BY votes DESC, label) AS main_condition
FROM (
    SELECT *, count(label) OVER (PARTITION BY area_lat, area_lon, hour_start, label) AS votes
    FROM (SELECT *, {sql.normalise_label('weather_condition')} AS label FROM ({AREA_HOUR_READINGS_SQL}))
) GROUP BY area_lat, area_lon, hour_start
"""


def air_quality_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's hourly mean air quality index and its rolling 24-hour statistics."""
    return weather.compute_rolling_air_quality(read_feed(spark, data_dir, WEATHER))


AIR_QUALITY_ROLLING_DAY_SQL = f"""
WITH hourly AS (
    SELECT area_lat, area_lon, hour_start, avg(air_quality_index) AS hourly_aqi
    FROM ({AREA_HOUR_READINGS_SQL}) WHERE air_quality_index BETWEEN 0 AND 500 GROUP BY ALL
)
SELECT present.*, count(*)::INT AS hours_covered, avg(past.hourly_aqi) AS rolling_aqi,
       max(past.hourly_aqi) AS peak_aqi
FROM hourly AS present JOIN hourly AS past USING (area_lat, area_lon)
WHERE {sql.seconds('past.hour_start', 'present.hour_start')} BETWEEN 0 AND 23 * 3600 GROUP BY ALL
"""


def attach_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vehicle record to its area's latest weather reading from the prior 30 minutes, if any."""
    return weather.with_latest_weather(
        read_feed(spark, data_dir, VEHICLE), read_feed(spark, data_dir, WEATHER)
    )


ATTACH_LATEST_WEATHER_SQL = f"""
WITH records AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM vehicle_data),
matches AS (
    SELECT row_no, w.event_time AS weather_time, temperature, weather_condition
    FROM {sql.with_valid_position('records')} AS v JOIN {sql.with_valid_position('weather_data')} AS w USING (area_lat, area_lon)
    WHERE temperature BETWEEN -5 AND 34 AND {sql.seconds('w.event_time', 'v.event_time')} BETWEEN 0 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY w.event_time DESC, temperature DESC, weather_condition DESC NULLS LAST
    ) = 1
)
SELECT id, device_id, event_time, weather_time, temperature, weather_condition
FROM records LEFT JOIN matches USING (row_no)
"""


def calibrate_temperature_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mobile temperature sensor's bias relative to other devices in the same area and hour."""
    return weather.estimate_thermometer_biases(read_feed(spark, data_dir, WEATHER))
