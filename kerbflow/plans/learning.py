"""Plans that train each model, save it, and score with the saved model.

Supervised models are trained on data available before ``cutoff`` and scored on the holdout set from ``cutoff`` onward.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.analytics.tracks import get_position_fixes
from kerbflow.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from kerbflow.models import (
    air_quality,
    anomalies,
    driving_styles,
    incident_risk,
    link_time,
    next_speed,
    road_map,
    weather_condition,
)
from kerbflow.models.common import TRAINING_CUTOFF
from kerbflow.sources.files import write_and_read
from kerbflow.sources.tables import read_feed
from kerbflow.workspace import materialize, scratch_folder


def predict_next_speed(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted next-tick speed for each held-out GPS reading."""
    model_path = scratch_folder(spark, "next-speed")
    examples = materialize(next_speed.examples(read_feed(spark, data_dir, GPS)))
    next_speed.train(examples.filter(col("next_time") < cutoff), model_path)
    return next_speed.score(examples.filter(col("event_time") >= cutoff), model_path)


def predict_link_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted travel time for each held-out transition between cameras."""
    model_path = scratch_folder(spark, "link-time")
    examples = materialize(
        link_time.examples(
            *(read_feed(spark, data_dir, feed) for feed in (TRAFFIC, GPS))
        )
    )
    link_time.train(examples.filter(col("arrival_time") < cutoff), model_path)
    return link_time.score(examples.filter(col("start_time") >= cutoff), model_path)


def forecast_air_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and forecast air quality per held-out area and hour; forecasts use only earlier data."""
    model_path = scratch_folder(spark, "air-quality")
    examples = materialize(
        air_quality.build_examples(read_feed(spark, data_dir, WEATHER))
    )
    air_quality.train(examples.filter(col("hour_start") < cutoff), model_path)
    return air_quality.score(examples.filter(col("hour_start") >= cutoff), model_path)


def classify_weather_condition(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return every weather record's reported condition and the condition predicted from its measurements."""
    model_path = scratch_folder(spark, "weather-condition")
    examples = materialize(
        weather_condition.examples(read_feed(spark, data_dir, WEATHER))
    )
    examples = examples.withColumn("held_out", col("event_time") >= cutoff)
    weather_condition.train(examples.filter("NOT held_out"), model_path)
    return weather_condition.score(examples, model_path).select(
        "id", "event_time", "held_out", "reported", "predicted"
    )


def incident_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the incident label and predicted risk score for each held-out tick."""
    model_path = scratch_folder(spark, "incident-risk")
    feed_dfs = (read_feed(spark, data_dir, feed) for feed in (EMERGENCY, GPS, WEATHER))
    examples = materialize(incident_risk.examples(*feed_dfs))
    incident_risk.train(examples.filter(col("event_time") < cutoff), model_path)
    return incident_risk.score(examples.filter(col("event_time") >= cutoff), model_path)


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices with enough readings into four driving styles and return their speed profiles and styles."""
    model_path = scratch_folder(spark, "driving-styles")
    profiles = materialize(
        driving_styles.build_profiles(read_feed(spark, data_dir, GPS))
    )
    driving_styles.train(profiles, model_path)
    return driving_styles.assign_styles(profiles, model_path)


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's multivariate anomaly score over speed, movement and weather, with an explanation."""
    model_path = scratch_folder(spark, "anomalies")
    feed_dfs = (read_feed(spark, data_dir, feed) for feed in (VEHICLE, GPS, WEATHER))
    signals = materialize(anomalies.build_tick_signals(*feed_dfs))
    anomalies.train(signals, model_path)
    return anomalies.score(signals, model_path)


def infer_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store a road network from vehicle tracks, then map-match each position fix to a segment."""
    fixes = materialize(get_position_fixes(read_feed(spark, data_dir, VEHICLE)))
    segments = write_and_read(
        road_map.learn_segments(fixes), scratch_folder(spark, "road-segments")
    )
    return road_map.match_positions(fixes, segments)
