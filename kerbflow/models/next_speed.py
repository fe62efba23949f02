"""Predict a vehicle's speed at its next tick from its last three GPS readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from kerbflow.analytics.ticks import get_speed_readings
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import follows_within, seconds_between
from kerbflow.functions.values import VALID_RANGES, STOP_SPEED_THRESHOLD
from kerbflow.models.common import apply_ridge, clamp, fit_ridge
from kerbflow.operators.sequences import with_neighbours

_MAX_TICK_GAP_S = 120
# Minimum tick interval of a single device. Shorter gaps mean that multiple devices share an id.
_MIN_TICK_GAP_S = 30


def examples(gps: DataFrame) -> DataFrame:
    """Return readings followed by another within ``_MAX_TICK_GAP_S``, with ``next_speed`` and ``next_time``."""
    offsets = {"next": 1, "last": -1, "earlier": -2}
    readings = with_neighbours(
        get_speed_readings(gps), ["device_id"], ["event_time", "speed"], offsets
    )

    def speed_change_since(lag_name: str, max_gap_s: int) -> Column:
        is_recent = follows_within(f"{lag_name}.event_time", "event_time", max_gap_s)
        return when(is_recent, col("speed") - col(f"{lag_name}.speed")).alias(
            f"{lag_name}_change"
        )

    return readings.filter(
        follows_within("event_time", "next.event_time", _MAX_TICK_GAP_S)
    ).select(
        *TICK_KEY,
        "speed",
        col("next.speed").alias("next_speed"),
        col("next.event_time").alias("next_time"),
        speed_change_since("last", _MAX_TICK_GAP_S),
        speed_change_since("earlier", 2 * _MAX_TICK_GAP_S),
        (
            seconds_between("earlier.event_time", "event_time") < 2 * _MIN_TICK_GAP_S
        ).alias("shared_id"),
    )


def _features() -> list[Column]:
    """Return speed and speed-change features, with interaction terms for stopped vehicles and shared ids."""
    speed = col("speed")
    speed_features = [speed, col("last_change"), col("earlier_change")]
    speed_features += [F.abs(change) for change in speed_features[1:]]
    flags = [(speed < STOP_SPEED_THRESHOLD).cast("int"), col("shared_id").cast("int")]
    return [
        *speed_features,
        *flags,
        sqrt(speed),
        *(flag * feature for flag in flags for feature in speed_features),
    ]


def train(train_df: DataFrame, model_path: str) -> None:
    """Train on ``examples`` output to predict the change in speed, and save the model."""
    fit_ridge(train_df, _features(), col("next_speed") - col("speed"), model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` output with the saved model, returning ``predicted_speed``."""
    predicted = clamp(col("speed") + col("prediction"), *VALID_RANGES["speed"]).alias(
        "predicted_speed"
    )
    return apply_ridge(df, _features(), model_path).select(
        *TICK_KEY, "speed", "next_speed", predicted
    )
