"""Predict a vehicle's travel time between consecutive cameras.

Log travel time is regressed on the vehicle's speed and on training aggregates for the camera link and
the device. Exponentiating the prediction estimates the median, which minimises absolute error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, log, log1p

from kerbflow.analytics.cameras import LINK_COLUMNS, get_camera_transitions
from kerbflow.analytics.ticks import get_speed_readings
from kerbflow.functions.values import STOP_SPEED_THRESHOLD
from kerbflow.models.common import (
    GroupHistory,
    apply_ridge,
    fit_ridge,
    time_of_day_features,
)
from kerbflow.workspace import run_concurrently

_HISTORIES = (
    GroupHistory("link", LINK_COLUMNS, ["log_time", "log_speed"]),
    GroupHistory("device", ["device_id"], ["log_time", "log_speed"]),
)


def examples(traffic: DataFrame, gps: DataFrame) -> DataFrame:
    """Return all camera transitions, with the GPS speed at their start time where available."""
    speeds = get_speed_readings(gps).withColumnRenamed("event_time", "start_time")
    log_columns = {
        "log_time": log("travel_s"),
        "log_speed": log1p(coalesce("speed", lit(0.0))),
    }
    return (
        get_camera_transitions(traffic)
        .join(speeds, ["device_id", "start_time"], "left")
        .withColumns(log_columns)
    )


def _features() -> list[Column]:
    speed = col("speed")
    base_features = [
        speed,
        col("log_speed"),
        speed.isNull(),
        speed < STOP_SPEED_THRESHOLD,
        *time_of_day_features("start_time"),
    ]
    return base_features + [
        feature for history in _HISTORIES for feature in history.features(prior_rows=1)
    ]


def train(train_df: DataFrame, model_path: str) -> None:
    """Train on ``examples`` output and save the group histories and the regression under ``model_path``."""
    history_sums = run_concurrently(
        train_df.sparkSession,
        lambda history: history.fit(train_df, model_path),
        _HISTORIES,
    )
    df = train_df
    for history, sums in zip(_HISTORIES, history_sums):
        df = history.add_to_training(df, sums)
    fit_ridge(df, _features(), col("log_time"), f"{model_path}/regression")


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` output with the saved model, returning ``predicted_s`` even for links not seen in training."""
    for history in _HISTORIES:
        df = history.add_to(df, model_path)
    predicted = exp("prediction").alias("predicted_s")
    scored = apply_ridge(df, _features(), f"{model_path}/regression")
    return scored.select(
        "device_id", "start_time", *LINK_COLUMNS, "travel_s", predicted
    )
