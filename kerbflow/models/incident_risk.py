"""Predict the probability that a tick reports an incident from its speed, weather, location and time of day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.geo import cell_columns, with_position
from kerbflow.functions.values import (
    STOP_SPEED_THRESHOLD,
    in_range_or_null,
    normalize_label,
)
from kerbflow.models.common import (
    GroupHistory,
    feature_vector,
    fit_logistic,
    time_of_day_features,
    build_training_set,
)
from kerbflow.operators.grouping import union_by_name

_MEASURES = ("precipitation", "wind_speed", "humidity")
_CELL_HISTORY = GroupHistory("place", ["cell"], ["incidents"])


def examples(emergencies: DataFrame, gps: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example per emergency feed tick, with the ``is_incident`` label and that tick's sensor readings."""
    cell_lat, cell_lon = cell_columns()
    labelled = with_position(
        emergencies.filter(col("incident_type").isNotNull())
    ).select(
        *TICK_KEY,
        (normalize_label("incident_type") != "none").alias("is_incident"),
        (cell_lat * 100_000 + cell_lon).alias("cell"),
    )
    records = union_by_name(
        [
            labelled,
            gps.select(*TICK_KEY, in_range_or_null("speed").alias("speed")),
            weather.select(
                *TICK_KEY, *(in_range_or_null(name).alias(name) for name in _MEASURES)
            ),
        ]
    )
    ticks = (
        filter_valid_tick_keys(records)
        .groupBy(*TICK_KEY)
        .agg(*(F.max(c).alias(c) for c in records.columns if c not in TICK_KEY))
    )
    return ticks.dropna(subset=["is_incident"]).withColumn(
        "incidents", col("is_incident").cast("int")
    )


def _features() -> list[Column]:
    speed = col("speed")
    measures = [col(name) for name in _MEASURES]
    speed_features = [speed, sqrt(speed), speed < STOP_SPEED_THRESHOLD, speed.isNull()]
    weather_features = [
        *measures,
        *(measure.isNull() for measure in measures),
        sqrt("precipitation"),
    ]
    return [
        *speed_features,
        *weather_features,
        *time_of_day_features("event_time"),
        *_CELL_HISTORY.features(prior_rows=50),
    ]


def train(train_df: DataFrame, model_path: str) -> None:
    """Train on ``examples`` output and save the per-cell incident history and the classifier under ``model_path``."""
    df = _CELL_HISTORY.add_to_training(
        train_df, _CELL_HISTORY.fit(train_df, model_path)
    )
    fit_logistic(
        build_training_set(df, _features(), col("is_incident"), classes=2),
        "binomial",
        f"{model_path}/regression",
    )


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` output with the saved model, returning the incident probability as ``risk``."""
    classifier = (
        LogisticRegressionModel.read()
        .session(df.sparkSession)
        .load(f"{model_path}/regression")
    )
    scored = classifier.transform(
        _CELL_HISTORY.add_to(df, model_path).select("*", feature_vector(_features()))
    )
    return scored.select(
        *TICK_KEY, "is_incident", vector_to_array(col("probability"))[1].alias("risk")
    )
