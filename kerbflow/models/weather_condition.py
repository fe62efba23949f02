"""Classify a record's weather condition from its five measurements."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, sqrt, when

from kerbflow.functions.values import (
    ALLOWED_VALUES,
    WEATHER_MEASURES,
    in_range_or_null,
    normalize_label,
)
from kerbflow.models.common import feature_vector, fit_logistic, build_training_set

CONDITIONS = [name.lower() for name in ALLOWED_VALUES["weather_condition"]]


def examples(weather: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped records with their in-range measurements and ``reported`` condition."""
    condition = normalize_label("weather_condition")
    return (
        weather.filter(col("event_time").isNotNull())
        .distinct()
        .select(
            "id",
            "event_time",
            when(condition.isin(CONDITIONS), condition).alias("reported"),
            *(in_range_or_null(name).alias(name) for name in WEATHER_MEASURES),
        )
    )


def _features() -> list[Column]:
    measures = [col(name) for name in WEATHER_MEASURES]
    precipitation = col("precipitation")
    return [
        *measures,
        *(measure.isNull() for measure in measures),
        sqrt(precipitation),
        precipitation > 0,
    ]


def train(train_df: DataFrame, model_path: str) -> None:
    """Train on the ``examples`` rows that have a reported condition, and save the model."""
    label = array_position(lit(CONDITIONS), col("reported")) - 1
    training_set = build_training_set(
        train_df.dropna(subset=["reported"]), _features(), label, len(CONDITIONS)
    )
    fit_logistic(training_set, "multinomial", model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` output with the saved model, adding the ``predicted`` condition."""
    classifier = (
        LogisticRegressionModel.read().session(df.sparkSession).load(model_path)
    )
    scored = classifier.transform(df.select("*", feature_vector(_features())))
    return scored.select(
        *df.columns, lit(CONDITIONS)[col("prediction").cast("int")].alias("predicted")
    )
