"""Forecast each area's next-hour air quality from its own history and that of the surrounding region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, exp, floor, lag, lit

from kerbflow.analytics.weather import AREA_HOUR_KEY, compute_hourly_air_quality
from kerbflow.functions.clock import HOUR_S, seconds_between, time_bucket
from kerbflow.functions.geo import AREA_KEY
from kerbflow.functions.values import VALID_RANGES
from kerbflow.models.common import apply_ridge, clamp, fit_ridge, time_of_day_features

# Exponential decay time constant: the weight of an area's last observed hour falls to 1/e after this long.
_LOOKBACK_S = 6 * HOUR_S


def build_examples(weather: DataFrame) -> DataFrame:
    """Return the ``actual_aqi`` label and features from earlier hours for each area and hour with readings."""
    hour = time_bucket("hour_start", HOUR_S)
    area_window = Window.partitionBy(*AREA_KEY).orderBy(hour)
    region_window = Window.partitionBy(
        *(floor(col(name) / 10) for name in AREA_KEY)
    ).orderBy(hour)
    return compute_hourly_air_quality(weather).select(
        *AREA_HOUR_KEY,
        col("hourly_aqi").alias("actual_aqi"),
        lag("hourly_aqi").over(area_window).alias("last_aqi"),
        lag("hour_start").over(area_window).alias("last_hour"),
        avg("hourly_aqi").over(area_window.rangeBetween(-24, -1)).alias("area_day"),
        avg("hourly_aqi")
        .over(area_window.rangeBetween(-7 * 24, -1))
        .alias("area_week"),
        avg("hourly_aqi").over(region_window.rangeBetween(-1, -1)).alias("region_hour"),
    )


def _features() -> list[Column]:
    decay_weight = exp(-seconds_between("last_hour", "hour_start") / _LOOKBACK_S)
    lag_features = [
        decay_weight * value
        for value in (lit(1), col("last_aqi"), *time_of_day_features("last_hour"))
    ]
    rolling_means = [col(name) for name in ("area_day", "area_week", "region_hour")]
    return [
        *time_of_day_features("hour_start"),
        *lag_features,
        *rolling_means,
        *(mean.isNull() for mean in rolling_means),
    ]


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit a ridge regression on the output of ``build_examples`` and save it to ``model_path``."""
    fit_ridge(training_df, _features(), col("actual_aqi"), model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Predict ``forecast_aqi`` for ``build_examples`` rows with the saved model, including areas with no history."""
    forecast = clamp(col("prediction"), *VALID_RANGES["air_quality_index"]).alias(
        "forecast_aqi"
    )
    return apply_ridge(df, _features(), model_path).select(
        *AREA_HOUR_KEY, "actual_aqi", forecast
    )
