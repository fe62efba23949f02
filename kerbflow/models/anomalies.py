"""Multivariate anomaly detection for each tick's sensor readings.

A tick is described by signals that are small when its sensors agree with each other and with nearby
devices. The model is a robust Gaussian fitted to those signals, and the score is a Mahalanobis distance.
Many devices lack some sensors, so a tick is scored against the marginal distribution of its non-null signals.
"""

from __future__ import annotations

import json
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    when,
)

from kerbflow.analytics.ticks import filter_valid_tick_keys
from kerbflow.analytics.tracks import TRIP_GAP_S, get_position_fixes, with_legs
from kerbflow.analytics.weather import AREA_HOUR_KEY
from kerbflow.feeds import TICK_KEY
from kerbflow.functions.clock import hour_start
from kerbflow.functions.geo import area_columns, with_position
from kerbflow.functions.values import WEATHER_MEASURES, in_range_or_null, in_range
from kerbflow.models.common import clamp
from kerbflow.operators.grouping import union_by_name
from kerbflow.sources.files import Folder
from kerbflow.workspace import materialize

SIGNALS = ("speed", "speed_gap", "movement", *WEATHER_MEASURES)

# Score penalty for each reading outside its sensor's valid range. A typical tick scores about 1.
FAULT_SCORE = 25.0

_MODEL_FILE = "gaussian.json"
_SIGNAL_PAIRS = list(combinations_with_replacement(range(len(SIGNALS)), 2))
# Standard deviations between the 5th and the 95th percentile of a normal distribution.
_CENTRAL_RANGE_SIGMAS = 3.29
_MIN_SCALE = 0.05
_MIN_EIGENVALUE = 0.05
_TRAINING_CLIP = 4


def build_tick_signals(
    vehicles: DataFrame, gps: DataFrame, weather: DataFrame
) -> DataFrame:
    """Combine the three feeds into one row per tick, with its ``SIGNALS`` and ``faults`` count.

    ``speed_gap`` is speedometer speed minus GPS speed, and ``movement`` compares position-derived speed with
    reported speed. Each weather signal is the reading's deviation from the median for its area and hour.
    """

    def validate_measure(measure: str, name: str) -> list[Column]:
        return [
            in_range_or_null(measure).alias(name),
            (~in_range(measure)).alias(f"bad_{name}"),
        ]

    readings = with_position(filter_valid_tick_keys(weather)).select(
        *TICK_KEY,
        *area_columns(),
        hour_start("event_time").alias("hour_start"),
        *(
            column
            for name in WEATHER_MEASURES
            for column in validate_measure(name, name)
        ),
    )
    median_exprs = (
        percentile_approx(name, 0.5, 200).alias(f"usual_{name}")
        for name in WEATHER_MEASURES
    )
    medians = materialize(readings.groupBy(*AREA_HOUR_KEY).agg(*median_exprs))
    deviations = readings.join(medians, list(AREA_HOUR_KEY), "left").withColumns(
        {name: col(name) - col(f"usual_{name}") for name in WEATHER_MEASURES}
    )
    legs = with_legs(get_position_fixes(vehicles)).filter(col("leg_s") <= TRIP_GAP_S)
    records = union_by_name(
        [
            filter_valid_tick_keys(vehicles).select(
                *TICK_KEY, *validate_measure("speed", "wheel")
            ),
            filter_valid_tick_keys(gps).select(
                *TICK_KEY, *validate_measure("speed", "receiver")
            ),
            legs.select(*TICK_KEY, (col("leg_m") / col("leg_s")).alias("implied")),
            deviations.drop(*medians.columns),
        ]
    )
    ticks = records.groupBy(*TICK_KEY).agg(
        *(F.max(name).alias(name) for name in records.columns if name not in TICK_KEY)
    )

    speed = coalesce("wheel", "receiver")
    fault_count = sum(
        coalesce(col(name).cast("int"), lit(0))
        for name in ticks.columns
        if name.startswith("bad_")
    )
    return ticks.select(
        *TICK_KEY,
        speed.alias("speed"),
        (col("wheel") - col("receiver")).alias("speed_gap"),
        asinh((col("implied") - speed) / 10).alias("movement"),
        *WEATHER_MEASURES,
        fault_count.alias("faults"),
    )


def _standardise(centres: list[float], scales: list[float]) -> dict[str, Column]:
    return {
        name: (col(name) - centre) / scale
        for name, centre, scale in zip(SIGNALS, centres, scales)
    }


def train(signals: DataFrame, model_path: str) -> None:
    """Estimate the centre, scale and covariance of ``build_tick_signals`` output and save them under ``model_path``.

    Percentiles and clipping keep outliers in the training data from inflating the scale and covariance.
    """
    percentiles = signals.agg(
        *(percentile_approx(name, [0.05, 0.5, 0.95]) for name in SIGNALS)
    ).first()
    p05, centres, p95 = np.array([values or [0.0] * 3 for values in percentiles]).T
    centres, scales = (
        centres.tolist(),
        np.maximum((p95 - p05) / _CENTRAL_RANGE_SIGMAS, _MIN_SCALE).tolist(),
    )

    clipped = signals.withColumns(
        {
            name: when(value.isNotNull(), clamp(value, -_TRAINING_CLIP, _TRAINING_CLIP))
            for name, value in _standardise(centres, scales).items()
        }
    )
    products = clipped.selectExpr(
        *(f"avg({SIGNALS[i]} * {SIGNALS[j]})" for i, j in _SIGNAL_PAIRS)
    ).first()
    covariance = np.eye(len(SIGNALS))
    for (i, j), product in zip(_SIGNAL_PAIRS, products):
        if product is not None:
            covariance[i, j] = covariance[j, i] = product
    # Floor the eigenvalues: each pair is averaged over different ticks, so the matrix may not be positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    covariance = (
        eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE) @ eigenvectors.T
    )
    gaussian = {
        "signals": SIGNALS,
        "centres": centres,
        "scales": scales,
        "covariance": covariance.tolist(),
    }
    Folder(signals.sparkSession, model_path).publish_text(
        _MODEL_FILE, json.dumps(gaussian)
    )


def _pair_weights(covariance: np.ndarray, signal_mask: int) -> list[float]:
    """Return each pairwise product's weight in the mean squared distance over the signals in ``signal_mask``."""
    indices = [i for i in range(len(SIGNALS)) if signal_mask >> i & 1]
    precision = np.zeros_like(covariance)
    if indices:
        block = np.ix_(indices, indices)
        precision[block] = np.linalg.inv(covariance[block]) / len(indices)
    return [float(precision[i, j] * (1 if i == j else 2)) for i, j in _SIGNAL_PAIRS]


def score(signals: DataFrame, model_path: str) -> DataFrame:
    """Return each tick's ``anomaly_score``, non-null ``signals`` count, ``faults`` count and ``main_cause``."""
    spark = signals.sparkSession
    gaussian = json.loads(Folder(spark, model_path).read_text(_MODEL_FILE))
    covariance = np.array(gaussian["covariance"])
    weights = [_pair_weights(covariance, mask) for mask in range(2 ** len(SIGNALS))]
    weights = from_json(lit(json.dumps(weights)), "array<array<double>>")

    signal_mask = sum(
        col(name).isNotNull().cast("int") * (1 << bit)
        for bit, name in enumerate(SIGNALS)
    )
    standardised = signals.withColumns(
        _standardise(gaussian["centres"], gaussian["scales"]) | {"present": signal_mask}
    )
    # One row per subset of signals: always 256 rows, regardless of the input size.
    marginals = spark.range(1, numPartitions=1).select(
        posexplode(weights).alias("present", "weights")
    )
    joined = standardised.fillna(0.0, subset=list(SIGNALS)).join(
        broadcast(marginals), "present"
    )

    sq_distance = expr(
        " + ".join(
            f"weights[{n}] * {SIGNALS[i]} * {SIGNALS[j]}"
            for n, (i, j) in enumerate(_SIGNAL_PAIRS)
        )
    )
    top_signal = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    cause = when(col("faults") > 0, "sensor_fault").when(
        col("present") > 0, top_signal["name"]
    )
    return joined.select(
        *TICK_KEY,
        (sqrt(F.abs(sq_distance)) + col("faults") * FAULT_SCORE).alias("anomaly_score"),
        bit_count("present").alias("signals"),
        "faults",
        cause.alias("main_cause"),
    )
