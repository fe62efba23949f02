"""Cluster devices into driving styles based on their speed profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
    struct,
)

from kerbflow.analytics.ticks import get_speed_readings
from kerbflow.functions.values import SPEED_LIMIT, STOP_SPEED_THRESHOLD
from kerbflow.models.common import (
    HOPELESS_ITERATIONS,
    feature_vector,
    require_convergence,
)

FEATURES = ("mean_speed", "speed_spread", "stopped_share", "fast_share")

_MODEL_SCHEMA = (
    "style_no int, centre array<double>, means array<double>, deviations array<double>"
)
# A feature with a smaller standard deviation is constant apart from floating-point error.
_MIN_STDDEV = 1e-12


def build_profiles(gps: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute ``FEATURES`` for each device with at least ``min_readings`` speed readings."""
    speed = col("speed")
    return (
        get_speed_readings(gps)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            avg(speed).alias("mean_speed"),
            stddev_pop(speed).alias("speed_spread"),
            avg((speed < STOP_SPEED_THRESHOLD).cast("int")).alias("stopped_share"),
            avg((speed > SPEED_LIMIT).cast("int")).alias("fast_share"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def _standardise(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]


def train(
    profiles: DataFrame, model_path: str, num_styles: int = 4, seed: int = 1
) -> None:
    """Fit k-means on ``build_profiles`` output and save one row per style with its centroid and scaling parameters."""
    moments = (
        array(*(coalesce(agg_fn(name), lit(0.0)) for name in FEATURES))
        for agg_fn in (avg, stddev_pop)
    )
    device_count, means, stddevs = profiles.agg(count("*"), *moments).first()
    centroids = [[0.0] * len(FEATURES)]
    if device_count:
        train_df = profiles.select(feature_vector(_standardise(means, stddevs)))
        model = KMeans(k=num_styles, seed=seed, maxIter=HOPELESS_ITERATIONS).fit(
            train_df
        )
        require_convergence(model.summary.numIter)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # Sort the centroids so that styles are numbered by ascending mean speed.
    model_df = profiles.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(sorted(centroids))).alias("style_no", "centre"),
        lit(means).alias("means"),
        lit(stddevs).alias("deviations"),
    )
    model_df.write.parquet(model_path)


def assign_styles(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add the ``style_no`` of the nearest saved centroid to each profile, including devices not seen in training."""
    candidates = []
    for style in (
        profiles.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path).collect()
    ):
        scaled_features = _standardise(style.means, style.deviations)
        sq_distance = sum(
            F.pow(value - centre, 2)
            for value, centre in zip(scaled_features, style.centre)
        )
        candidates.append(
            struct(sq_distance.alias("distance"), lit(style.style_no).alias("style_no"))
        )
    return profiles.withColumn("style_no", array_min(array(*candidates))["style_no"])
