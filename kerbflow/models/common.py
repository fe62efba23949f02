"""Shared feature engineering and training utilities for the supervised models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    pmod,
    sin,
    unix_seconds,
)

from kerbflow.functions.clock import DAY_S
from kerbflow.sources.files import write_and_read

# Default train/test split: models are trained on events before this timestamp and scored on the rest.
TRAINING_CUTOFF = datetime(2025, 3, 8, tzinfo=timezone.utc)
# Fits should stop on their convergence tolerance. Reaching this iteration limit is treated as a failure.
HOPELESS_ITERATIONS = 2000


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the MLlib ``features`` vector column, replacing nulls with 0."""
    values = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return array_to_vector(array(*values)).alias("features")


def time_of_day_features(timestamp: Column | str, harmonics: int = 2) -> list[Column]:
    """Encode the time of day as sine and cosine terms so a linear model can fit daily seasonality."""
    angle = pmod(unix_seconds(timestamp), lit(DAY_S)) * (2 * math.pi / DAY_S)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    ]


def build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column, classes: int = 1
) -> DataFrame:
    """Build the ``features`` and ``label`` columns for training.

    If the input is empty, return one all-zero placeholder example per class, which yields a neutral model.
    """
    if df.isEmpty():
        df = df.sparkSession.range(classes)
        features = [lit(0)] * len(features)
        label = col("id")
    return df.select(feature_vector(features), label.cast("double").alias("label"))


def require_convergence(iterations: int) -> None:
    if iterations >= HOPELESS_ITERATIONS:
        raise ArithmeticError(f"the fit has not converged in {iterations} iterations")


def fit_logistic(train_df: DataFrame, family: str, path: str) -> None:
    """Fit a logistic regression on ``build_training_set`` output, check convergence and save the model."""
    model = LogisticRegression(
        family=family, regParam=1e-3, maxIter=HOPELESS_ITERATIONS, tol=1e-4
    ).fit(train_df)
    require_convergence(model.summary.totalIterations)
    model.write().session(train_df.sparkSession).save(path)


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, path: str
) -> None:
    """Fit a ridge regression in one pass over the data and save the model."""
    regression = LinearRegression(solver="normal", regParam=1e-3)
    regression.fit(build_training_set(df, features, label)).write().session(
        df.sparkSession
    ).save(path)


def apply_ridge(df: DataFrame, features: Sequence[Column], path: str) -> DataFrame:
    """Add a ``prediction`` column using the regression model saved at ``path``."""
    model = LinearRegressionModel.read().session(df.sparkSession).load(path)
    return model.transform(df.select("*", feature_vector(features)))


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(float(low))), lit(float(high)))


@dataclass(frozen=True)
class GroupHistory:
    """Mean encoder backed by per-group training sums of ``values``, which are saved with the model.

    Adds ``<name>_rows`` and ``<name>_<value>`` columns, filled with 0 for groups not seen in training.
    """

    name: str
    keys: Sequence[str]
    values: Sequence[str]

    def fit(self, train_df: DataFrame, model_path: str) -> DataFrame:
        """Compute the per-group sums, save them under ``model_path`` and return them."""
        sums = train_df.groupBy(*self.keys).agg(
            *(F.sum(expr).alias(name) for name, expr in self._parts().items())
        )
        return write_and_read(sums, f"{model_path}/{self.name}")

    def add_to_training(self, train_df: DataFrame, sums: DataFrame) -> DataFrame:
        """Add leave-one-out group sums to each training row to avoid target leakage."""
        loo_sums = {name: col(name) - expr for name, expr in self._parts().items()}
        return (
            train_df.join(sums, list(self.keys), "left")
            .withColumns(loo_sums)
            .fillna(0, subset=list(loo_sums))
        )

    def add_to(self, df: DataFrame, model_path: str) -> DataFrame:
        sums = df.sparkSession.read.parquet(f"{model_path}/{self.name}")
        return df.join(sums, list(self.keys), "left").fillna(
            0, subset=list(self._parts())
        )

    def features(self, prior_rows: float) -> list[Column]:
        """Return the shrinkage factor and the group means, smoothed towards 0 with pseudo-count ``prior_rows``."""
        smoothed_count = col(f"{self.name}_rows") + prior_rows
        return [col(name) / smoothed_count for name in self._parts()]

    def _parts(self) -> dict[str, Column]:
        return {f"{self.name}_rows": lit(1)} | {
            f"{self.name}_{value}": col(value) for value in self.values
        }
