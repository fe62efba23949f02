"""Least-squares offset estimation for sensors that measure the same quantity at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbflow.operators.skew import join_aggregate
from kerbflow.workspace import IterationState, materialize

_MAX_ITERATIONS = 1000


def fit_offsets(readings: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Return ``sensor``, ``readings`` and the fitted ``offset`` from rows of ``sensor``, ``slot`` and ``value``.

    Models a value as its slot's level plus its sensor's offset, and minimises the squared residuals
    plus ``penalty`` times the squared offsets. Eliminating the levels leaves a sparse system in the
    offsets, solved by conjugate gradients with a diagonal preconditioner. Each matrix row sums to
    ``penalty``, so the error of any offset is at most the maximum residual divided by ``penalty``.

    All joins are sort-merge joins: the tables grow with the readings, and a broadcast would collect them every iteration.
    """
    sensor_slots = readings.groupBy("sensor", "slot").agg(
        count("*").alias("n"), F.sum("value").alias("total")
    )
    sensor_slots = materialize(sensor_slots)
    n = col("n")
    slots = sensor_slots.groupBy("slot").agg(
        F.sum(n).alias("slot_n"), (F.sum("total") / F.sum(n)).alias("level")
    )
    sensors = (
        join_aggregate(sensor_slots, slots.hint("merge"), ["slot"])
        .groupBy("sensor")
        .agg(
            F.sum(n).alias("readings"),
            (penalty + F.sum(n * (1 - n / col("slot_n")))).alias("diagonal"),
            F.sum(col("total") - n * col("level")).alias("residual"),
        )
    )
    state = IterationState(readings.sparkSession)
    sensors = state.save(
        sensors.withColumns(dict.fromkeys(("offset", "direction", "effect"), lit(0.0)))
    )

    preconditioned = col("residual") / col("diagonal")
    previous_rho = alpha = None
    for _ in range(_MAX_ITERATIONS):
        # Multiply the system matrix by the preconditioned residual: each sensor's own term minus its slot-level terms.
        joined = sensor_slots.join(
            sensors.select("sensor", preconditioned.alias("guess")).hint("merge"),
            "sensor",
        )
        levels = joined.groupBy("slot").agg(
            (F.sum(n * col("guess")) / F.sum(n)).alias("level")
        )
        with_levels = join_aggregate(sensor_slots, levels.hint("merge"), ["slot"])
        slot_terms = with_levels.groupBy("sensor").agg(
            F.sum(n * col("level")).alias("absorbed")
        )
        matvec = (col("readings") + penalty) * preconditioned - col("absorbed")
        sensors = sensors.join(slot_terms.hint("merge"), "sensor")
        sensors = state.save(sensors.withColumn("response", matvec).drop("absorbed"))

        residual = col("residual")
        response = col("response")
        max_trial_residual, rho, curvature = sensors.agg(
            F.max(F.abs(residual - response)),
            F.sum(preconditioned * residual),
            F.sum(preconditioned * response),
        ).first()
        if rho is None or max_trial_residual <= penalty * tolerance:
            return sensors.select(
                "sensor", "readings", (col("offset") + preconditioned).alias("offset")
            )

        # The Chronopoulos-Gear recurrences need only the single global aggregation above.
        beta = rho / previous_rho if alpha else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        previous_rho = rho
        direction = preconditioned + beta * col("direction")
        direction_matvec = col("response") + beta * col("effect")
        sensors = sensors.withColumns(
            {
                "direction": direction,
                "effect": direction_matvec,
                "offset": col("offset") + alpha * direction,
                "residual": col("residual") - alpha * direction_matvec,
            }
        )
    raise ArithmeticError(f"the offsets did not converge in {_MAX_ITERATIONS} steps")
