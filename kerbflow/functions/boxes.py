"""3D grid indexing and bounding boxes over the ``x``, ``y`` and ``z`` columns added by ``with_cartesian``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, sqrt

from kerbflow.functions.geo import AXES

# Padding for bounds used only for pruning, so that rounding errors never drop a matching pair.
TOLERANCE_M = 1e-3


def cube_index(side_m: Column | float, shift_m: float = 0.0) -> Column:
    """Return the grid cube containing ``x``, ``y`` and ``z`` as an array of three indexes."""
    return array(*(floor((col(axis) + shift_m) / side_m) for axis in AXES))


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's 3D bounding box and row count (``size``)."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in AXES]
    return [*lower_bounds, *upper_bounds, count("*").alias("size")]


def norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))
