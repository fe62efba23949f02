"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans import (
    cameras,
    decoding,
    fleet,
    health,
    incidents,
    journeys,
    lake,
    landing,
    learning,
    live,
    publishing,
    replication,
    ticks,
    tracks,
    weather,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(landing, decoding, replication, publishing, lake, health),
    *(journeys, ticks, tracks, cameras, incidents, weather, fleet, live, learning),
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
