"""As-of join: match each row to the latest row of another table within a time tolerance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions.clock import follows_within, time_bucket
from kerbflow.operators.grouping import union_by_name
from kerbflow.operators.sequences import slice_seconds
from kerbflow.operators.skew import SALT, salt_hot_groups

# Time slices are sized so that a reading is carried forward into at most this many later slices.
_MAX_CARRY_FORWARDS = 30


def asof_join(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_age_s: int,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Add a ``latest`` struct with ``event_time`` and ``columns`` from the key's latest reading at or before each row.

    ``latest`` is null if there is no reading within ``max_age_s``, or if the row has a null timestamp or join key.
    Ties between readings with the same timestamp are broken by the greatest ``columns`` values.

    Instead of joining rows to readings, both sides are unioned, partitioned by key and time slice, sorted
    and forward-filled. Each slice is seeded with the latest reading from the preceding slices.
    """
    slice_keys = [*keys, "_slice"]
    slice_width_s = max(slice_seconds(df), math.ceil(max_age_s / _MAX_CARRY_FORWARDS))
    event_slice = time_bucket("event_time", slice_width_s)
    readings = readings.dropna(subset=[*keys, "event_time"]).withColumn(
        "_slice", event_slice
    )
    readings = readings.groupBy(*slice_keys, "event_time").agg(
        F.max(struct("event_time", *columns)).alias("latest")
    )
    later_slices = sequence(
        col("_slice") + 1, col("_slice") + math.ceil(max_age_s / slice_width_s)
    )
    carryover = readings.groupBy(*slice_keys).agg(F.max("latest").alias("latest"))
    carryover = carryover.select(
        *keys, explode(later_slices).alias("_slice"), "latest.event_time", "latest"
    )

    # Rows with a null timestamp or join key cannot match, so hash them to arbitrary slices to avoid null-key skew.
    is_matchable = col("event_time").isNotNull()
    for key in keys:
        is_matchable &= col(key).isNotNull()
    hashed_slice = xxhash64(*df.columns, spark_partition_id()) % 65_536
    probes = df.withColumn(
        "_slice", when(is_matchable, event_slice).otherwise(hashed_slice)
    )
    probes, targets = salt_hot_groups(
        probes,
        readings.unionByName(carryover),
        slice_keys,
        rows_per_task,
        pairwise=False,
    )

    combined = union_by_name(
        [
            probes.withColumn("_probe", lit(True)),
            targets.withColumn("_probe", lit(False)),
        ]
    )
    slice_window = Window.partitionBy(*slice_keys, SALT).orderBy("event_time", "_probe")
    fill_window = slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = combined.withColumn(
        "latest", last("latest", ignorenulls=True).over(fill_window)
    ).filter("_probe")
    is_recent = follows_within("latest.event_time", "event_time", max_age_s)
    return matched.select(*df.columns, when(is_recent, col("latest")).alias("latest"))
