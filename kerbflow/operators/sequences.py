"""Order-dependent operations per key: lag and lead, runs, sessionisation and running totals.

A window partitioned by the key alone would sort all rows of a hot key in one task. These operators split
each key's rows into slices, process each slice separately, and then reconcile only the slice boundaries.
The results are exact and do not depend on the slice width.

Unless stated otherwise, ``event_time`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from kerbflow.functions.clock import (
    DAY_S,
    MICROS_PER_SECOND,
    follows_within,
    time_bucket,
)

SLICE_SETTING = "spark.kerbflow.sliceSeconds"
_MAX_SLICE_S = 900

Aggregate = Callable[[Column], Column]


def slice_seconds(df: DataFrame) -> int:
    """Return the configured slice width, or a default that shrinks as the shuffle partition count grows.

    By default, a slice of a key with a third of one day's rows is no larger than an average partition.
    """
    conf = df.sparkSession.conf
    target_width_s = 3 * DAY_S // int(conf.get("spark.sql.shuffle.partitions"))
    return int(
        conf.get(SLICE_SETTING, None) or max(1, min(target_width_s, _MAX_SLICE_S))
    )


def time_slice(df: DataFrame, time_col: str = "event_time") -> Column:
    """Return the time slice that contains each row."""
    return time_bucket(time_col, slice_seconds(df))


def sequence_block(sequence_col: str, bits: int) -> Column:
    """Return the block of ``2 ** bits`` consecutive numbers that contains each row's sequence number."""
    # Keep this non-nullable: Spark pushes join-key null checks into only some plan branches, preventing shuffle reuse.
    return coalesce(shiftright(sequence_col, bits), lit(0))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add, for each of ``offsets``, a struct of ``columns`` from the row at that offset within the key.

    ``{"previous": -1, "next": 1}`` adds the rows before and after in time, or null where there is none.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    slice_window = Window.partitionBy(*keys, time_slice(df)).orderBy("event_time")
    key_window = Window.partitionBy(*keys).orderBy("event_time")
    neighbours = {
        name: lead(struct(*columns), offset) for name, offset in offsets.items()
    }

    is_boundary = (
        lag("event_time", max_offset).over(slice_window).isNull()
        | lead("event_time", max_offset).over(slice_window).isNull()
    )
    sliced = df.withColumns(
        {"_at_edge": is_boundary}
        | {name: n.over(slice_window) for name, n in neighbours.items()}
    )
    # A neighbour in another slice is itself a boundary row, so only boundary rows need the per-key window.
    boundary_rows = sliced.filter("_at_edge").withColumns(
        {
            name: coalesce(name, neighbour.over(key_window))
            for name, neighbour in neighbours.items()
        }
    )
    return sliced.filter("NOT _at_edge").unionByName(boundary_rows).drop("_at_edge")


@dataclass(frozen=True)
class RunRule:
    """Defines how consecutive rows of a key are grouped into runs, and how each run is aggregated.

    state: columns that are constant throughout a run.
    max_gap_s: the maximum gap between consecutive rows of a run, or None for no limit.
    totals: columns to aggregate over the run, each with ``F.sum``, ``F.min`` or ``F.max``.
    ends: columns to report from the first and last row, as ``start_<column>`` and ``end_<column>``.
    step: a function of the ``ends`` columns of one row followed by those of the next; summed as ``steps``.
    ahead: ``state`` columns to also report from the next run, as ``next_<column>``.
    """

    keys: Sequence[str]
    state: Sequence[str] = ()
    max_gap_s: int | None = None
    totals: Mapping[str, Aggregate] = field(default_factory=dict)
    ends: Sequence[str] = ()
    step: Callable[..., Column] | None = None
    ahead: Sequence[str] = ()


def find_runs(df: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per maximal run of consecutive rows (gaps and islands).

    In addition to the rule's outputs, each run has ``start_time``, ``end_time``, ``length``, ``is_first``
    (true for the key's first run) and ``next_time`` (the next run's start, or null for the last run).
    """
    endpoint_columns = dict.fromkeys(("start_time", "end_time"), col("event_time"))
    endpoint_columns |= {
        f"{prefix}_{name}": col(name)
        for name in rule.ends
        for prefix in ("start", "end")
    }
    return merge_spans(
        df.withColumns(endpoint_columns | {"length": lit(1), "steps": lit(0.0)}), rule
    )


def merge_spans(spans: DataFrame, rule: RunRule) -> DataFrame:
    """Like ``find_runs``, but for partial runs that already have ``start_time``, ``end_time`` and ``length``."""
    dtypes = dict(spans.dtypes)
    defaults = {f"next_{name}": lit(None).cast(dtypes[name]) for name in rule.ahead}
    defaults |= {"next_time": lit(None).cast("timestamp"), "is_first": lit(True)}
    sliced = spans.withColumns(defaults | {"_slice": time_slice(spans, "start_time")})
    partial_runs = merge_adjacent_runs(sliced, rule, within=["_slice"])
    # Interior runs are complete and stay partitioned by slice; boundary runs are merged in one group per key.
    partial_runs = partial_runs.withColumn(
        "_slice", when(~is_boundary_run(), col("_slice"))
    )
    return merge_adjacent_runs(partial_runs, rule, within=["_slice"]).drop("_slice")


def is_boundary_run() -> Column:
    """Return whether a run is the first or last in its time range, and so may continue beyond it."""
    return expr("is_first OR next_time IS NULL")


def merge_adjacent_runs(
    partial_runs: DataFrame, rule: RunRule, within: Sequence[str] = ()
) -> DataFrame:
    """Merge partial runs from separate time ranges where one continues another.

    Only the runs that satisfy ``is_boundary_run`` need to be passed in.
    """
    group_keys = [*rule.keys, *within]
    window_sql = f"PARTITION BY {', '.join(group_keys)} ORDER BY start_time"

    def lag_sql(name: str) -> str:
        return f"lag({name}) OVER ({window_sql})"

    merge_conditions = ["is_first", f"{lag_sql('end_time')} IS NOT NULL"]
    merge_conditions += [f"{lag_sql(name)} <=> {name}" for name in rule.state]
    if rule.max_gap_s is not None:
        merge_conditions.append(
            f"unix_micros(start_time) - unix_micros({lag_sql('end_time')}) <= {rule.max_gap_s * MICROS_PER_SECOND}"
        )
    lead_columns = {"next_time": "start_time"} | {
        f"next_{name}": name for name in rule.ahead
    }

    window_exprs = {
        "_continues": " AND ".join(merge_conditions),
        "is_first": f"is_first AND {lag_sql('end_time')} IS NULL",
    }
    window_exprs |= {
        name: f"if(next_time IS NULL, lead({source}) OVER ({window_sql}), {name})"
        for name, source in lead_columns.items()
    }
    window_exprs |= {f"_previous_{name}": lag_sql(f"end_{name}") for name in rule.ends}
    flagged = partial_runs.withColumns(
        {name: expr(expression) for name, expression in window_exprs.items()}
    )
    numbered = flagged.selectExpr(
        "*",
        f"count_if(NOT _continues) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS _run",
    )

    agg_exprs = {"start_time": "min(start_time)", "end_time": "max(end_time)"}
    agg_exprs |= {"length": "sum(length)", "is_first": "max(is_first)"}
    agg_exprs |= {
        f"start_{name}": f"min_by(start_{name}, start_time)" for name in rule.ends
    }
    agg_exprs |= {
        f"end_{name}": f"max_by(end_{name}, start_time)" for name in rule.ends
    }
    agg_exprs |= {name: f"max_by({name}, start_time)" for name in lead_columns}
    aggregates = [
        expr(f"{expression} AS {name}") for name, expression in agg_exprs.items()
    ]
    aggregates += [agg_fn(name).alias(name) for name, agg_fn in rule.totals.items()]
    if rule.step:
        boundary_step = rule.step(
            *(
                col(f"{prefix}_{name}")
                for prefix in ("_previous", "start")
                for name in rule.ends
            )
        )
        aggregates.append(
            F.sum(
                col("steps") + when(col("_continues"), boundary_step).otherwise(0.0)
            ).alias("steps")
        )
    return (
        numbered.groupBy(*group_keys, "_run", *rule.state).agg(*aggregates).drop("_run")
    )


def label_sessions(df: DataFrame, keys: Sequence[str], max_gap_s: int) -> DataFrame:
    """Sessionise rows with gaps of at most ``max_gap_s``, adding ``session_start`` and a zero-based ``position``.

    Rows in a time bucket no wider than that gap always share a session, so sessions are computed on
    buckets and joined back. This reads ``df`` twice.
    """
    bucket_keys = [*keys, "_slot"]
    bucketed = df.withColumn(
        "_slot", time_bucket("event_time", min(max_gap_s, slice_seconds(df)))
    )
    buckets = bucketed.groupBy(*bucket_keys).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("rows"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    continues_session = follows_within(lag("last").over(key_window), "first", max_gap_s)
    buckets = buckets.withColumns(
        {
            "opens": ~coalesce(continues_session, lit(False)),
            "before": F.sum("rows").over(key_window) - col("rows"),
        }
    )

    def value_at_session_start(name: str) -> Column:
        return F.max(when(col("opens"), col(name))).over(key_window)

    labels = buckets.select(
        *bucket_keys,
        value_at_session_start("first").alias("session_start"),
        (col("before") - value_at_session_start("before")).alias("position"),
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy("event_time")) - 1
    )
    return (
        bucketed.join(labels, bucket_keys)
        .withColumn("position", col("position") + position_in_bucket)
        .drop("_slot")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: Sequence[str],
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each column in ``totals`` with its running sum, minimum or maximum per key, including the current row.

    ``block_col`` must be non-decreasing in ``order`` and split a key's rows into blocks that fit in a task.
    The aggregate of all preceding blocks is prepended to each block as a carry row, so no join is needed.
    """
    block_totals = df.groupBy(*keys, block_col).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = block_totals.withColumns(
        {name: agg_fn(name).over(preceding_window) for name, agg_fn in totals.items()}
        | {"_carry": lit(True)}
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(
        desc_nulls_last("_carry"), *order
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    accumulated = df.unionByName(carry_rows, allowMissingColumns=True).withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
    )
    return accumulated.filter(col("_carry").isNull()).drop("_carry")


def take_until_first(
    df: DataFrame, keys: Sequence[str], block_col: str, order: str, condition: Column
) -> DataFrame:
    """Return each key's rows strictly before the first that matches ``condition``, or all of them if none does.

    The cutoff is joined back on the keys and ``block_col``, so a hot key's rows are distributed by block.
    """
    blocks = df.groupBy(*keys, block_col).agg(
        F.min(when(condition, col(order))).alias("_cutoff")
    )
    cutoffs = blocks.withColumn(
        "_cutoff", F.min("_cutoff").over(Window.partitionBy(*keys))
    )
    is_before_cutoff = col("_cutoff").isNull() | (col(order) < col("_cutoff"))
    return (
        df.join(cutoffs, [*keys, block_col])
        .filter(is_before_cutoff)
        .select(*df.columns)
    )
