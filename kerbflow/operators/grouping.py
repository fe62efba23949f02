"""Grouped reductions that aggregate before the shuffle, so that no group has to fit in one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` in order, with nulls lowest and NaN highest."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, using the same ordering as ``min_row_per_key``."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark optimises this pattern into a window group limit: each task shuffles at most ``n`` rows per key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: float | None = None,
    weight: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` of ``value_col`` per key, each specified in per cent.

    Spark's exact percentile holds all values of a group in memory; this counts and sorts the distinct
    values. If their cardinality is unbounded, set ``band_width``: rows are first counted per histogram
    band, and only values in bands containing a percentile are sorted. ``weight`` optionally names a
    frequency column. Keys and values must not be null.

    Pre-aggregation takes several shuffles and barely shrinks a small group. If ``hot`` lists the keys of the
    large groups, only those are pre-aggregated, and all other rows are sorted directly after a single shuffle.
    """

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("_total") * percentile

    def with_cumulative_counts(counts: DataFrame, order: str) -> DataFrame:
        running_window = Window.partitionBy(*keys).orderBy(order)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return counts.withColumns(
            {
                "_rank": F.sum("_rows").over(running_window),
                "_total": F.sum("_rows").over(full_window),
            }
        )

    df = df.select(*keys, value_col, (col(weight) if weight else lit(1)).alias("_rows"))
    rows_to_aggregate = df if hot is None else df.join(hot, list(keys), "left_semi")
    value_counts = rows_to_aggregate.groupBy(*keys, value_col).agg(
        F.sum("_rows").alias("_rows")
    )
    if band_width is None:
        value_counts = with_cumulative_counts(value_counts, value_col)
    else:
        band = floor(col(value_col) / band_width).alias("_band")
        value_counts = value_counts.select("*", band)
        bands = with_cumulative_counts(
            rows_to_aggregate.groupBy(*keys, band).agg(F.sum("_rows").alias("_rows")),
            "_band",
        )
        count_below = col("_rank") - col("_rows")
        has_percentile = reduce(
            or_,
            (
                reaches_percentile(col("_rank"), p)
                & ~reaches_percentile(count_below, p)
                for p in percentiles.values()
            ),
        )
        bands = bands.filter(has_percentile).select(
            *keys, "_band", "_total", count_below.alias("_below")
        )
        rank_in_band = F.sum("_rows").over(
            Window.partitionBy(*keys, "_band").orderBy(value_col)
        )
        value_counts = value_counts.join(bands, [*keys, "_band"]).withColumn(
            "_rank", col("_below") + rank_in_band
        )
    if hot is not None:
        value_counts = union_by_name(
            [
                value_counts,
                with_cumulative_counts(
                    df.join(hot, list(keys), "left_anti"), value_col
                ),
            ]
        )
    return value_counts.groupBy(*keys).agg(
        *(
            F.min(when(reaches_percentile(col("_rank"), p), col(value_col))).alias(name)
            for name, p in percentiles.items()
        )
    )


def filter_small_groups(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Keep the rows of groups with fewer than ``size`` rows, without shuffling large groups in full."""
    top_rows = top_n_per_key(df, keys, df.columns, size, "_rank")
    counted = top_rows.withColumn(
        "_rank", F.max("_rank").over(Window.partitionBy(*keys))
    )
    return counted.filter(col("_rank") < size).drop("_rank")
