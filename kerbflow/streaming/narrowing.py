"""Data-skipping filters that use Parquet statistics to prune stored history irrelevant to a micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from kerbflow.functions.clock import time_bucket

_TIME_BUCKET_S = 600
_MOST_SLOTS, _MOST_RANGES = 10_000, 32
_MAX_IN_LIST_KEYS = 200


def build_time_range_filter(
    batch_df: DataFrame, time_col: str = "event_time"
) -> Column:
    """Build a predicate on ``time_col`` that covers the batch with a few ranges, split at the largest gaps.

    Range pruning does not help a batch spread over months, so in that case the predicate is always true.
    """
    buckets_df = batch_df.select(time_bucket(time_col, _TIME_BUCKET_S)).distinct()
    buckets = sorted(
        bucket for (bucket,) in buckets_df.limit(_MOST_SLOTS + 1).collect()
    )
    if len(buckets) > _MOST_SLOTS:
        return lit(True)
    range_predicates = (
        (col(time_col) >= timestamp_seconds(lit(first * _TIME_BUCKET_S)))
        & (col(time_col) < timestamp_seconds(lit((last + 1) * _TIME_BUCKET_S)))
        for first, last in _group_into_ranges(buckets)
    )
    return reduce(or_, range_predicates, lit(False))


def build_key_filter(
    batch_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters to the batch's keys, using an IN list if there are few, else a semi join."""
    keys_df = batch_df.select(key_col).distinct()
    key_values = [value for (value,) in keys_df.limit(_MAX_IN_LIST_KEYS + 1).collect()]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return lambda df: df.filter(col(key_col).isin(key_values))
    return lambda df: df.join(keys_df, key_col, "left_semi")


def _group_into_ranges(buckets: Sequence[int]) -> list[tuple[int, int]]:
    gaps = sorted(
        (current - previous, index)
        for index, (previous, current) in enumerate(pairwise(buckets), start=1)
    )
    split_indices = sorted(index for gap, index in gaps[1 - _MOST_RANGES :] if gap > 1)
    return [
        (buckets[start], buckets[end - 1])
        for start, end in pairwise([0, *split_indices, len(buckets)])
        if buckets
    ]
