"""Bulk load a collector's wide tick log directly into the lake, bypassing the topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbflow.analytics.ticks import deduplicate_ticks, get_record_columns
from kerbflow.feeds import FEEDS, Feed
from kerbflow.sources.lake import Lake
from kerbflow.workspace import run_concurrently, materialize


def load_tick_log(
    tick_log: DataFrame, lake: Lake, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Write one record per distinct tick to a new dataset for each feed. Fails if a dataset already exists.

    The log is deduplicated once, and each feed then reads only its own columns from the result.
    """
    ticks = materialize(deduplicate_ticks(tick_log))

    def load_feed(feed: Feed) -> None:
        records = ticks.select(
            *(column.alias(name) for name, column in get_record_columns(feed).items())
        )
        records.write.parquet(lake.dataset(feed.name))

    run_concurrently(lake.spark, load_feed, feeds)
