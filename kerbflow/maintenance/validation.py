"""Validate records against their feed's ranges and allowed values, and quarantine those that fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from kerbflow.analytics.quality import find_rule_violations
from kerbflow.feeds import EMERGENCY, GPS, VEHICLE, WEATHER, Feed
from kerbflow.operators.grouping import union_by_name
from kerbflow.sources.files import write_and_read
from kerbflow.sources.lake import Lake
from kerbflow.workspace import run_concurrently

MEASURING_FEEDS = (VEHICLE, GPS, WEATHER, EMERGENCY)


def quarantine_invalid_records(
    source: Lake, clean: Lake, quarantine: Lake, feeds: Sequence[Feed] = MEASURING_FEEDS
) -> DataFrame:
    """Write valid records to ``clean``, and invalid ones to ``quarantine`` with an added ``findings`` column.

    Returns one row per rule violation. No shuffle is required.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        checked_df = source.read(feed).withColumn(
            "findings", find_rule_violations(feed.columns)
        )
        checked_df.filter("findings IS NULL").drop("findings").write.parquet(
            clean.dataset(feed.name)
        )
        invalid_df = write_and_read(
            checked_df.filter("findings IS NOT NULL"), quarantine.dataset(feed.name)
        )
        return invalid_df.select(lit(feed.name).alias("feed"), "id", inline("findings"))

    return union_by_name(run_concurrently(source.spark, validate_feed, feeds))
