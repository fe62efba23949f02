"""Shared helpers for plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import FEEDS, Feed
from kerbflow.sources.lake import Lake
from kerbflow.sources.tables import read_feed
from kerbflow.streaming.runner import parquet_sink, run_streams
from kerbflow.workspace import scratch_folder


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"))


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[str, DataFrame]:
    return {feed.name: read_feed(spark, data_dir, feed) for feed in feeds}


def run_and_restart(job: Callable[[], None]) -> None:
    """Run a streaming job over all available data, then restart it from its checkpoints."""
    job()
    job()


def read_until_caught_up(stream_df: DataFrame) -> DataFrame:
    """Write a stream's available data to Parquet and read it back as a batch DataFrame."""
    spark = stream_df.sparkSession
    root = scratch_folder(spark, "stream")
    run_streams([parquet_sink(stream_df, f"{root}/table", f"{root}/checkpoint")])
    return spark.read.schema(stream_df.schema.toDDL()).parquet(f"{root}/table")
