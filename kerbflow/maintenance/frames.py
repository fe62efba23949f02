"""Extract camera frames from the traffic feed into a deduplicated table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    octet_length,
    sha2,
    unbase64,
)

from kerbflow.sources.files import write_and_read
from kerbflow.workspace import run_concurrently

_BASE64 = r"\A[A-Za-z0-9+/]++={0,2}\z"


class FrameTables(NamedTuple):
    """The outputs of ``extract_frames``, each stored in a directory named after its field."""

    frames: DataFrame
    records: DataFrame
    undecodable: DataFrame


def extract_frames(traffic: DataFrame, output_dir: str) -> FrameTables:
    """Write the distinct frames keyed by SHA-256, and the feed with each snapshot replaced by its hash.

    Records whose snapshot is not strict Base64 are quarantined unchanged. Those with a null snapshot stay in the feed.
    """
    snapshot = col("snapshot_b64")
    is_valid_base64 = (octet_length(snapshot) % 4 == 0) & snapshot.rlike(_BASE64)
    decoded_df = traffic.filter(snapshot.isNull() | is_valid_base64).withColumn(
        "frame", unbase64(snapshot)
    )
    metadata_cols = {"frame_hash": sha2("frame", 256), "frame_bytes": length("frame")}
    outputs = FrameTables(
        frames=decoded_df.filter(snapshot.isNotNull())
        .select("frame")
        .distinct()
        .withColumns(metadata_cols),
        records=decoded_df.withColumns(metadata_cols).drop("snapshot_b64", "frame"),
        undecodable=traffic.filter(~is_valid_base64),
    )

    def write_table(name: str) -> DataFrame:
        return write_and_read(getattr(outputs, name), f"{output_dir}/{name}")

    return FrameTables(
        *run_concurrently(traffic.sparkSession, write_table, FrameTables._fields)
    )


def frame_usage(records: DataFrame) -> DataFrame:
    """Return the record count, distinct camera count and first event time per frame in ``FrameTables.records``."""
    return (
        records.filter(col("frame_hash").isNotNull())
        .groupBy("frame_hash", "frame_bytes")
        .agg(
            count("*").alias("row_count"),
            count_distinct("camera_id").alias("cameras"),
            F.min("event_time").alias("first_time"),
        )
    )
