"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text_col: str) -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit(""))).alias(
        text_col
    )


def document_key() -> Column:
    """Build a non-null ``key`` struct whose text hash distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its original columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
