"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``: the Spark session, the previous stage's full output, and the
input table directory. Every stage except the last returns rows with the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.jaccard_join import drop_near_duplicates
from kerbflow.llm.language_id import filter_identified
from kerbflow.llm.mixing import mix_sources
from kerbflow.llm.plans import learn_languages, read_table, store_tokens
from kerbflow.workspace import IterationState


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the corpus labels."""
    return filter_identified(docs, learn_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, width=5, percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their original id."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return store_tokens(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationState(spark)
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs
