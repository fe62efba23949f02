"""Store a corpus as a single stream of token ids, split across compressed files in the ``token_files`` format."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from kerbflow.llm.batches import (
    to_binary_array,
    map_batches,
    slice_batches,
    make_batch_converter,
)
from kerbflow.llm.frames import sanitize_text, get_shuffle_partitions
from kerbflow.llm.storage import (
    commit_manifest,
    create_file,
    unique_file_name,
    open_file,
    read_manifest,
)
from kerbflow.llm.token_files import TokenFile, write_token_file
from kerbflow.llm.tokenizing import TextEncoder
from kerbflow.operators.sequences import sequence_block, running_totals
from kerbflow.sources.files import Folder

_MANIFEST_SCHEMA = "name string, part int, number int, n_documents long, n_tokens long"
_TOKENS_PER_READ = 1 << 19


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write the tokens in ascending ``doc_id`` order.

    ``percentile`` determines each block's bit width. A file is closed after the first batch of documents that
    brings it to at least ``tokens_per_file``. The tokenizer file is read on the driver and sent to the tasks.

    A null or empty text produces only the EOS token. Duplicate rows are preserved. Null document ids sort
    first, and ties are broken by text hash. Other columns are ignored, and empty input produces a store
    with no token files. Fails if the folder already contains a store.
    """
    folder = Folder(documents_df.sparkSession, folder).qualified()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    to_batches = make_batch_converter(_MANIFEST_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_json)
            token_ids, offsets = encoder.encode(batch["text"])
            yield batch["doc_id"], np.insert(
                token_ids, offsets[1:], eos_token_id
            ), offsets[1:] + np.arange(1, len(offsets))

    def write_files(batches: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(batches):
            name = unique_file_name(partition_id, file_index, ".pfor")
            with create_file(f"{folder}/{name}") as file:
                counts = write_token_file(
                    file,
                    _take_until_token_limit(
                        chain([first_batch], batches), tokens_per_file
                    ),
                    percentile,
                )
            yield name, partition_id, file_index, *counts

    df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text("text")
    ).withColumn("tie", xxhash64("text"))
    # Identical rows can go to any task, so use the input partition id as a salt to spread them out.
    partitioned_df = df.withColumn("origin", spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        get_shuffle_partitions(df), "doc_id", "tie", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    commit_manifest(
        map_batches(
            sorted_df,
            lambda batches: to_batches(write_files(encode_batches(batches))),
            _MANIFEST_SCHEMA,
        ),
        folder,
    )


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``name``, ``n_documents``, ``n_tokens`` and the global token offset ``start`` for each file in a store."""
    files_df = read_manifest(spark, folder, _MANIFEST_SCHEMA)
    files_df = files_df.withColumns(
        {"block": sequence_block("part", 10), "end": col("n_tokens")}
    )
    cumulative_df = running_totals(
        files_df, [], "block", ["part", "number"], {"end": F.sum}
    )
    return cumulative_df.selectExpr(
        "name", "n_documents", "n_tokens", "end - n_tokens AS start"
    )


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a store.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``as_bytes`` is set.
    """
    folder = Folder(spark, folder).qualified()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['name']}") as file:
                yield from _read_document_batches(
                    TokenFile(file), entry["start"], as_bytes
                )

    files_df = list_token_files(spark, folder).select("name", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return files_df.repartition(get_shuffle_partitions(files_df)).mapInArrow(
        read_files, schema
    )


def _take_until_token_limit(
    batches: Iterator[tuple], token_budget: int
) -> Iterator[tuple]:
    for doc_ids, token_ids, end_offsets in batches:
        yield doc_ids, token_ids, end_offsets
        token_budget -= len(token_ids)
        if token_budget <= 0:
            return


def _read_document_batches(
    file: TokenFile, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(file.doc_ids):
        end = min(
            len(file.doc_ids),
            int(np.searchsorted(file.offsets, file.offsets[start] + _TOKENS_PER_READ)),
        )
        offsets = file.offsets[start : end + 1]
        token_ids = file.ids(offsets[0], offsets[-1])
        local_offsets = (offsets - offsets[0]).astype(np.int32)
        column = (
            to_binary_array(token_ids, 4 * local_offsets)
            if as_bytes
            else pa.ListArray.from_arrays(local_offsets, token_ids.astype(np.int64))
        )
        yield pa.record_batch(
            [
                file.doc_ids[start:end],
                base_offset + offsets[:-1],
                np.diff(offsets),
                column,
            ],
            names=["doc_id", "start", "n_tokens", "ids"],
        )
        start = end
