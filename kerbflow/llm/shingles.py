"""Word shingle sets and per-document counts of shingles that occur in no other document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from kerbflow.llm.batches import (
    MEGABYTE,
    to_binary_array,
    borrowed_memory,
    flatten_bytes,
    search_sorted,
    map_batches,
    is_run_start,
    slice_batches,
)
from kerbflow.llm.frames import KEY_SCHEMA, get_shuffle_partitions
from kerbflow.llm.hashing import hash_spans, hash_windows

# A posting packs 48 bits of a shingle's hash with the 16-bit index of its document within the chunk.
# The index is set to the sentinel if several documents in the chunk contain the shingle.
_DOC_INDEX_BITS = np.uint64(16)
_MULTI_DOC_SENTINEL = np.uint64(0xFFFF)
# Small enough that every row in a chunk gets its own document index.
_CHUNK_BYTES = 12 * MEGABYTE
_TEXT_BYTES_PER_BUCKET = 12 * MEGABYTE
_MESSAGE_SCHEMA = "bucket int, origin int, run long, is_roster boolean, body binary"
_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SHINGLE_STATS_SCHEMA = (
    f"{KEY_SCHEMA}, fingerprint binary, n_shingles long, n_private long"
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words has one shingle, and a text with no words has none.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    word_hashes = hash_spans(data, starts, ends)
    window_hashes = hash_windows(word_hashes, width)
    sets = []
    for start, end in pairwise(np.searchsorted(starts, offsets).tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[is_run_start(shingles)])
        else:
            sets.append(hash_windows(word_hashes[start:end], max(1, end - start)))
    return sets


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def compute_shingle_stats(texts_df: DataFrame, width: int) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``n_shingles`` and ``n_private`` for each (``key``, ``text``) row.

    ``n_private`` is a lower bound on the number of shingles that occur in no other row. Rows are processed
    in chunks. Each chunk sends every distinct shingle once, packed, to the bucket for its hash range, so
    common shingles do not become hot keys. Each bucket responds with those also found in another chunk.
    """
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(texts_df), text_bytes // _TEXT_BYTES_PER_BUCKET
    )
    messages_df = map_batches(
        texts_df,
        partial(_emit_shingle_messages, width=width, buckets=buckets),
        _MESSAGE_SCHEMA,
    )
    responses_df = messages_df.groupBy("bucket").applyInArrow(
        _find_shared_shingles, _MESSAGE_SCHEMA
    )
    # All of a task's chunk summaries go through the same partitions, so a reader gets them from a single task attempt.
    return (
        responses_df.repartition("origin")
        .groupBy("origin", "run")
        .applyInArrow(_count_private_shingles, _SHINGLE_STATS_SCHEMA)
    )


def _emit_shingle_messages(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(slice_batches(batches, _CHUNK_BYTES)):
        yield _build_chunk_messages(chunk, chunk_index, width, buckets)


def _build_chunk_messages(
    chunk: pa.RecordBatch, chunk_index: int, width: int, buckets: int
) -> pa.RecordBatch:
    """Build a summary of the chunk's rows, plus one message for each bucket it has postings for.

    The ``run`` column identifies the chunk, and ``is_roster`` marks the summary message.
    """
    partition_id = TaskContext.get().partitionId()
    bucket_width = np.uint64((1 << 48) // buckets + 1)
    sets = [
        shingles
        for batch in slice_batches([chunk])
        for shingles in shingle_sets(batch["text"], width)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    fingerprints = [fingerprint(shingles) for shingles in sets]
    postings = _build_postings(sets, sizes)
    del sets
    bucket_ids = ((postings >> _DOC_INDEX_BITS) // bucket_width).astype(np.int32)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
    summary = {
        "key": chunk["key"].cast(_KEY_TYPE),
        "fingerprint": fingerprints,
        "n_shingles": sizes,
        "n_private": _count_per_document(postings.astype(np.uint16), len(chunk)),
    }
    summary = _serialize(
        pa.record_batch(summary, metadata={"messages": str(len(bucket_starts))})
    )
    bodies = pa.concat_arrays(
        [
            pa.array([summary]),
            to_binary_array(postings, 8 * np.append(bucket_starts, len(postings))),
        ]
    )
    return pa.record_batch(
        {
            "bucket": np.insert(bucket_ids[bucket_starts], 0, partition_id % buckets),
            "origin": np.full(len(bodies), partition_id, np.int32),
            "run": np.full(
                len(bodies), xxhash.xxh3_64_intdigest(summary, chunk_index) >> 1
            ),
            "is_roster": np.arange(len(bodies)) == 0,
            "body": bodies,
        }
    )


def _build_postings(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    postings = np.concatenate(sets) & ~_MULTI_DOC_SENTINEL
    postings |= np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    postings.sort()
    is_first = is_run_start(postings >> _DOC_INDEX_BITS)
    postings[:-1][~is_first[1:]] |= _MULTI_DOC_SENTINEL
    return postings[is_first]


def _find_shared_shingles(messages: pa.Table) -> pa.Table:
    """For each request, return the document indices of shingles shared with another chunk. Summaries pass through."""
    with borrowed_memory():
        summaries, requests = _split_messages(messages)
        data, offsets = flatten_bytes(requests["body"].combine_chunks())
        postings = data.view(np.uint64)
        hashes = np.sort(postings >> _DOC_INDEX_BITS)
        shared = np.flatnonzero(
            search_sorted(hashes[~is_run_start(hashes)], postings >> _DOC_INDEX_BITS)[0]
        )
        doc_indices = to_binary_array(
            postings[shared].astype(np.uint16),
            2 * np.searchsorted(shared, offsets // 8),
        )
        return pa.concat_tables(
            [
                summaries,
                requests.drop_columns("body").append_column("body", doc_indices),
            ]
        )


def _count_private_shingles(messages: pa.Table) -> pa.Table:
    """Return a chunk's summary with shingles shared across chunks subtracted from ``n_private``.

    A retried task may see its rows in a different order and form different chunks. Responses to stale chunks
    are ignored, and a chunk with missing responses reports zero private shingles, which is always safe.
    """
    summaries, responses = _split_messages(messages)
    if not len(summaries):
        return pa.table({})
    summary = pa.ipc.open_stream(summaries["body"][0].as_buffer()).read_all()
    doc_indices = flatten_bytes(responses["body"].combine_chunks())[0].view(np.uint16)
    private_counts = summary["n_private"].to_numpy() - _count_per_document(
        doc_indices, len(summary)
    )
    private_counts *= len(responses) == int(summary.schema.metadata[b"messages"])
    return summary.drop_columns("n_private").append_column(
        "n_private", pa.array(private_counts)
    )


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["is_roster"]), messages.filter(
        pc.invert(messages["is_roster"])
    )


def _count_per_document(doc_indices: np.ndarray, num_documents: int) -> np.ndarray:
    return np.bincount(doc_indices, minlength=num_documents)[:num_documents]


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
