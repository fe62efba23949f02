"""Tests that the token codec, encoder and store exactly reproduce the reference tokenizer's output."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kerbflow.llm.batches import lengths_to_offsets
from kerbflow.llm.pfor import decode_blocks, encode_blocks
from kerbflow.llm.plans import TOKENIZER_FILE, encode_documents
from kerbflow.llm.token_files import TokenFile, write_token_file
from kerbflow.llm.token_store import read_tokens, list_token_files, write_tokens
from kerbflow.llm.tokenizing import TextEncoder
from tests.llm.corpus import DOCUMENT_SCHEMA, create_df, sample, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!#|1é×Ж語😀\0\x1c\x85\xa0 \u3000",
    "  ",
    "the",
    "'s",
    "'ll",
    "Word",
    "<|endoftext|>",
    "…",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(tokenizer_file.read_text())


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 9000])
def test_blocks_round_trip_at_every_bit_width(percentile, count):
    rng = np.random.default_rng(count)
    shifts = np.where(rng.random(count) < 0.05, 0, np.arange(count) // 256)
    mixed_width_values = (rng.integers(0, 2**32, count) >> shifts).astype(np.uint32)
    for values in (mixed_width_values, np.full(count, 2**32 - 1, np.uint32)):
        encoded, block_sizes = encode_blocks(values, percentile)
        np.testing.assert_array_equal(
            decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[:count], values
        )


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = 1000 + np.arange(256, dtype=np.uint32) % 2
    values[9] += 0x3_0400
    assert (
        encode_blocks(values)[0].tobytes()
        == b"\xe8\x03\0\0\x01\x01\x03" + b"\xaa" * 32 + b"\x09" + b"\x00\x82\x01"
    )


def test_token_file_supports_range_reads():
    ids = np.random.default_rng(0).zipf(1.5, 3000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([None, 5]), ids[:700], np.array([1, 700])),
        (pa.array([6]), ids[700:], np.array([2300])),
    ]
    assert write_token_file(sink, batches, 90) == (3, 3000)
    buffer = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(buffer))
    assert (token_file.doc_ids.to_pylist(), token_file.offsets.tolist()) == (
        [None, 5, 6],
        [0, 1, 700, 3000],
    )
    for start, end in [(0, 3000), (255, 257), (512, 512), (512, 768), (2999, 3000)]:
        np.testing.assert_array_equal(token_file.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(buffer[:-1]))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, library_ids, texts):
    assert encode_per_text(encoder, texts) == [library_ids(text) for text in texts]


def test_cache_eviction_preserves_token_ids(
    encoder, library_ids, sample_dir, monkeypatch
):
    monkeypatch.setattr("kerbflow.llm.tokenizing._REMEMBERED_PIECES", 50)
    for row in sample(sample_dir, "documents")[:20]:
        assert encode_per_text(encoder, [row["text"]]) == [library_ids(row["text"])]


def test_other_tokenizer_types_encode_unsplit_text(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("word_bpe_49k.json").read_text()
    text = "Two  Words, it's\n1.5"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encode_per_text(TextEncoder(tokenizer_json), [text]) == [expected]


def test_edge_case_documents_round_trip(spark, tmp_path, tokenizer_file, library_ids):
    line = "A long text goes on.\n"
    line_count = 220_000
    rows = [
        (None, "no id"),
        (-3, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        *((n, f"text {n}") for n in range(4, 40)),
    ]
    documents_df = create_df(
        spark, DOCUMENT_SCHEMA, [(3, line * line_count), *rows[::-1]]
    )
    write_tokens(documents_df, str(tmp_path), str(tokenizer_file), 2, tokens_per_file=9)
    (tmp_path / "part-000000-0000-lost.pfor").write_bytes(b"left by a lost task")

    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    expected.insert(5, (3, library_ids(line) * line_count + [2]))
    offsets = lengths_to_offsets([len(ids) for _, ids in expected])
    actual = collect_sorted_tuples(
        read_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, ids) in zip(offsets, expected)
    ]
    assert (
        list_token_files(spark, str(tmp_path))
        .filter("name LIKE 'part-%-0001-%'")
        .count()
        > 0
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    write_tokens(
        create_df(spark, DOCUMENT_SCHEMA, []), str(tmp_path), str(tokenizer_file), 2
    )
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="exists"):
        write_tokens(
            create_df(spark, DOCUMENT_SCHEMA, []), str(tmp_path), str(tokenizer_file), 2
        )


def test_encoded_sample_matches_reference_tokenizer(spark, sample_dir, library_ids):
    expected, start = [], 0
    for row in sorted(sample(sample_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(encode_documents(spark, sample_dir)) == expected
