"""Tests for consistent hashing with bounded loads, checked against sequential key assignment."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, xxhash64

from kerbflow.llm.plans import shard_documents
from kerbflow.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    create_df,
    collect_dicts,
    sample,
    collect_sorted_tuples,
)

DISTINCT_DOCS = [(n, f"text {n}") for n in range(3001)]


def collect_shard_assignments(spark, rows, n_shards, partitions=3, **ring_kwargs):
    assigned_df = assign_shards(
        create_df(spark, DOCUMENT_SCHEMA, rows, partitions),
        "text",
        "doc_id",
        n_shards,
        **ring_kwargs,
    )
    assignments = collect_sorted_tuples(assigned_df, "doc_id", "shard", "slot")
    loads = Counter(shard for _, shard, _ in assignments)
    contiguous_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted(row[1:] for row in assignments) == contiguous_slots
    return assignments, [loads[shard] for shard in range(n_shards)]


def test_assigns_keys_to_first_clockwise_shard_with_capacity(spark):
    ring_positions, node_shards = zip(*build_hash_ring(5, 4))
    hash_cols = xxhash64("text", lit(False)).alias("point"), xxhash64("doc_id").alias(
        "lot"
    )
    keys = collect_sorted_tuples(
        create_df(spark, DOCUMENT_SCHEMA, DISTINCT_DOCS).select("doc_id", *hash_cols)
    )
    capacities = [601, 600, 600, 600, 600]
    loads = [0] * 5
    expected = []
    for node, _, doc_id in sorted(
        (bisect_left(ring_positions, key_hash) % 20, id_hash, doc_id)
        for doc_id, key_hash, id_hash in keys
    ):
        shard = next(
            shard
            for shard in node_shards[node:] + node_shards[:node]
            if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert collect_shard_assignments(spark, DISTINCT_DOCS, 5, virtual_nodes=4) == (
        sorted(expected),
        capacities,
    )
    assert collect_shard_assignments(
        spark, DISTINCT_DOCS[::-1], 5, partitions=7, virtual_nodes=4
    ) == (sorted(expected), capacities)


def test_adding_shard_reassigns_few_rows(spark):
    for slack, max_moved_fraction in ((0, 0.22), (0.25, 0.15)):
        (before, _), (after, loads) = (
            collect_shard_assignments(spark, DISTINCT_DOCS, n_shards, slack=slack)
            for n_shards in (8, 9)
        )
        assert max(loads) <= (1 + slack) * len(DISTINCT_DOCS) / 9 + 1
        assert sum(
            old[1] != new[1] for old, new in zip(before, after)
        ) < max_moved_fraction * len(DISTINCT_DOCS)


def test_groups_are_colocated_unless_they_exceed_shard_capacity(spark):
    rows = [
        (
            doc_id,
            (
                "hot"
                if doc_id < 1000
                else f"group {doc_id // 5}" if doc_id < 1200 else text
            ),
        )
        for doc_id, text in DISTINCT_DOCS
    ]
    assignments, loads = collect_shard_assignments(spark, rows, 8)
    shards_by_text = defaultdict(set)
    for (_, text), (_, shard, _) in zip(rows, assignments):
        shards_by_text[text].add(shard)
    assert max(loads) - min(loads) == 1
    assert {
        text: len(shard_ids)
        for text, shard_ids in shards_by_text.items()
        if len(shard_ids) > 1
    } == {"hot": 3}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long" * 1_000_000),
    ]
    assert collect_shard_assignments(spark, rows, 8)[1] == [1, 1, 1, 1, 1, 1, 0, 0]
    assert collect_shard_assignments(spark, [], 2) == ([], [0, 0])
    stale_df = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"shard": lit("old"), "slot": lit("old")}
    )
    reassigned_df = assign_shards(stale_df, "text", "doc_id", shards=1, virtual_nodes=1)
    assert (
        reassigned_df.columns,
        collect_sorted_tuples(reassigned_df, "shard", "slot"),
    ) == (stale_df.columns, [(0, slot) for slot in range(6)])


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(
            create_df(spark, DOCUMENT_SCHEMA, DISTINCT_DOCS[:90]), "text", "doc_id", 3
        ),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_sample_is_evenly_sharded_with_native_plan(spark, sample_dir):
    sharded_df = shard_documents(spark, sample_dir)
    encoded_docs = sorted(
        (row["doc_id"], row["text"].encode()) for row in sample(sample_dir, "documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert Counter(row["shard"] for row in collect_dicts(sharded_df)) == dict.fromkeys(
        range(8), len(encoded_docs) // 8
    )
    assert_native_plan(sharded_df)
