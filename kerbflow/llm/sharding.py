"""Consistent hashing with bounded loads, implemented using only DataFrame operations.

Each shard has many virtual nodes on a hash ring. A key maps to the first node clockwise from its hash,
and overflows to the next node if that node's shard is full (Mirrokni, Thorup and Zadimoghaddam,
"Consistent Hashing with Bounded Loads", 2018).

All keys in the hash range (``arc``) preceding a node share the same probe sequence. Allocation therefore needs
only the row count per range, a table bounded by the ring size. Each row is then assigned by its rank in its range.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kerbflow.operators.skew import broadcast_if_small
from kerbflow.workspace import materialize

_MAX_NODES = 1 << 17
_ROWS_PER_SORT = 250_000
_MIN_PARTITIONS = 32
_RANK_RANGES_SCHEMA = "array<struct<tier: int, arc: int, first: long, end: long, shard: int, first_slot: long>>"


def assign_shards(
    df: DataFrame,
    key: str,
    id_col: str,
    shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it, replacing columns of those names.

    With no ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the mean by that
    fraction, and fewer rows move when the shard count changes. Rows that share a ``key`` are assigned before
    rows with unique keys, large groups first, so a group is split only if its shard fills up partway through.
    Within a hash range, rows are ordered by a hash of ``id_col``, so the result is independent of partitioning.

    Null keys and IDs are treated as ordinary values, and keys are hashed without truncation. Duplicate rows
    each get their own slot, and empty input produces empty output.
    """
    if (
        shards < 1
        or virtual_nodes < 1
        or shards * virtual_nodes > _MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring takes from 1 to {_MAX_NODES} nodes, and the slack must not be negative"
        )
    node_hashes, node_shards = zip(*build_hash_ring(shards, virtual_nodes))
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key, isnull(key)).alias("point"),
        xxhash64(id_col).alias("lot"),
    )
    key_tiers_df = (
        hashed_df.groupBy("point")
        .count()
        .filter("count > 1")
        .selectExpr("point", "-int(log2(count)) AS tier")
    )
    tiered_df = hashed_df.join(
        broadcast_if_small(key_tiers_df, row_bytes=32), "point", "left"
    ).fillna({"tier": 0})
    tiered_df = materialize(
        tiered_df.withColumn("arc", _find_successor_node(col("point"), node_hashes))
    )

    arc_counts = sorted(tiered_df.groupBy("tier", "arc").count().collect())
    capacities = _compute_capacities(
        sum(count for *_, count in arc_counts), shards, slack
    )
    rank_ranges = _array_literal(
        list(_allocate_rank_ranges(arc_counts, node_shards, capacities)),
        _RANK_RANGES_SCHEMA,
    )
    num_partitions = max(
        [_MIN_PARTITIONS, *(count // _ROWS_PER_SORT for *_, count in arc_counts)]
    )

    joined_df = _rank_within_hash_range(tiered_df, num_partitions).join(
        broadcast(df.sparkSession.range(0, 1, 1, 1).select(inline(rank_ranges))),
        ["tier", "arc"],
    )
    slot = col("first_slot") + col("rank") - col("first")
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        joined_df.filter("rank >= first AND rank < end")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return sorted ``(hash, shard)`` pairs for all virtual nodes. A shard's hashes are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big", signed=True
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def _array_literal(values: Sequence, schema: str) -> Column:
    """Encode a large list as a single JSON literal, which the optimizer constant-folds once."""
    return from_json(lit(json.dumps(values)), schema)


def _find_successor_node(key_hash: Column, node_hashes: Sequence[int]) -> Column:
    """Return the index of the first node at or after ``key_hash`` on the ring, using binary search."""
    ring = _array_literal(node_hashes, "array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(node_hashes).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(ring, index + step - 1) < key_hash, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance) % len(node_hashes)


def _compute_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _allocate_rank_ranges(
    arc_counts: Iterable[tuple[int, int, int]],
    node_shards: Sequence[int],
    capacities: list[int],
) -> Iterator[dict]:
    """Allocate each hash range's rows to shards by probing clockwise, yielding the rank range of each allocation."""
    loads = [0] * len(capacities)
    for tier, arc, count in arc_counts:
        node, start = arc, 0
        while start < count:
            shard = node_shards[node % len(node_shards)]
            end = min(count, start + capacities[shard] - loads[shard])
            if end > start:
                yield {
                    "tier": tier,
                    "arc": arc,
                    "first": start,
                    "end": end,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
            loads[shard] += end - start
            node, start = node + 1, end


def _rank_within_hash_range(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a zero-based ``rank`` within each ``(tier, arc)``.

    Each hash range is split into at least ``num_partitions`` buckets for sorting, to avoid skew from hot keys.
    """
    bucketed_df = df.withColumn(
        "part", shiftright("lot", 64 - (num_partitions - 1).bit_length())
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("tier", "arc").orderBy("part")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("tier", "arc", "part")
        .count()
        .select("tier", "arc", "part", bucket_offset.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("tier", "arc", "part").orderBy("lot", "point")
    )
    return bucketed_df.join(offsets_df, ["tier", "arc", "part"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
