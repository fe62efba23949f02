"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vectors are split by dimension into slices. For a given query, each slice produces a list of partial scores,
and a vector's full score is the sum across lists (Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks", 2004). The lists are distributed across tasks and are never shuffled in full.

1. Each list reports its top entries. The k-th highest full score among them is a lower bound for the result.
   Partial scores can be negative, so missing ones are looked up rather than assumed to be zero.
2. The lower bound is divided evenly across the lists and broadcast as a threshold, and each list reports all
   entries at or above it. Vectors reported by no list cannot reach the lower bound and are pruned; vectors
   reported by every list are used to tighten it.
3. Full scores are computed for the remaining vectors whose upper bound reaches the new lower bound.

Tasks process tiles. A tile is one block of candidates scored against one group of queries, and a cell is a
(query, candidate) pair within a tile. The per-query lower bounds are stored in ``floors``.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from kerbflow.llm.batches import (
    map_batches,
    map_rows,
    lengths_to_offsets,
    is_run_start,
    slice_batches,
)
from kerbflow.operators.grouping import top_n_per_key
from kerbflow.operators.skew import broadcast_if_small, repartition_by_keys
from kerbflow.workspace import materialize

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_MAX_THRESHOLD = np.iinfo(np.int64).max
_LOOKUP_BATCH_SIZE = 8192


def quantise(embedding_col: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or non-finite."""
    is_finite = forall(embedding_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding_col, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = 4096,
    group_rows: int = 256,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded, and
    ties are broken by the smaller id. ``lists``, ``block_rows`` and ``group_rows`` control how the work is
    partitioned and do not affect the result.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated to their minimum
    vector. Shorter vectors are zero-padded. Other columns are ignored, and an empty input returns no rows.
    Raises ``OverflowError`` if the vector norms are large enough that a score could overflow 64 bits.
    """
    if min(k, lists, block_rows, group_rows) < 1:
        raise ValueError("k and the numbers of lists and rows must be positive")
    queries = materialize(_clean_vectors(queries))
    # Identical vectors tie for every query, so only those with the smallest ids can reach the top k.
    candidates = materialize(
        top_n_per_key(
            _clean_vectors(candidates), ["vector"], ["vec_id"], k + 1, "rank"
        ).drop("rank")
    )
    (n_queries, query_dim, query_norm), (n_candidates, dim, norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(candidates),
    )
    if not n_queries or not n_candidates:
        return _select_top_k(
            queries.selectExpr("vec_id AS query_id", "vec_id", "0L AS score").limit(0),
            k,
        )
    if query_norm * norm >= 2**62:
        raise OverflowError("scores of these vectors might not fit 64 bits")

    dim = max(dim, query_dim)
    n_groups = math.ceil(n_queries / group_rows)
    blocks = _pack_blocks(
        candidates, math.ceil(n_candidates / block_rows), dim, lists
    ).toDF("block", "ids", "slices")
    groups = _pack_blocks(queries, n_groups, dim, lists).toDF(
        "group", "query_ids", "query_slices"
    )
    tiles = _Tiles(
        materialize(blocks),
        broadcast_if_small(groups, row_bytes=8 * group_rows * (dim + 1)),
        n_groups,
    )

    top_partials = tiles.from_lists(partial(_top_partial_indices, depth=k + 1))
    top_k = materialize(
        _select_top_k(tiles.scores(top_partials, partial(_score_top_partials, k=k)), k)
    )

    floors = tiles.floors(top_k, k, group_rows)
    entries = materialize(
        tiles.from_lists(partial(_entries_above_threshold, lists=lists), floors)
    )
    complete_scores = tiles.scores(
        entries,
        partial(_score_complete_candidates, k=k, lists=lists),
        [floors],
        with_vectors=False,
    )
    top_k = materialize(
        _select_top_k(top_k.drop("rank").union(complete_scores).distinct(), k)
    )

    raised_floors = tiles.floors(top_k, k, group_rows).withColumnRenamed(
        "floors", "raised_floors"
    )
    remaining_scores = tiles.scores(
        entries,
        partial(_score_remaining_candidates, k=k, lists=lists),
        [floors, raised_floors],
    )
    return _select_top_k(top_k.drop("rank").union(remaining_scores).distinct(), k)


@dataclass(frozen=True)
class _Tiles:
    """Candidate blocks and query groups, each stored as sorted ids and one matrix per slice."""

    blocks: DataFrame
    groups: DataFrame
    n_groups: int

    def from_lists(
        self, select_cells: Callable[..., np.ndarray], floors: DataFrame | None = None
    ) -> DataFrame:
        """Return one ``report`` per tile and list with the cells from ``select_cells`` and their partial scores."""
        lists = repartition_by_keys(
            self.blocks.select("block", posexplode("slices").alias("list", "slice")),
            "block",
            "list",
        )
        group_ids = explode(sequence(lit(0), lit(self.n_groups - 1)))
        lists = lists.withColumn("group", group_ids).join(self.groups, "group")
        columns = ["block", "group", "query_slices[list]", "slice"]
        if floors is not None:
            lists = lists.join(floors, "group")
            columns = [*columns, "query_ids", "floors"]

        def build_reports(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block, group, query_slice, candidate_slice, *threshold_args in rows:
                partials = _inner_products(_load(query_slice), _load(candidate_slice))
                cells = select_cells(partials, *threshold_args)
                yield block, group, _serialize_ints(
                    np.stack([cells, partials.ravel()[cells].astype(np.int64)])
                )

        return map_rows(
            lists.selectExpr(*columns),
            build_reports,
            "block int, group int, report binary",
        )

    def scores(
        self,
        reports: DataFrame,
        score_fn: Callable[[dict], pa.RecordBatch],
        floors: Sequence[DataFrame] = (),
        with_vectors: bool = True,
    ) -> DataFrame:
        """Compute full scores by applying ``score_fn`` to each tile's reports and its group's ``floors``."""
        tiles = (
            repartition_by_keys(reports, "block")
            .groupBy("block", "group")
            .agg(collect_list("report").alias("reports"))
        )
        tiles = tiles.join(self.blocks, "block")
        for group_df in (self.groups, *floors):
            tiles = tiles.join(group_df, "group")

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                score_fn(row.to_pylist()[0])
                for row in slice_batches(batches, most_bytes=0)
            )

        return map_batches(
            tiles if with_vectors else tiles.drop("slices", "query_slices"),
            score_batches,
            _SCORES_SCHEMA,
        )

    def floors(self, top_k: DataFrame, k: int, group_rows: int) -> DataFrame:
        """Return each group's lower bounds: the k-th highest score so far for every query that has one."""
        kth_scores = top_k.filter(col("rank") == k).groupBy(
            _block_id("query_id", self.n_groups).alias("group")
        )
        return broadcast_if_small(
            kth_scores.agg(collect_list(array("query_id", "score")).alias("floors")),
            48 * group_rows,
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return df.agg(count("*"), F.max(size("vector")), F.max(norm)).first()


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_key(scores, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _block_id(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_blocks)).cast("int")


def _pack_blocks(df: DataFrame, n_blocks: int, dim: int, lists: int) -> DataFrame:
    def to_matrices(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(table), dim), np.int64)
        matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        slices = [
            _serialize_ints(submatrix)
            for submatrix in np.array_split(matrix, lists, axis=1)
        ]
        return pa.table(
            {
                "pack": table["pack"][:1],
                "ids": [_serialize_ints(table["vec_id"].to_numpy())],
                "slices": [slices],
            }
        )

    grouped = df.withColumn("pack", _block_id("vec_id", n_blocks)).groupBy("pack")
    return grouped.applyInArrow(
        to_matrices, "pack int, ids binary, slices array<binary>"
    )


def _serialize_ints(values: np.ndarray) -> bytes:
    """Serialize an integer array using the smallest signed dtype that fits its values."""
    buffer = io.BytesIO()
    np.save(
        buffer,
        values.astype(
            np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
        ),
    )
    return buffer.getvalue()


def _load(dumped: bytes) -> np.ndarray:
    return np.load(io.BytesIO(dumped)).astype(np.int64)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products using the fastest dtype that keeps every sum exact."""
    bound = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return queries.astype(dtype) @ vectors.astype(dtype).T


def _top_partial_indices(partials: np.ndarray, depth: int) -> np.ndarray:
    n_skipped = max(0, partials.shape[1] - depth)
    top_indices = np.argpartition(partials, n_skipped, axis=1)[:, n_skipped:]
    return (top_indices + np.arange(len(partials))[:, None] * partials.shape[1]).ravel()


def _per_list_thresholds(
    query_ids: bytes, floors: list[list[int]], lists: int = 1
) -> np.ndarray:
    """Return each query's lower bound divided by ``lists``, rounded up.

    Queries without a lower bound get the maximum threshold, since all their candidates are already scored.
    """
    query_ids, (bounded_query_ids, scores) = _load(query_ids), np.array(floors).T
    thresholds = np.full(len(query_ids), _MAX_THRESHOLD)
    thresholds[np.searchsorted(query_ids, bounded_query_ids)] = -(-scores // lists)
    return thresholds


def _entries_above_threshold(
    partials: np.ndarray, query_ids: bytes, floors: list[list[int]], lists: int
) -> np.ndarray:
    return np.flatnonzero(
        partials >= _per_list_thresholds(query_ids, floors, lists)[:, None]
    )


def _merge(tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate a tile's reports by cell, returning the cells, their partial score sums and their report counts."""
    cells, partials = np.concatenate(
        [_load(report) for report in tile["reports"]], axis=1
    )
    order = np.argsort(cells, kind="stable")
    run_starts = np.flatnonzero(is_run_start(cells[order]))
    return (
        cells[order[run_starts]],
        np.add.reduceat(partials[order], run_starts),
        np.diff(run_starts, append=len(cells)),
    )


def _score_top_partials(tile: dict, k: int) -> pa.RecordBatch:
    cells, _, _ = _merge(tile)
    return _top_k_in_tile(tile, cells, _look_up_scores(tile, cells), k)


def _score_complete_candidates(tile: dict, k: int, lists: int) -> pa.RecordBatch:
    cells, sums, report_counts = _merge(tile)
    return _top_k_in_tile(
        tile,
        cells[report_counts == lists],
        sums[report_counts == lists],
        k,
        tile["floors"],
    )


def _score_remaining_candidates(tile: dict, k: int, lists: int) -> pa.RecordBatch:
    cells, sums, report_counts = _merge(tile)
    rows = cells // len(_load(tile["ids"]))
    upper_bounds = sums + (lists - report_counts) * (
        _per_list_thresholds(tile["query_ids"], tile["floors"], lists)[rows] - 1
    )
    cells = cells[
        (report_counts < lists)
        & (
            upper_bounds
            >= _per_list_thresholds(tile["query_ids"], tile["raised_floors"])[rows]
        )
    ]
    return _top_k_in_tile(
        tile, cells, _look_up_scores(tile, cells), k, tile["raised_floors"]
    )


def _look_up_scores(tile: dict, cells: np.ndarray) -> np.ndarray:
    """Compute full scores for the given cells by random access to every list."""
    scores = np.zeros(len(cells), np.int64)
    for queries, vectors in zip(
        map(_load, tile["query_slices"]), map(_load, tile["slices"])
    ):
        for start in range(0, len(cells), _LOOKUP_BATCH_SIZE):
            rows, columns = np.divmod(
                cells[start : start + _LOOKUP_BATCH_SIZE], len(vectors)
            )
            scores[start : start + _LOOKUP_BATCH_SIZE] += np.einsum(
                "ij,ij->i", queries[rows], vectors[columns]
            )
    return scores


def _top_k_in_tile(
    tile: dict,
    cells: np.ndarray,
    scores: np.ndarray,
    k: int,
    floors: list[list[int]] | None = None,
) -> pa.RecordBatch:
    """Return the top ``k`` cells per query, excluding self-matches and scores below the query's lower bound.

    ``cells`` must be sorted in ascending order.
    """
    ids = _load(tile["ids"])
    if floors:
        meets_threshold = (
            scores >= _per_list_thresholds(tile["query_ids"], floors)[cells // len(ids)]
        )
        cells = cells[meets_threshold]
        scores = scores[meets_threshold]
    rows, columns = np.divmod(cells, len(ids))
    query_ids = _load(tile["query_ids"])[rows]
    vec_ids = ids[columns]
    order = np.lexsort((-scores, rows))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order))
        - lengths_to_offsets(np.bincount(rows[order]))[rows[order]]
        < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )
