"""Tests for top-k search against a brute-force reference implementation."""

import math
from operator import mul
from random import Random

import pyarrow as pa
import pytest

from kerbflow.llm.plans import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from kerbflow.llm.top_k import quantise, top_inner_products
from tests.llm.corpus import assert_matches_sql, create_df, collect_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options):
    return collect_sorted_tuples(
        top_inner_products(
            create_df(spark, VECTOR_SCHEMA, queries),
            create_df(spark, VECTOR_SCHEMA, candidates),
            k,
            **options,
        )
    )


@pytest.mark.parametrize(("largest", "lists"), [(1, 2), (40, 3), (300_000_000, 2)])
def test_handles_ties_duplicates_and_negative_scores(spark, largest, lists):
    rng = Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(200)]
    rows = list(enumerate(vectors + [vectors[0]] * 100 + [[0] * 7] * 10, start=-20))
    actual = search(
        spark, rows[::7], rows, 5, lists=lists, block_rows=50, group_rows=16
    )
    assert actual == brute_force_top_k(rows[::7], rows, 5)


def test_finds_best_match_that_ranks_first_in_no_dimension(spark):
    extreme_vectors = [(n, [100, -90] if n % 2 else [-90, 100]) for n in range(1, 40)]
    candidates = [*extreme_vectors, (50, [9, 9]), (51, [-3, 20])]
    queries = [(0, [1, 1]), (-1, [-1, -1])]
    assert search(spark, queries, candidates, 3) == brute_force_top_k(
        queries, candidates, 3
    )


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [(0, [1, 2, 3]), (1, [4]), (2, []), (3, [-1, -1, -1, 9])]
    rows = [
        *valid_rows,
        valid_rows[1],
        (1, [5]),
        (4, None),
        (5, [1, None, 1]),
        (None, [9, 9, 9]),
    ]
    assert search(spark, rows, rows, 20) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert (
        search(spark, valid_rows[:1], valid_rows[:1], 20)
        == search(spark, [], rows, 20)
        == search(spark, rows, [], 20)
        == []
    )
    with pytest.raises(OverflowError):
        search(spark, [(0, [2**40])], [(1, [2**40])], 1)


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001, 1 / 64],
        [1.0, math.nan],
        [-math.inf],
        [None, 1.0],
        None,
        [],
    ]
    df = create_df(
        spark,
        pa.schema({"n": pa.int64(), "embedding": pa.list_(pa.float32())}),
        enumerate(embeddings),
    )
    vectors = [
        vector
        for _, vector in collect_sorted_tuples(
            df.select("n", quantise("embedding", 64))
        )
    ]
    assert vectors == [[32, -1, 1], None, None, None, None, []]


def test_nearest_embeddings_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir),
        sample_dir,
        "embeddings",
        NEAREST_EMBEDDINGS_SQL,
    )
