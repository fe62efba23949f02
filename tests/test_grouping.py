import random
from collections import Counter

import pytest

from kerbflow.operators.grouping import (
    exact_percentiles,
    max_row_per_key,
    filter_small_groups,
    min_row_per_key,
)
from kerbflow.operators.skew import SALT, find_hot_keys, salt_hot_groups
from tests.rows import to_multiset, create_df, setting


@pytest.mark.parametrize("band_width", [None, 0.01, 3, 1000])
def test_exact_percentiles(spark, band_width):
    rng = random.Random(1)
    groups = {
        size: sorted(round(rng.gauss(0, 9), 1) for _ in range(size))
        for size in (1, 2, 20, 100, 333)
    }
    df = create_df(
        spark,
        "key int, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    percentiles = {"low": 1, "median": 50, "high": 85, "top": 100}
    expected = {
        (n, *(values[-(-n * p // 100) - 1] for p in percentiles.values()))
        for n, values in groups.items()
    }
    assert (
        set(
            to_multiset(
                exact_percentiles(df, ["key"], "value", percentiles, band_width)
            )
        )
        == expected
    )


@pytest.mark.parametrize("band_width", [None, 3])
@pytest.mark.parametrize("listed", [(), (2, 333, 999), (1, 2, 20, 333)])
def test_weighted_percentiles_are_independent_of_hot_keys(spark, band_width, listed):
    rng, sizes = random.Random(1), (1, 2, 20, 333)
    weighted_rows = [
        (size, float(rng.randrange(-9, 9)), rng.randrange(1, 5))
        for size in sizes
        for _ in range(size)
    ]
    groups = {
        size: sorted(
            v for key, v, weight in weighted_rows if key == size for _ in range(weight)
        )
        for size in sizes
    }
    percentiles = {"low": 1, "median": 50, "high": 85, "top": 100}
    expected = {
        (key, *(values[-(-len(values) * p // 100) - 1] for p in percentiles.values()))
        for key, values in groups.items()
    }
    df = create_df(spark, "key int, value double, times bigint", weighted_rows)
    hot_keys_df = create_df(spark, "key int", zip(listed))
    assert to_multiset(
        exact_percentiles(
            df, ["key"], "value", percentiles, band_width, "times", hot_keys_df
        )
    ) == Counter(expected)


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize(("partitions", "expected"), [(1, {0}), (4, {0, 1})])
def test_hot_keys_depend_on_row_fraction_not_absolute_count(
    spark, scale, partitions, expected
):
    counts = [(0, 100), (0, 100), (1, 30), *((key, 10) for key in range(2, 79))]
    df = create_df(
        spark, "key int, times bigint", [(key, count * scale) for key, count in counts]
    )
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        assert {
            key for (key,) in to_multiset(find_hot_keys(df, ["key"], "times"))
        } == expected


def test_min_and_max_row_per_key_order_nulls_first_and_strings_by_code_point(spark):
    df = create_df(
        spark,
        "key int, a string, b int",
        [(1, None, 9), (1, "￮", 5), (1, "😀", None), (1, "😀", 0)],
    )
    assert set(to_multiset(min_row_per_key(df, ["key"], ["a", "b"]))) == {(1, None, 9)}
    assert set(to_multiset(max_row_per_key(df, ["key"], ["a", "b"]))) == {(1, "😀", 0)}


def test_filter_small_groups_keeps_all_rows_of_small_groups(spark):
    rows = [(size, member) for size in (1, 2, 3, 50) for member in range(size)]
    assert set(
        to_multiset(
            filter_small_groups(
                create_df(spark, "key int, member int", rows), ["key"], 3
            )
        )
    ) == set(rows[:3])


def test_salting_splits_only_hot_group_and_preserves_join_result(spark):
    facts = [("hot", n) for n in range(1000)] + [("cold", n) for n in range(20)]
    labels = [("hot", "x"), ("hot", "y"), ("cold", "z"), ("unused", "w")]
    salted_df, replicated_df = salt_hot_groups(
        create_df(spark, "key string, n int", facts),
        create_df(spark, "key string, label string", labels),
        ["key"],
        100,
    )
    bucket_sizes = to_multiset(salted_df.select("key", SALT))
    assert (
        bucket_sizes["cold", 0] == 20
        and len(bucket_sizes) == 11
        and max(bucket_sizes.values()) < 150
    )
    expected = Counter(
        (key, n, label)
        for key, n in facts
        for label_key, label in labels
        if key == label_key
    )
    assert (
        to_multiset(salted_df.join(replicated_df, ["key", SALT]).drop(SALT)) == expected
    )


def test_non_pairwise_salting_caps_replication_at_salted_row_count(spark):
    facts_df, labels_df = (
        spark.range(size).selectExpr("'hot' AS key", "id") for size in (1000, 250)
    )
    _, replicated_df = salt_hot_groups(
        facts_df, labels_df, ["key"], rows_per_salt=10, pairwise=False
    )
    assert replicated_df.count() == 1000


def test_salts_all_hot_groups_regardless_of_count_or_size(spark):
    df = spark.range(230_000).selectExpr("if(id < 220000, id div 2, -1) AS key")
    _, replicated_df = salt_hot_groups(df, df.distinct(), ["key"], rows_per_salt=1)
    assert replicated_df.count() == 230_000
