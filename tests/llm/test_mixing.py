"""Tests for temperature-based source mixing: exponent selection, token quotas and sampling."""

import math
from collections import Counter
from random import Random

import pytest

from kerbflow.llm.mixing import (
    MixRule,
    mix_sources,
    build_mixing_schedule,
    compute_source_weights,
)
from kerbflow.llm.plans import schedule_mixture
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    create_df,
    collect_dicts,
    sample,
    collect_sorted_tuples,
)

SOURCES = ["web"] * 900 + ["books"] * 150 + [None] * 40 + ["rare"] * 10
CORPUS = [
    (n, "word " * Random(n).randint(1, 20), None, source)
    for n, source in enumerate(SOURCES)
]
TOKEN_COUNTS = Counter(source for _, text, _, source in CORPUS for _ in text.split())


def collect_source_weights(spark, **rule):
    return {
        row["source"]: row
        for row in collect_dicts(
            compute_source_weights(
                create_df(spark, DOCUMENT_SCHEMA, CORPUS), MixRule(**rule)
            )
        )
    }


def test_exponent_meets_target_entropy(spark):
    source_stats = collect_source_weights(spark, target_entropy=0.9, most_epochs=1000)
    raw_weights = {
        source: n_tokens ** source_stats["web"]["exponent"]
        for source, n_tokens in TOKEN_COUNTS.items()
    }
    weights = {source: row["weight"] for source, row in source_stats.items()}
    assert weights == pytest.approx(
        {
            source: raw_weight / sum(raw_weights.values())
            for source, raw_weight in raw_weights.items()
        }
    )
    assert (
        0.9
        <= -sum(weight * math.log(weight, 4) for weight in weights.values())
        < 0.90001
    )


def test_epoch_limit_takes_precedence_and_entropy_extremes_are_exact(spark):
    assert (
        2.99
        < collect_source_weights(spark, target_entropy=1, most_epochs=3, budget=0.5)[
            "rare"
        ]["quota"]
        / TOKEN_COUNTS["rare"]
        <= 3
    )
    assert collect_source_weights(spark, target_entropy=1, most_epochs=1000)["rare"][
        "weight"
    ] == pytest.approx(0.25, abs=1e-5)
    assert {
        source: row["quota"]
        for source, row in collect_source_weights(spark, target_entropy=0.1).items()
    } == TOKEN_COUNTS


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(spark):
    rule = {"target_entropy": 0.9, "most_epochs": 6, "block_tokens": 200}
    quotas = {
        source: row["quota"]
        for source, row in collect_source_weights(spark, **rule).items()
    }
    schedule_df = build_mixing_schedule(
        create_df(spark, DOCUMENT_SCHEMA, CORPUS), MixRule(**rule)
    )
    sampled_rows = collect_dicts(schedule_df)
    sample_counts = Counter(row["doc_id"] for row in sampled_rows)
    for source, quota in quotas.items():
        for fraction in (0.5, 1):
            sampled_tokens = sum(
                row["n_tokens"]
                for row in sampled_rows
                if row["source"] == source and row["position"] < fraction
            )
            assert abs(sampled_tokens - fraction * quota) <= 10
        epochs = quota // TOKEN_COUNTS[source]
        assert {
            sample_counts[doc_id]
            for doc_id, *_, doc_source in CORPUS
            if doc_source == source
        } <= {epochs, epochs + 1}

    def get_book_order(epoch):
        book_rows = [
            row
            for row in sampled_rows
            if (row["source"], row["epoch"]) == ("books", epoch)
        ]
        return [
            row["doc_id"] for row in sorted(book_rows, key=lambda row: row["position"])
        ]

    assert get_book_order(0)[:100] != get_book_order(1)[:100]
    documents_df = create_df(spark, DOCUMENT_SCHEMA, CORPUS[::-1], partitions=7)
    mixed_df = mix_sources(documents_df, MixRule(**rule))
    assert mixed_df.columns == documents_df.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id"))
        == sample_counts
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                mix_sources(documents_df, MixRule(seed=1, **rule)), "doc_id"
            )
        )
        != sample_counts
    )


def test_handles_edge_case_documents(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "two copies")] * 2,
        (5, "long " * 500_000),
    ]
    documents_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    assert collect_sorted_tuples(
        build_mixing_schedule(documents_df), "doc_id", "n_tokens"
    ) == [(None, 2), (4, 2), (4, 2), (5, 500_000)]
    doubled_df = mix_sources(documents_df, MixRule(tokens="doc_id", budget=2))
    assert collect_sorted_tuples(doubled_df, "doc_id") == sorted(
        [row[:1] for row in rows[1:]] * 2
    )
    assert mix_sources(create_df(spark, DOCUMENT_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError):
        MixRule(budget=5, most_epochs=4)


def test_balanced_sample_schedules_each_document_once_with_native_plan(
    spark, sample_dir
):
    schedule_df = schedule_mixture(spark, sample_dir)
    assert collect_sorted_tuples(schedule_df, "doc_id") == sorted(
        (row["doc_id"],) for row in sample(sample_dir, "documents")
    )
    assert_native_plan(schedule_df)
