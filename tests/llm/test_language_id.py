"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import context_trees
from kerbflow.llm.language_id import (
    identify_languages,
    filter_identified,
    train_language_model,
)
from kerbflow.llm.plans import learn_languages, predict_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    prose,
    collect_dicts,
    sample,
    collect_sorted_tuples,
)

ORDER = 3
ALPHABETS = {"north": "aabcde", "south": "cdefgéé"}
TRAINING_ROWS = [
    (n, " ".join(prose(Random(n), 60, ALPHABETS[lang])), lang)
    for n, lang in enumerate([*ALPHABETS] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [*TRAINING_ROWS, (90, None, "mute"), (91, "xyz", None)],
        ),
        ORDER,
    )


def coded_bytes(text):
    return b"\xff" * ORDER + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def compute_reference_bits(training_texts, text):
    """Return the code length of the text in bits under a reference PPM model.

    Each byte escapes to successively shorter contexts, excluding symbols seen in the longer ones.
    """
    counts = defaultdict(Counter)
    for data in map(coded_bytes, training_texts):
        for i in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                counts[data[i - order : i]][data[i]] += 1
    data, bits = coded_bytes(text), 0
    for i in range(ORDER, len(data)):
        excluded = set()
        for byte_counts in filter(
            None, (counts.get(data[i - order : i]) for order in range(ORDER, -1, -1))
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[data[i]] or len(byte_counts)))
            if byte_counts[data[i]]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_window_boundaries(model, monkeypatch):
    monkeypatch.setattr(context_trees, "_WINDOW", 37)
    texts = [
        "a",
        "",
        "ÉÉC, 12 dab!",
        "zebra 語",
        TRAINING_ROWS[0][1],
        " ".join(prose(Random(99), 40, "abcdefgé")),
    ]
    training_sets = [
        [row[1] for row in TRAINING_ROWS if row[2] == lang] for lang in ALPHABETS
    ]
    expected = [
        [
            compute_reference_bits(training_texts, text)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert model.languages == tuple(ALPHABETS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts))[0], expected)


def test_pruned_model_respects_node_limit_and_probabilities_sum_to_one(spark):
    pruned_model = train_language_model(
        create_df(spark, DOCUMENT_SCHEMA, TRAINING_ROWS), ORDER, most_nodes=300
    )
    assert (
        100
        < sum(len(level.grams) for tree in pruned_model.trees for level in tree._levels)
        <= 300
    )
    for context in (b"abc", b"aa ", b"zzz", b"\xff\xff\xff"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
        )
        assert np.exp2(
            -pruned_model.trees[0].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_prunes_trees_only_when_total_nodes_exceed_limit(spark):
    labelled_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*TRAINING_ROWS, *((100 + n, "xy", f"rare{n}") for n in range(20))],
    )

    def get_tree_sizes(**train_kwargs):
        trees = train_language_model(labelled_df, ORDER, **train_kwargs).trees
        return sorted(sum(len(level.grams) for level in tree._levels) for tree in trees)

    full_sizes = get_tree_sizes()
    assert get_tree_sizes(most_nodes=sum(full_sizes)) == full_sizes
    pruned_sizes = get_tree_sizes(most_nodes=sum(full_sizes) - 1)
    assert sum(pruned_sizes) < sum(full_sizes) and Counter(full_sizes) - Counter(
        pruned_sizes
    ) == {full_sizes[-1]: 1}


def test_handles_edge_case_documents(spark, model):
    long_text = (
        " ".join(prose(Random(1), 20, ALPHABETS["north"])) + " fég cdé" * 500_000
    )
    rows = [(None, "abba abad"), (1, None), (2, ""), (3, "12 + ½ 😀")]
    rows += [(4, "géf féé"), (4, "géf féé"), (5, long_text), (6, "日本語")]
    documents_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    predictions = collect_sorted_tuples(
        identify_languages(documents_df, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions[:-1]] == [
        "north",
        "und",
        "und",
        "und",
        "south",
        "south",
        "south",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1
        for _, lang, score in predictions
    )
    identified_df = filter_identified(documents_df, model)
    assert (identified_df.columns, collect_sorted_tuples(identified_df, "doc_id")) == (
        documents_df.columns,
        [(None,), (4,), (4,), (5,)],
    )


def test_handles_tied_scores_and_empty_training_set(spark):
    tied_df = create_df(spark, DOCUMENT_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    assert (
        collect_sorted_tuples(
            identify_languages(tied_df, train_language_model(tied_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    empty_model = train_language_model(empty_df)
    assert (
        collect_sorted_tuples(identify_languages(tied_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert (
        identify_languages(empty_df, empty_model).count(),
        filter_identified(tied_df, empty_model).count(),
    ) == (0, 2)


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [
        (
            doc_id,
            "word",
            "secret" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "open",
        )
        for doc_id in range(30)
    ]
    assert learn_languages(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (None, "word", "secret")])
    ).languages == ("open",)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample(sample_dir, "documents")}
    predictions = collect_dicts(predict_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.99
    )
