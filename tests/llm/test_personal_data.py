"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.boosting import BoostedTrees
from kerbflow.llm.personal_data import find_personal_data, redact, train_span_model
from kerbflow.llm.personal_spans import (
    KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from kerbflow.llm.plans import locate_personal_data, read_table
from kerbflow.llm.span_examples import generate_labelled_examples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    prose,
    collect_dicts,
    sample,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *"@.-+_ (%é\n:a0",
    "255",
    "256",
    "555",
    "1.2.",
    "4111 1111 ",
    "1111 1111",
]
TEXT_FRAGMENTS += ["x@y.z", " at ", " dot ", "[at]", "(dot)"]
CARD_NUMBERS = [
    "4111111111111111",
    "5555555555554444",
    "4012888888881881",
    "5105105105105100",
    "4242424242424242",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_span_model(read_table(spark, sample_dir, "documents"))


def find_reference_spans(text):
    """Return the expected base spans using simple reference regexes."""

    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_valid_card(value):
        luhn_sum = sum(
            digit + i % 2 * (digit - 9 * (digit > 4))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match)
        for kind, (pattern, _) in enumerate(rules)
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert find_base_spans(text) == find_reference_spans(text)
    if find_base_spans(text) or list(find_candidate_spans(text)):
        assert pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    ("kind", "before", "value"),
    [
        ("email", "", "jane.doe [at] example [dot] org"),
        ("email", "write to ", "jane at example dot com"),
        ("ip", "", "203[.]0[.]113[.]7"),
        ("ip", "from ", "2001:db8:85a3::8a2e:370:7334"),
        ("card", "", "4111.1111.1111.1111"),
        ("card", "credit card number ", "4111 1111 1111 1112"),
        ("phone", "", "(415) 555-0132"),
        ("phone", "Telefon: ", "030 5555 0132"),
        ("phone", "call ", "4155550132"),
    ],
)
def test_model_detects_obfuscated_and_local_formats(model, kind, before, value):
    text = f"é😀 some words {before}{value}, and more"
    ((detected_kind, start, end, _, is_base),) = model.find(text)
    assert (detected_kind, text[start:end], is_base) == (kind, value, False)


@pytest.mark.parametrize("gap", [" ", " / ", " - "])
@pytest.mark.parametrize("inner", ["", " ", "-", "."])
def test_detects_all_consecutive_card_numbers(model, inner, gap):
    cards = [inner.join(re.findall("....", card)) for card in CARD_NUMBERS]
    text = f"some words {gap.join(cards)} and more"
    assert [(kind, text[start:end]) for kind, start, end, *_ in model.find(text)] == [
        ("card", card) for card in cards
    ]


@pytest.mark.parametrize(
    ("kind", "before", "values", "after"),
    [
        ("card", "order 83920174 ", ["4111 1111 1111 1111"], " 12/27"),
        ("card", "order 583920 ", ["5555555555554444"], " 03/29 123"),
        ("phone", "", [f"(415) 555-01{n}" for n in range(30, 42)], ""),
        ("phone", "", [f"415-555-01{n}" for n in range(30, 42)], ""),
        ("phone", "Telefon: ", [f"030 5555 01{n}" for n in range(30, 42)], ""),
        ("phone", "call ", [f"41555501{n}" for n in range(30, 42)], ""),
        (None, " ".join(map(str, [*range(1, 400), *range(1950, 2030)])), [], ""),
    ],
    ids=range(7),
)
def test_detects_spans_within_number_sequences(model, kind, before, values, after):
    text = f"some words {before}{' '.join(values)}{after}, and more"
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end, *_ in model.find(text)
    ] == [(kind, v) for v in values]


def test_no_false_positives_on_values_resembling_pii(model):
    text = """On 2021-03-04 at 12:30:45 (or 04.03.2021) order 4155550132 of 1 250 000 parts cost $1234567 in total.
        It is in ISBN 978-3-16-148410-0, from 1990-2005, with pi near 3.14159265 and build 10.0.19041.1234. Find
        us at example.com or in std::vector under 4111111111111112 and 999.300.400.500 since 1612345678."""
    assert model.find(text) == []


def test_precision_recall_and_calibration_on_held_out_examples(model):
    contexts = [" ".join(prose(Random(n), 15)) for n in range(50)]
    true_positives = 0
    probabilities = []
    n_positives = 0
    for text, expected_span in generate_labelled_examples(contexts, 2000, seed=99):
        if not find_base_spans(text):
            spans = model.find(text)
            n_positives += expected_span is not None
            probabilities += [span[3] for span in spans]
            true_positives += any(
                (KINDS.index(kind), start, end) == expected_span
                for kind, start, end, *_ in spans
            )
    assert true_positives > 0.96 * n_positives and true_positives > 0.97 * len(
        probabilities
    )
    assert np.mean(probabilities) == pytest.approx(
        true_positives / len(probabilities), abs=0.03
    )


def test_boosting_learns_probabilities_of_noisy_feature_interaction():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 32, (9000, 4))
    true_probabilities = np.where(
        (features[:, 0] > 9) ^ (features[:, 2] > 20), 0.9, 0.2
    )
    labels = rng.random(9000) < true_probabilities
    trees = BoostedTrees.fit(features[:4000], labels[:4000], trees=15, depth=2)
    trees = trees.calibrated(features[4000:7000], labels[4000:7000])
    assert (
        np.abs(trees.probabilities(features[7000:]) - true_probabilities[7000:]).mean()
        < 0.04
    )


def test_redacts_edge_case_documents(spark, model):
    filler = "a" * 400_000 + " @ " + "7" * 400_000 + " x " + "1 " * 100_000 + "end "
    texts = [
        None,
        "",
        "😀 a@b.example",
        "😀 a@b.example",
        "+4222222222222 or (415) 555-0132",
        filler + "192.0.2.1",
    ]
    expected_texts = [
        "",
        "",
        "😀 <EMAIL>",
        "😀 <EMAIL>",
        "<PHONE> or <PHONE>",
        filler + "<IP>",
    ]
    doc_ids = [None, 1, 2, 2, 3, 4]
    redacted_df = redact(create_df(spark, DOCUMENT_SCHEMA, zip(doc_ids, texts)), model)
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        zip(doc_ids, expected_texts)
    )
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert (
        find_personal_data(empty_df, train_span_model(empty_df, examples=600)).count()
        == 0
    )


def test_sample_retains_base_spans_without_false_positives(spark, sample_dir):
    def format_spans(spans):
        return ",".join(
            f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans)
        )

    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(locate_personal_data(spark, sample_dir))
    }
    for document in sample(sample_dir, "documents"):
        row, spans = results_by_id.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        # The reference regex merges two adjacent valid card numbers into one overlong match, so the model must add them.
        single_card_spans = {
            (2, *m.span())
            for m in re.finditer("[0-9]+", document["text"])
            if find_reference_spans(m[0])
        }
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row["spans"] == format_spans(single_card_spans.union(spans))
        assert [row[f"n_{name}"] for name in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in range(4)
        ]
    assert not results_by_id
