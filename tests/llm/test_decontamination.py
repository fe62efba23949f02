"""Tests for benchmark decontamination. All questions are synthetic."""

from random import Random

import pyarrow as pa

from kerbflow.llm.decontamination import drop_contaminated, flag_contamination
from kerbflow.llm.plans import find_benchmark_leaks
from kerbflow.llm.templates import NAME, NUMBER, PRONOUN, UNIT, WORD, Canonicaliser
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    create_df,
    sort_nulls_first,
    prose,
    collect_dicts,
    sample,
    collect_sorted_tuples,
)

QUESTION_TEMPLATE = """{} walks {} {} to the market and {} walks {} {} back from it.
    So how much farther does {} walk than {} on {} way?"""
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "km", "Bob", 5, "km", "Alice", "Bob", "her"
)
PASSAGE = prose(Random(0), 40)
BENCHMARK_ITEMS = [
    (7, BENCHMARK_QUESTION),
    (9, BENCHMARK_QUESTION),
    (8, " ".join(PASSAGE)),
    (3, "which gas do plants absorb"),
]
BENCHMARK_ITEMS += [(4, "Is 2 > 1?"), (5, None), (6, "")]


def embedded(text, seed=0):
    return " ".join(
        [*prose(Random(seed + 100), 30), text, *prose(Random(seed + 200), 30)]
    )


def test_canonicaliser_assigns_token_types():
    tokens = Canonicaliser().tokens(
        pa.array(["Émile paid $1,250.50 for twelve LOUD 5kg bags—his", "", "水果"])
    )
    sentence_kinds = [
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        PRONOUN,
    ]
    assert tokens.kinds.tolist() == [*sentence_kinds, WORD, WORD]
    assert tokens.offsets.tolist() == [0, 11, 11, 13]


def test_flags_only_verbatim_and_consistent_template_matches(spark):
    rewritten = QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "miles", "Omar", "one", "mile", "Zoë", "Omar", "his"
    )
    other_rewrite = QUESTION_TEMPLATE.format(
        "Kim", 3, "m", "Lee", 4, "m", "Kim", "Lee", "her"
    )
    cases = [
        (BENCHMARK_QUESTION, 7, "verbatim"),
        (BENCHMARK_QUESTION.upper().replace(" ", "!!\n"), 7, "verbatim"),
        (rewritten, 7, "template"),
        (f"{rewritten} {other_rewrite}", 7, "template"),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", 1, "miles", "Omar", 2, "kg", "Pat", "Sam", "his"
            ),
            None,
            None,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", 1, "km", "Zoë", 2, "km", "Zoë", "Zoë", "his"
            ),
            None,
            None,
        ),
        (" ".join(PASSAGE[20:33]), 8, "verbatim"),
        (" ".join([*PASSAGE[:10], "inserted", *PASSAGE[10:20]]), 8, "verbatim"),
        (" ".join(PASSAGE[20:32]), None, None),
        ("Which gas do plants absorb?", 3, "verbatim"),
        ("Is 2 > 1? Alice and Bob walk 12 km to the market.", None, None),
    ]
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, embedded(text, doc_id)) for doc_id, (text, *_) in enumerate(cases)],
    )
    result_df = flag_contamination(
        documents_df, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "match"
    ) == [
        (doc_id, bool(match), int(bool(match)), item_id, match)
        for doc_id, (_, item_id, match) in enumerate(cases)
    ]


def test_flags_verbatim_copies_of_mostly_numeric_items(spark):
    items = [
        "Find the mean of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39",
        "What is 347 * 29 + 1180 / 4 - 63 * 17?",
        "Add 5 km, 300 m, 20 cm",
        "17 + 4 * 9 - 2",
        "Sum " + "0 " * 20,
    ]
    clean_texts = [
        "What is 346 * 28 + 1181 / 5 - 64 * 18?",
        "Add 6 kg, 200 g, 10 mg",
        "1 2 3 4 5 6 7 8 9 8 7 6",
        "0 " * 8,
    ]
    texts = [*items, *(item.upper() for item in items), *clean_texts]
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, embedded(text, doc_id)) for doc_id, text in enumerate(texts)],
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    flagged_df = flag_contamination(documents_df, benchmark_df).filter("contaminated")
    expected = [(doc_id, 1, doc_id % 5, 1.0, "verbatim") for doc_id in range(10)]
    assert (
        collect_sorted_tuples(
            flagged_df, "doc_id", "n_items", "item_id", "coverage", "match"
        )
        == expected
    )
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df), "doc_id"
    ) == [(doc_id,) for doc_id in range(10, 14)]


def test_handles_edge_case_rows(spark):
    long_text = "filler words " * 300_000 + f"{' '.join(PASSAGE)} {BENCHMARK_QUESTION}"
    clean_rows = [(1, None), (2, ""), (3, "clean"), (None, "clean")]
    clean_rows += [(5, " ".join(PASSAGE[:7])), (6, " ".join(PASSAGE[7:14]))]
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            *clean_rows,
            (3, BENCHMARK_QUESTION),
            (3, BENCHMARK_QUESTION),
            (None, BENCHMARK_QUESTION),
            (4, long_text),
        ],
        partitions=1,
    )
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (None, "an item that has no id at all")],
    )
    result_df = flag_contamination(documents_df, benchmark_df)
    assert result_df.count() == 10
    flagged_rows = collect_sorted_tuples(
        result_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert flagged_rows == [(None, 1, 7), (3, 1, 7), (3, 1, 7), (4, 2, 7)]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (clean_df.columns, collect_sorted_tuples(clean_df, "doc_id", "text")) == (
        documents_df.columns,
        sort_nulls_first(clean_rows),
    )
    assert (
        drop_contaminated(documents_df, create_df(spark, BENCHMARK_SCHEMA, [])).count()
        == 10
    )
    assert (
        flag_contamination(create_df(spark, DOCUMENT_SCHEMA, []), benchmark_df).count()
        == 0
    )


def test_sample_matches_brute_force_13_gram_search(spark, sample_dir):
    def get_ngrams(text):
        words = "".join(
            character if character.isalnum() else " " for character in text.lower()
        ).split()
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(get_ngrams(item["text"]) for item in sample(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(get_ngrams(row["text"]))
        for row in sample(sample_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["contaminated"]
        for row in collect_dicts(find_benchmark_leaks(spark, sample_dir))
    } == expected
