"""Tests comparing the Jaccard join and its T-occurrence search with brute-force implementations."""

import re
from collections import Counter
from itertools import pairwise
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from kerbflow.llm import jaccard_join
from kerbflow.llm.batches import lengths_to_offsets
from kerbflow.llm.cliques import find_cliques
from kerbflow.llm.divide_skip import InvertedIndex, merge_skip
from kerbflow.llm.frames import document_key, sanitize_text
from kerbflow.llm.jaccard_join import drop_near_duplicates, link_documents
from kerbflow.llm.plans import GROUP_NEAR_DUPLICATES_SQL, group_near_duplicates
from kerbflow.llm.shingles import (
    _find_shared_shingles,
    _count_private_shingles,
    _emit_shingle_messages,
    compute_shingle_stats,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    create_df,
    sort_nulls_first,
    prose,
    collect_sorted_tuples,
)
from tests.rows import setting


def get_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_jaccard_clusters(rows, width=5, percent=75):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    shingle_sets = [get_shingles(text, width) for _, text in rows]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    components = {}
    for start in range(len(rows)):
        if start not in components:
            visited, frontier = {start}, {start}
            while frontier := {j for i in frontier for j in adjacency[i]} - visited:
                visited |= frontier
            components |= dict.fromkeys(
                visited, min({rows[i][0] for i in visited} - {None}, default=None)
            )
    return sort_nulls_first(
        (doc_id, len(shingle_sets[i]), components[i], len(adjacency[i]))
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates(rng):
    """Generate shuffled (doc_id, text) rows with several kinds of overlap.

    Includes a large cluster near the similarity threshold, a chain of incremental edits,
    exact duplicates, and otherwise unrelated documents that share a passage.
    """

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
        return words

    base_words = prose(rng, 70)
    passage = prose(rng, 40)
    edit_chain = [prose(rng, 60)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(apply_random_edits(base_words, rng.randint(0, 4)) for _ in range(260)),
        *[edit_chain[7]] * 30,
    ]
    texts += [passage + prose(rng, rng.randint(0, 20)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(80)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, start=-9)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12)).filter(bool).map(sorted), max_size=9),
    st.integers(1, 6),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    values = [value for postings in posting_lists for value in postings]
    expected = sorted(
        value for value, count in Counter(values).items() if count >= min_count
    )
    assert (
        merge_skip(
            values,
            pairwise(lengths_to_offsets([len(postings) for postings in posting_lists])),
            min_count,
        )
        == expected
    )


def test_inverted_index_finds_all_sets_meeting_min_overlap():
    rng = Random(3)
    sets = [
        {int(rng.expovariate(0.05)) + n // 70 * 9 for _ in range(rng.randint(1, 40))}
        for n in range(300)
    ]
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    for query in sets[::5]:
        for min_overlap in (1, 2, 7, 15):
            actual = zip(
                *index.overlapping(np.array(sorted(query | {-1})), min_overlap)
            )
            overlaps = enumerate(len(query & candidate) for candidate in sets)
            assert list(actual) == [
                (set_id, overlap)
                for set_id, overlap in overlaps
                if overlap >= min_overlap
            ]


def test_shingle_stats_count_private_shingles(spark):
    rows = generate_near_duplicates(Random(0))
    doc_frequency = Counter(
        shingle for _, text in rows for shingle in get_shingles(text, 5)
    )
    stats_df = compute_shingle_stats(
        create_df(spark, DOCUMENT_SCHEMA, rows).select(
            document_key(), sanitize_text("text")
        ),
        5,
    )
    expected = [
        (doc_id, sum(doc_frequency[shingle] == 1 for shingle in get_shingles(text, 5)))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(stats_df, "key.doc_id", "n_private") == expected


def test_task_retries_do_not_overcount_private_shingles(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    texts = [" ".join(prose(Random(seed), 50)) for seed in (1, 2, 2)]

    def run_task_attempt(doc_ids):
        batch = pa.RecordBatch.from_pylist(
            [
                {"key": {"doc_id": doc_id, "text_hash": 0}, "text": texts[doc_id]}
                for doc_id in doc_ids
            ]
        )
        return _find_shared_shingles(
            pa.Table.from_batches(_emit_shingle_messages([batch], width=5, buckets=4))
        )

    first_attempt = run_task_attempt([0, 1, 2])
    second_attempt = run_task_attempt([2, 1, 0])
    assert first_attempt["run"][0] != second_attempt["run"][0]
    assert _count_private_shingles(first_attempt)["n_private"].to_pylist() == [46, 0, 0]
    assert _count_private_shingles(first_attempt[:3])["n_private"].to_pylist() == [
        0,
        0,
        0,
    ]
    assert len(_count_private_shingles(second_attempt[3:])) == 0


@pytest.mark.parametrize(
    ("width", "percent", "shard_shingles"),
    [(5, 75, 200_000), (5, 75, 2000), (2, 50, 9000)],
)
def test_components_and_link_counts_match_brute_force_across_shard_sizes(
    spark, monkeypatch, width, percent, shard_shingles
):
    monkeypatch.setattr(jaccard_join, "_VISITORS_PER_TASK", 40)
    rows = generate_near_duplicates(Random(shard_shingles))
    result_df = link_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows), width, percent, shard_shingles
    )
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_clusters(
        rows, width, percent
    )


def test_clique_includes_only_sets_within_distance_bound(spark):
    core = list(range(56))
    within_bound = {bytes([n]): core + [100 + n] for n in range(9)}
    within_bound |= {
        b"swaps 4": core[4:] + [60, 61, 62, 63],
        b"lacks 7": core[7:],
        b"adds 9": list(range(65)),
    }
    beyond_bound = {
        b"swaps 4, adds 1": list(range(4, 61)),
        b"lacks 8": core[8:],
        b"adds 10": list(range(66)),
    }
    table = pa.table(
        {
            "fingerprint": [*within_bound, *beyond_bound],
            "shingles": [*within_bound.values(), *beyond_bound.values()],
        }
    )
    sets_df = spark.createDataFrame(table).selectExpr("*", "1 AS copies")
    anchors_df = sets_df.selectExpr("fingerprint", "shingles[0] AS anchor")
    anchor_counts_df = (
        anchors_df.filter("anchor = 0")
        .groupBy("anchor")
        .count()
        .withColumnRenamed("count", "members")
    )
    assert collect_sorted_tuples(
        find_cliques(sets_df, anchors_df, anchor_counts_df, 75)
    ) == sorted((fingerprint, 1, 0) for fingerprint in within_bound)


def test_only_outliers_probe_other_shards_of_dense_cluster(spark, monkeypatch):
    rng = Random(8)
    captured_routes = []
    original_search = jaccard_join._search
    base_words = prose(rng, 120)

    def make_variant(n_edits):
        edit_positions = set(rng.sample(range(5, 115, 5), n_edits))
        return " ".join(
            prose(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    def search_spy(sets_df, routes_df, percent):
        captured_routes.extend(
            collect_sorted_tuples(routes_df, "fingerprint", "shard", "resident")
        )
        return original_search(sets_df, routes_df, percent)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    cluster = [make_variant(1) for _ in range(500)]
    outliers = [make_variant(n_edits) for n_edits in (2, 2, 2, 3, 3, 4)]
    rows = list(enumerate([*outliers, *cluster, *cluster[:9], *outliers[:2]]))
    assert collect_sorted_tuples(
        link_documents(create_df(spark, DOCUMENT_SCHEMA, rows), shard_shingles=4000)
    ) == brute_force_jaccard_clusters(rows)
    assert len({shard for _, shard, _ in captured_routes}) > 20
    assert (
        0
        < len(
            {
                fingerprint
                for fingerprint, _, is_resident in captured_routes
                if not is_resident
            }
        )
        <= len(outliers)
    )


def test_finds_cross_clique_links_with_broadcast_disabled(spark, monkeypatch):
    clique_ids = set()

    def find_and_split_cliques(*args):
        cliques_df = find_cliques(*args)
        split_df = cliques_df.selectExpr(
            "fingerprint",
            "copies",
            "xxhash64(clique, crc32(fingerprint) % 3) AS clique",
        )
        clique_ids.update(collect_sorted_tuples(split_df, "clique"))
        return split_df

    monkeypatch.setattr(jaccard_join, "find_cliques", find_and_split_cliques)
    monkeypatch.setattr("kerbflow.operators.skew._BROADCAST_BYTES", -1)
    rows = generate_near_duplicates(Random(9))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert collect_sorted_tuples(
            link_documents(create_df(spark, DOCUMENT_SCHEMA, rows), shard_shingles=1000)
        ) == brute_force_jaccard_clusters(rows)
    assert len(clique_ids) >= 3


def test_handles_edge_case_documents(spark):
    long_doc_words = prose(Random(5), 200_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\r\n"), (3, " \t\r\n")],
        *[
            (4, "Two\x0bWords"),
            (5, " two words "),
            (6, "two\u00a0words"),
            (7, "É"),
            (8, "é"),
            (9, "two words\0"),
        ],
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f x")],
        *[
            (13, "same row"),
            (13, "same row"),
            (13, "same id"),
            (None, "same id"),
            (None, "nameless"),
        ],
        *[
            (15, " ".join(long_doc_words)),
            (14, " ".join(long_doc_words[20_000:])),
            (16, " ".join(long_doc_words[:100_000])),
        ],
    ]
    documents_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    assert collect_sorted_tuples(
        link_documents(documents_df)
    ) == brute_force_jaccard_clusters(rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 1, 2, 3, 3, 4, 6, 7, 8, 9, 10, 12, 13, 13, 14, 16]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        group_near_duplicates(spark, sample_dir),
        sample_dir,
        "documents",
        GROUP_NEAR_DUPLICATES_SQL,
    )
