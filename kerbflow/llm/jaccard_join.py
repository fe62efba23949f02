"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Use corpus-wide shingle statistics to prune documents with too few shared shingles, and deduplicate equal sets.
2. In a group too large for one task, treat the sets near its core as a clique with known links (``cliques``).
3. Partition all sets into index shards of bounded size, co-locating most similar sets.
4. Apply prefix filtering: similar sets share some of their rarest shingles, so each set probes only the
   shards with enough prefix overlap.
5. Query each shard with its resident (indexed) and probe sets using T-occurrence search (``divide_skip``).
   Shards emit link counts and a spanning forest instead of all pairs, and the forests are merged into components.

Nothing is capped or sampled. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbflow.llm.batches import (
    map_batches,
    lengths_to_offsets,
    slice_batches,
    make_batch_converter,
)
from kerbflow.llm.cliques import build_clique_edges, find_cliques
from kerbflow.llm.divide_skip import InvertedIndex
from kerbflow.llm.frames import document_key, to_keyed_rows, sanitize_text
from kerbflow.llm.shingles import fingerprint, compute_shingle_stats, shingle_sets
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.skew import (
    SALT,
    join_aggregate,
    broadcast_if_small,
    salt_hot_groups,
    repartition_by_keys,
)
from kerbflow.workspace import materialize

# Shingles in at most this many sets count as equally rare. Shingle order does not affect the resulting links.
_RARE = 16
_SET_OVERHEAD = 64
# The prefix length and the required prefix matches each grow by one per this many shingles of minimum overlap.
_OVERLAP_PER_EXTRA = 32
_VISITORS_PER_TASK = 2000
# Clique shards have non-negative ids. All other shards have the sign bit set, so they sort first.
_SIGN_BIT = -(1 << 63)
_FOREST = "src binary, dst binary, links long"


def link_documents(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    shard_shingles: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each (``doc_id``, ``text``) row.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``
    per cent. ``component_id`` is the minimum id in the connected component, and ``n_links`` counts directly
    linked rows. ``shard_shingles`` bounds the index size per task and does not affect the result.

    Null texts and texts without words have no shingles or links, and long texts are never truncated. Duplicate
    rows link to each other. Rows with a null id are linked normally, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    return _find_components(documents, width, percent, shard_shingles).selectExpr(
        "key.doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    shard_shingles: int = 200_000,
) -> DataFrame:
    """Keep the row with the minimum id in each ``link_documents`` component, preserving all columns.

    Ties between rows with the same id and text are broken by the lowest row hash. Rows without words have
    no links, so they are all kept.
    """
    linked = _find_components(documents, width, percent, shard_shingles).filter(
        "n_links > 0"
    )
    key_counts = linked.groupBy("key", expr("key = leader AS leads")).count()
    duplicate_keys = broadcast_if_small(key_counts.filter("NOT leads OR count > 1"))
    rows = to_keyed_rows(documents)
    tied_rows = rows.join(duplicate_keys.filter("leads"), "key", "left_semi")
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return (
        rows.join(duplicate_keys, "key", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _find_components(
    documents: DataFrame, width: int, percent: int, shard_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and ``leader``, its component's representative key."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 per cent"
        )
    texts = documents.select(document_key(), sanitize_text("text"))
    stats = materialize(compute_shingle_stats(texts, width))
    is_candidate = expr(
        f"n_shingles > 0 AND 100 * (n_shingles - n_private) >= {percent} * n_shingles"
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias("first")
    groups = materialize(
        stats.filter(is_candidate)
        .groupBy("fingerprint")
        .agg(min_key, count("*").alias("copies"))
    )

    candidates = texts.join(
        broadcast_if_small(groups.select("first.key", "copies")), "key"
    ).dropDuplicates(["key"])
    sets = materialize(
        map_batches(
            candidates,
            partial(_to_shingle_sets, width=width),
            "fingerprint binary, copies long, shingles array<long>",
        )
    )
    forest = materialize(_build_spanning_edges(sets, percent, shard_shingles))

    components = connected_components(forest.filter("src != dst")).withColumnRenamed(
        "node", "fingerprint"
    )
    link_counts = forest.groupBy(col("src").alias("fingerprint")).agg(
        F.sum("links").alias("links")
    )
    members = materialize(
        groups.join(components, "fingerprint", "left")
        .join(link_counts, "fingerprint", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "nvl(component, fingerprint) AS component",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    leaders = members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    assignments = join_aggregate(members, leaders, ["component"]).select(
        "fingerprint", "leader", "n_links"
    )
    return stats.join(assignments, "fingerprint", "left").selectExpr(
        "key", "n_shingles", "nvl(leader, key) AS leader", "nvl(n_links, 0) AS n_links"
    )


def _build_spanning_edges(
    sets: DataFrame, percent: int, shard_shingles: int
) -> DataFrame:
    """Build edges spanning the similarity graph. Summing ``links`` by ``src`` gives its number of linked rows."""
    prefixes = _compute_prefixes(sets, percent)
    hot_anchors = _find_oversized_keys(prefixes, "anchor", shard_shingles)
    if hot_anchors.isEmpty():
        cliques = sets.selectExpr(
            "fingerprint", "copies", "bigint(NULL) AS clique"
        ).limit(0)
    else:
        cliques = find_cliques(sets, prefixes, hot_anchors, percent)
    routes = _route_to_shards(
        prefixes.join(cliques, "fingerprint", "left"), shard_shingles
    )
    return _search(sets, routes, percent).unionByName(build_clique_edges(cliques))


def _to_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "fingerprint": [fingerprint(shingles) for shingles in sets],
                "copies": batch["copies"],
                "shingles": pa.ListArray.from_arrays(
                    offsets, np.concatenate(sets).view(np.int64)
                ),
            }
        )


def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's ``prefix`` (its rarest shingles), ``meets`` (required prefix matches) and ``anchor``.

    Shingles are ordered by frequency magnitude (log2), then by hash. If two prefixes are each at least n longer
    than the allowed difference between their sets, they share n shingles. Larger sets use a larger n, so that a
    coincidentally shared phrase does not trigger a shard probe. The anchor is the first shingle of the highest
    magnitude in the prefix, and tends to be the same for near-duplicates.
    """
    postings = sets.select("fingerprint", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().filter(col("count") > _RARE)
    magnitudes = broadcast_if_small(
        counts.selectExpr("shingle", "int(log2(count)) AS magnitude"), row_bytes=32
    )
    common = postings.join(magnitudes, "shingle").groupBy("fingerprint")
    common = common.agg(
        sort_array(collect_list(struct("magnitude", "shingle"))).alias("common")
    )
    with_lengths = sets.join(common, "fingerprint", "left").selectExpr(
        "fingerprint",
        "shingles",
        "nvl(common, array()) AS frequent",
        "bigint(size(shingles)) AS size",
        f"(size * {percent} + 99) div 100 AS overlap",
        f"int(size - overlap + 1 + overlap div {_OVERLAP_PER_EXTRA}) AS length",
        "slice(frequent, 1, int(greatest(0, length - size + size(frequent)))) AS needed",
    )
    return materialize(
        with_lengths.selectExpr(
            "fingerprint",
            "size",
            f"1 + overlap * {percent} div {100 * _OVERLAP_PER_EXTRA} AS meets",
            "concat(slice(array_except(shingles, frequent.shingle), 1, length), needed.shingle) AS prefix",
            "nvl(get(filter(needed, n -> n.magnitude = element_at(needed, -1).magnitude), 0).shingle, prefix[0])"
            " AS anchor",
        )
    )


def _find_oversized_keys(
    prefixes: DataFrame, key: str, shard_shingles: int
) -> DataFrame:
    """Find ``key`` values that exceed one shard, with their set count (``members``) and shard count (``parts``)."""
    n_shards = ceil(F.sum(col("size") + _SET_OVERHEAD) / shard_shingles).alias("parts")
    sizes = prefixes.groupBy(key).agg(count("*").alias("members"), n_shards)
    return broadcast_if_small(sizes.filter("parts > 1 AND members > 1"))


def _assign_home_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Add each set's ``shard`` and ``home``, the probe routing key that identifies its shard or its whole clique."""
    keyed = prefixes.withColumn(
        "kin", xxhash64(coalesce("clique", "anchor"), isnull("clique"))
    )
    keyed = keyed.join(
        _find_oversized_keys(keyed, "kin", shard_shingles), "kin", "left"
    )
    shard_hash = expr("xxhash64(kin, pmod(xxhash64(fingerprint), nvl(parts, 1)))")
    non_clique_shard = when(isnull("clique"), shard_hash.bitwiseOR(_SIGN_BIT))
    shard, home = (
        coalesce(non_clique_shard, shiftrightunsigned(bits, 1))
        for bits in (shard_hash, col("kin"))
    )
    return keyed.withColumns({"shard": shard, "home": home})


def _route_to_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Route each set to its own shard and to the shards it must probe, which have a greater ``home``.

    Returns ``fingerprint``, ``shard`` and ``resident``.
    """
    assigned = _assign_home_shards(prefixes, shard_shingles)
    postings = assigned.select(
        "fingerprint", "meets", "home", explode("prefix").alias("shingle")
    )
    bounds = postings.groupBy("shingle").agg(
        F.min("home").alias("first"), F.max("home").alias("last")
    )
    postings = postings.join(
        broadcast_if_small(
            bounds.filter("first < last").select("shingle"), row_bytes=16
        ),
        "shingle",
    )
    homes_by_shingle = postings.groupBy("shingle").agg(
        collect_set("home").alias("homes")
    )
    candidates = join_aggregate(postings, homes_by_shingle, ["shingle"]).selectExpr(
        "fingerprint", "meets", "filter(homes, other -> other > home) AS homes"
    )
    candidates = (
        candidates.filter("size(homes) > 0")
        .groupBy("fingerprint", "meets", "homes")
        .count()
    )
    prefix_matches = candidates.withColumn("home", explode("homes")).groupBy(
        "fingerprint", "meets", "home"
    )
    probes = prefix_matches.agg(F.sum("count").alias("met")).filter("met >= meets")
    clique_shards = (
        assigned.filter("clique IS NOT NULL").select("home", "shard").distinct()
    )
    probes = join_aggregate(probes, clique_shards, ["home"], "left")
    probes = probes.selectExpr(
        "fingerprint", "nvl(shard, home) AS shard", "false AS resident"
    )
    return materialize(
        assigned.selectExpr("fingerprint", "shard", "true AS resident").unionByName(
            probes
        )
    )


def _search(sets: DataFrame, routes: DataFrame, percent: int) -> DataFrame:
    """Return spanning edges for the links outside cliques. A clique shard is indexed only if it is probed."""
    active_shards = (
        routes.filter("shard < 0 OR NOT resident").select("shard").distinct()
    )
    residents = routes.filter("resident").join(active_shards, "shard", "left_semi")
    probe_side, build_side = salt_hot_groups(
        routes.filter("NOT resident"), residents, ["shard"], _VISITORS_PER_TASK
    )
    routed = probe_side.unionByName(build_side).join(sets, "fingerprint")
    ordered = repartition_by_keys(routed, "shard", SALT).sortWithinPartitions(
        "shard", SALT, desc("resident")
    )
    to_batches = make_batch_converter(_FOREST)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_routed_sets(batches), itemgetter(0, 1))
        return to_batches(
            edge
            for (shard, salt), rows in groups
            for edge in _search_shard(rows, percent, shard < 0 and salt == 0)
        )

    return map_batches(
        ordered.select("shard", SALT, "resident", "fingerprint", "copies", "shingles"),
        search_partition,
        _FOREST,
    )


def _iter_routed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        offsets = batch["shingles"].offsets.to_numpy()
        sets = np.split(
            batch["shingles"].flatten().to_numpy(), offsets[1:-1] - offsets[0]
        )
        yield from zip(*(column.to_pylist() for column in batch.columns[:-1]), sets)


def _search_shard(
    rows: Iterator[tuple], percent: int, self_join: bool
) -> Iterator[tuple]:
    """Index a shard's resident sets, which must come first in ``rows``, then stream the probes against the index."""
    sides = groupby(rows, itemgetter(2))
    fingerprints, copies, sets = zip(*(row[3:] for row in next(sides)[1]))
    index = InvertedIndex(sets)
    copies = np.array(copies)
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)

    def merge_components(matches: np.ndarray) -> None:
        matched_roots = roots[matches]
        if matched_roots.min() != matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()

    for set_id in range(1, len(sets) if self_join else 0):
        matches = index.similar(sets[set_id], percent)
        earlier_matches = matches[matches < set_id]
        link_counts[earlier_matches] += copies[set_id]
        link_counts[set_id] += copies[earlier_matches].sum()
        merge_components(matches)
    for _, probes in sides:
        for *_, probe_fingerprint, probe_copies, shingles in probes:
            matches = index.similar(shingles, percent)
            if len(matches):
                link_counts[matches] += probe_copies
                merge_components(matches)
                yield probe_fingerprint, fingerprints[roots[matches[0]]], int(
                    copies[matches].sum()
                )
    for set_id in np.flatnonzero(link_counts):
        yield fingerprints[set_id], fingerprints[roots[set_id]], int(
            link_counts[set_id]
        )
