"""Find large cliques of near-duplicates that are provably similar, without pairwise comparisons.

Take any set of c shingles as a core. Two sets that are missing m and m' core shingles and have e and e' extra ones
have an intersection of at least c - m - m' and a union of at most c + e + e'. Their Jaccard similarity is therefore
at least p percent if each satisfies

    100 m + p e <= (100 - p) c / 2.

Each set is tested independently, so the cost is linear in the group size. The bound holds for any core:
a poor choice only leaves more sets for the similarity search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from kerbflow.operators.skew import join_aggregate, broadcast_if_small
from kerbflow.workspace import materialize


def find_cliques(
    shingle_sets: DataFrame,
    anchors: DataFrame,
    hot_anchors: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return ``fingerprint``, ``copies`` and ``clique`` for sets within the similarity bound of a group's core.

    ``shingle_sets`` has ``fingerprint``, ``copies`` and ``shingles``. ``anchors`` maps each fingerprint to an
    ``anchor``, one of its shingles. ``hot_anchors`` has the group size (``members``) of each high-frequency anchor.
    A group's core is the shingles found in a majority of its members, so it is at most twice the mean set size.
    Each set is tested against the largest group whose core contains its anchor. This recovers near-duplicates
    that were assigned a different anchor because of an edit.
    """
    hot_members = broadcast_if_small(
        anchors.join(hot_anchors, "anchor").select("fingerprint", "anchor", "members")
    )
    postings = shingle_sets.join(hot_members, "fingerprint").selectExpr(
        "anchor AS clique", "members", "explode(shingles) shingle"
    )
    core_shingles = materialize(
        postings.groupBy("clique", "members", "shingle")
        .count()
        .filter("2 * count > members")
    )

    largest_clique = F.max(struct("members", "clique"))["clique"].alias("clique")
    anchor_cliques = broadcast_if_small(
        core_shingles.groupBy(col("shingle").alias("anchor")).agg(largest_clique),
        row_bytes=32,
    )
    candidates = broadcast_if_small(
        anchors.join(anchor_cliques, "anchor").select("fingerprint", "clique")
    )
    cores = core_shingles.groupBy("clique").agg(collect_list("shingle").alias("core"))
    overlaps = join_aggregate(
        shingle_sets.join(candidates, "fingerprint"), cores, ["clique"]
    ).selectExpr(
        "*",
        "bigint(size(array_intersect(shingles, core))) AS held",
        "size(core) - held AS missing",
        "size(shingles) - held AS extra",
    )
    is_within_bound = f"2 * (100 * missing + {threshold_pct} * extra) <= {100 - threshold_pct} * (held + missing)"
    return materialize(
        overlaps.filter(is_within_bound).select("fingerprint", "copies", "clique")
    )


def build_clique_edges(cliques: DataFrame) -> DataFrame:
    """Build an edge from each member (``src``) to the minimum fingerprint in its clique (``dst``).

    ``links`` is the total row count of the clique's other members.
    """
    totals = cliques.groupBy("clique").agg(
        F.min("fingerprint").alias("dst"), F.sum("copies").alias("total")
    )
    return join_aggregate(cliques, totals, ["clique"]).selectExpr(
        "fingerprint AS src", "dst", "total - copies AS links"
    )
