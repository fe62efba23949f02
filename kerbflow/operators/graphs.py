"""Join-based graph algorithms. Edges are rows with ``src`` and ``dst``.

Each loop runs several iterations as one Spark job and then checkpoints its state to shared storage, so
losing an executor recomputes only those iterations. Only convergence metrics are collected to the driver.
"""

from __future__ import annotations

from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from kerbflow.operators.skew import join_aggregate, repartition_by_keys
from kerbflow.workspace import IterationState, materialize

_HOPS_PER_CONTRACTION = 3
_RANK_STEPS_PER_JOB = 9
_PATH_STEPS_PER_JOB = 4


def _edge(src: str, dst: str, *extra_fields: Column) -> Column:
    return struct(col(src).alias("src"), col(dst).alias("dst"), *extra_fields)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node on an edge. The component id is an arbitrary member node.

    Each iteration maps every node to the node with the smallest hash within a few hops and contracts the
    graph, until no edges remain. This takes a logarithmic number of iterations, even for a long chain.
    """
    state = IterationState(edges.sparkSession)
    adjacency = state.save(_symmetrise_with_self_loops(edges))
    contractions = []
    for seed in count():
        leaders = materialize(_choose_leaders(adjacency, seed))
        contractions.append(leaders)
        edges = adjacency.filter("src < dst")
        for endpoint in ("src", "dst"):
            edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        adjacency = state.save(_symmetrise_with_self_loops(edges.filter("src != dst")))
        if adjacency.isEmpty():
            break

    components = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _symmetrise_with_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(
            array(
                *(_edge(*endpoints) for endpoints in product(("src", "dst"), repeat=2))
            )
        )
    ).distinct()


def _choose_leaders(adjacency: DataFrame, seed: int) -> DataFrame:
    min_hash_leader = min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    candidates = adjacency.withColumnRenamed("src", "leader")
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        candidates = join_aggregate(
            adjacency,
            candidates.groupBy(col("dst").alias("src")).agg(min_hash_leader),
            ["src"],
        )
    return candidates.groupBy(col("dst").alias("node")).agg(min_hash_leader)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` by edge ``weight``, within a relative ``tolerance``.

    Solves ``x = 1 + damping * inflow(x)`` and normalises to a sum of 1, which is equivalent to teleporting
    uniformly from dangling nodes. In this form, the maximum change in one iteration bounds the relative
    error of every score, and the summed changes divided by ``1 - damping`` bound the error of their total.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = join_aggregate(edges, out_weights, ["src"]).selectExpr(
        "src", "dst", "weight / outflow AS share"
    )
    # Self-loops with a null share keep every node in the result and carry its previous score forward.
    self_loops = nodes.select(col("node").alias("src"), col("node").alias("dst"))
    adjacency = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True)
    )
    is_self_loop = col("share").isNull()

    update_aggs = (
        (1 + damping * coalesce(F.sum(col("share") * col("score")), lit(0.0))).alias(
            "score"
        ),
        F.max(when(is_self_loop, col("score"))).alias("before"),
    )
    state = IterationState(nodes.sparkSession)
    scores = adjacency.filter(is_self_loop).select(
        "src", lit(1 / (1 - damping)).alias("score")
    )
    while True:
        for _ in range(_RANK_STEPS_PER_JOB):
            scores = (
                join_aggregate(adjacency, scores, ["src"])
                .groupBy(col("dst").alias("src"))
                .agg(*update_aggs)
            )
        scores = state.save(scores)
        delta = F.abs(col("score") - col("before"))
        error_bound = F.max(delta) + F.sum(delta) / (1 - damping) / F.sum("score")
        error, total = scores.agg(error_bound, F.sum("score")).first()
        if total is None or error <= tolerance / (1 + tolerance):
            return scores.select(
                col("src").alias("node"), (col("score") / (total or 1)).alias("score")
            )


def shortest_paths(edges: DataFrame, budget: int) -> DataFrame:
    """Return ``src``, ``dst``, ``cost`` and ``hops`` for all node pairs with a path costing at most ``budget``.

    Edges must have a positive integer ``cost``; ties on cost are broken by fewest ``hops``. Each iteration
    extends only the paths improved by the previous one, and the budget keeps every search local.
    """
    # Hops never exceed cost, so both can be packed into one integer that sorts by cost and then by hops.
    base = budget + 1
    eligible_edges = edges.filter(col("cost") <= budget).filter("src != dst")
    forward_edge = _edge(
        "src", "dst", (col("cost").cast("bigint") * base + 1).alias("toll")
    )
    self_loop = _edge("dst", "dst", lit(0).cast("bigint").alias("toll"))
    adjacency = materialize(
        eligible_edges.select(inline(array(forward_edge, self_loop))).distinct()
    )
    is_self_loop = col("toll") == 0
    length = col("length") + col("toll")

    should_extend = is_self_loop | (
        col("improved") & (length < base * base) & (col("dst") != col("origin"))
    )
    previous_length = F.min(when(is_self_loop, length))
    update_aggs = (
        F.min(length).alias("length"),
        (previous_length.isNull() | (F.min(length) < previous_length)).alias(
            "improved"
        ),
    )
    state = IterationState(edges.sparkSession)
    paths = (
        adjacency.filter(~is_self_loop)
        .toDF("origin", "src", "length")
        .withColumn("improved", lit(True))
    )
    while not paths.filter("improved").isEmpty():
        paths = repartition_by_keys(paths, "origin")
        for _ in range(_PATH_STEPS_PER_JOB):
            extended = paths.join(adjacency, "src").filter(should_extend)
            paths = extended.groupBy("origin", col("dst").alias("src")).agg(
                *update_aggs
            )
        paths = state.save(paths)
    return paths.select(
        col("origin").alias("src"),
        col("src").alias("dst"),
        floor(col("length") / base).alias("cost"),
        (col("length") % base).cast("int").alias("hops"),
    )
