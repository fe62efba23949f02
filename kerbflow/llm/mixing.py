"""Temperature mixing of a corpus's sources, in DataFrame operations alone.

A source's weight is its share of the tokens raised to an exponent, and normalised: exponent 1 keeps the
shares and 0 makes them equal. A source then supplies its weight of the token budget. Its documents are
hashed into blocks, and each epoch takes the blocks in another order, until the quota is met.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from kerbflow.operators.sequences import running_totals
from kerbflow.operators.skew import broadcast_if_small
from kerbflow.workspace import materialize

_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 3
# An epoch's blocks are totalled in 256 stretches, so that no task orders all blocks of a source.
_BUCKET_SHIFT = 56


@dataclass(frozen=True)
class MixRule:
    """How to mix.

    target_entropy: the entropy that the weights must reach, as a share of that of equal weights.
    most_epochs: how often a source may be repeated. This limit prevails over the target.
    budget: the tokens to draw, as a multiple of those in the corpus.
    block_tokens: the usual size of a block.
    tokens: the name of a column with each document's tokens. By default, words between white space count.
    """

    target_entropy: float = 0.98
    most_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 65_536
    tokens: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or not 0 < self.budget <= self.most_epochs
            or self.block_tokens < 1
        ):
            raise ValueError(
                "the target must be from 0 to 1, blocks positive, and the budget within the epochs limit"
            )


def compute_source_weights(
    documents: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """``source``, ``tokens``, ``exponent``, ``weight`` and ``quota`` in tokens, for each source that has tokens."""
    return _compute_weights(documents.select(*_sampling_key_columns(rule)), rule).drop(
        "pool"
    )


def build_mixing_schedule(documents: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """One row for each time that a row of ``doc_id``, ``source`` and ``text`` is drawn.

    Returns ``doc_id``, ``source``, ``epoch``, ``n_tokens``, the source's ``weight``, the ``exponent``, and
    ``position``: how much of the source's quota is used at the document's middle. Reading in that order
    keeps the sources at their weights throughout. Documents are drawn while it is below 1, so a quota is
    missed by at most half a document, however long.

    Null is a source like any other, and ids may be null. Null, empty and other texts without tokens are
    never drawn. Rows equal in id, source and text are drawn together, as one document. Other columns are
    ignored, and no rows give no rows. The result does not depend on the partitioning.
    """
    rows = materialize(documents.select(*_sampling_key_columns(rule)))
    drawn = rows.filter("n_tokens > 0").join(
        _build_schedule(rows, rule), ["pool", "draw"]
    )
    return drawn.select(
        "doc_id", "source", "epoch", "n_tokens", "position", "weight", "exponent"
    )


def mix_sources(documents: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """Each row, with all its columns, as often as ``mixing_schedule`` draws it.

    A row can tell that from where its source's last epoch stops, so the texts are not shuffled.
    """
    last = F.max(struct("epoch", "turn", "draw")).alias("last")
    schedule = _build_schedule(
        materialize(documents.select(*_sampling_key_columns(rule))), rule
    )
    stops = broadcast_if_small(schedule.groupBy("pool", "blocks").agg(last))
    rows = (
        documents.select(struct("*").alias("row"), *_sampling_key_columns(rule))
        .filter("n_tokens > 0")
        .join(stops, "pool")
    )
    in_last_epoch = struct(
        col("last.epoch"), _epoch_sort_key(col("last.epoch"), rule), "draw"
    ) <= col("last")
    times = col("last.epoch") + in_last_epoch.cast("int")
    return rows.select("row", explode(array_repeat(lit(0), times))).select("row.*")


def _sampling_key_columns(rule: MixRule) -> list[Column]:
    """What decides a row's fate. ``pool`` stands for its source, and ``draw`` is its lot."""
    tokens = col(rule.tokens) if rule.tokens else regexp_count("text", lit(r"\S+"))
    return [
        col("doc_id"),
        col("source"),
        xxhash64("source", isnull("source")).alias("pool"),
        xxhash64("doc_id", "text", lit(rule.seed)).alias("draw"),
        greatest(tokens, lit(0)).cast("long").alias("n_tokens"),
    ]


def _epoch_sort_key(epoch: Column, rule: MixRule) -> Column:
    """Where a row's block comes in an epoch's permutation."""
    return xxhash64("pool", epoch, pmod("draw", "blocks"), lit(rule.seed)).alias("turn")


def _compute_weights(rows: DataFrame, rule: MixRule) -> DataFrame:
    sources = materialize(
        rows.groupBy("pool", "source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    exponent = _find_exponent(sources, rule)
    powered = F.pow("tokens", exponent)
    total, norm = sources.agg(F.sum("tokens"), F.sum(powered)).first()
    quota = F.round(powered / norm * total * rule.budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": powered / norm, "quota": quota}
    )


def _find_exponent(sources: DataFrame, rule: MixRule) -> float:
    """The greatest exponent up to 1 that reaches the target entropy, raised as far as the epochs limit needs.

    Entropy and the smallest source's epochs both fall as the exponent rises, so each can be bisected. One
    job evaluates all midpoints that the next several halvings may come to.
    """
    count, total, least = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if count < 2:
        return 1.0
    powered = F.pow("tokens", "exponent")
    entropy = log(F.sum(powered)) - F.sum(powered * log(powered)) / F.sum(powered)
    epochs = (
        rule.budget * total * F.pow(lit(least), col("exponent") - 1) / F.sum(powered)
    )
    tests = (
        entropy >= rule.target_entropy * math.log(count) - 1e-12,
        epochs > rule.most_epochs * (1 + 1e-12),
    )

    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        exponents = transform(
            sequence(lit(0), lit(steps)),
            lambda step: low + step * ((high - low) / steps),
        )
        tried = (
            sources.withColumn("exponent", explode(exponents))
            .groupBy("exponent")
            .agg(*tests)
            .collect()
        )
        repeats_too_often = {exponent for exponent, _, too_often in tried if too_often}
        may_rise = repeats_too_often | {
            exponent for exponent, even_enough, _ in tried if even_enough
        }
        if high in may_rise:
            return high
        for _ in range(_HALVINGS_PER_JOB):
            middle = (low + high) / 2
            low, high = (middle, high) if middle in may_rise else (low, middle)
    return high if low in repeats_too_often else low


def _build_schedule(rows: DataFrame, rule: MixRule) -> DataFrame:
    """One row for each epoch in which the rows of a ``pool`` and ``draw`` are drawn."""
    plan = _compute_weights(rows, rule).withColumn(
        "blocks", ceil(col("tokens") / rule.block_tokens)
    )
    units = (
        rows.filter("n_tokens > 0")
        .groupBy("pool", "draw")
        .agg(F.sum("n_tokens").alias("size"))
    )
    units = units.join(
        broadcast_if_small(plan.filter("quota > 0").drop("source")), "pool"
    ).selectExpr("*", "explode(sequence(0, int((quota - 1) div tokens))) AS epoch")
    units = units.select("*", _epoch_sort_key(col("epoch"), rule))

    block = ["pool", "epoch", "turn"]
    sizes = units.groupBy(*block).agg(F.sum("size").alias("size"))
    sizes = sizes.withColumns(
        {"stretch": shiftright("turn", _BUCKET_SHIFT), "through": col("size")}
    )
    starts = running_totals(
        sizes, ["pool", "epoch"], "stretch", ["turn"], {"through": F.sum}
    )
    placed = units.join(
        starts.selectExpr(*block, "through - size AS block_start"), block
    )

    in_block = (
        F.sum("size").over(Window.partitionBy(*block).orderBy("draw")) - col("size") / 2
    )
    position = (col("epoch") * col("tokens") + col("block_start") + in_block) / col(
        "quota"
    )
    return placed.withColumn("position", position).filter("position < 1")
