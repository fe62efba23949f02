"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Spark counts the byte n-grams of all labelled texts. The counts are used to build one context tree per
language (``context_trees``), and each task then scores its texts in full against every tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
)

from kerbflow.llm.batches import MEGABYTE, map_batches, slice_batches
from kerbflow.llm.context_trees import (
    ContextTree,
    iter_ngram_windows,
    ends_in_text_byte,
    build_byte_stream,
)
from kerbflow.llm.frames import KEY_SCHEMA, document_key, to_keyed_rows, sanitize_text
from kerbflow.operators.skew import broadcast_if_small
from kerbflow.workspace import materialize

UNDETERMINED = "und"
_MOST_LANGUAGES = 1000
_SLICE_BYTES = 8 * MEGABYTE
_PREDICTION = f"{KEY_SCHEMA}, lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree and a prior (negative log probability, in bits) for each language."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    prior_bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits under each language, and its number of encoded bytes."""
        stream, starts = build_byte_stream(texts, self.order)
        bits = np.zeros((len(texts), len(self.trees)))
        for offset, ngrams in iter_ngram_windows(stream, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            valid_ids = np.argsort(distinct)
            valid_ids = valid_ids[ends_in_text_byte(distinct[valid_ids], self.order)]
            rows = slice(
                np.searchsorted(starts, offset, "right") - 1,
                np.searchsorted(starts, offset + len(ngrams)),
            )
            for column, tree in enumerate(self.trees):
                lengths = np.zeros(len(distinct))
                lengths[valid_ids] = tree.code_lengths(distinct[valid_ids])
                bits[rows, column] += np.add.reduceat(
                    lengths[indices], np.maximum(starts[rows] - offset, 0)
                )
        return bits, np.diff(starts, append=len(stream)) - self.order


def train_language_model(
    labelled: DataFrame, order: int = 4, most_nodes: int = 1_000_000
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, using contexts of up to ``order`` bytes.

    ``most_nodes`` limits the size of the model sent to every task, at 32 bytes per node. Pruning applies only
    if the trees exceed it in total. In that case small trees are kept intact, and the others split the remaining
    budget equally and drop their rarest n-grams, backing off to shorter contexts.
    Duplicate rows are counted each time. Null and empty texts contribute no n-grams, and if there are no
    other texts the model has no languages.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    labelled = labelled.select(
        col("lang").cast("string"), sanitize_text("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(_MOST_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > _MOST_LANGUAGES:
        raise ValueError(f"lang has more than {_MOST_LANGUAGES} values")

    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, gram long, uses long",
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("uses").alias("uses")
    )
    suffixes = ngram_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
    suffixes = suffixes.groupBy(
        "lang", "depth", expr(f"shiftright(gram, 8 * ({order} - depth)) AS gram")
    )
    nodes = materialize(suffixes.agg(F.sum("uses").alias("uses")))
    tree_sizes = [size for _, size in nodes.groupBy("lang").count().collect()]
    if sum(tree_sizes) > most_nodes:
        nodes = _prune_by_frequency(nodes, _max_nodes_per_tree(tree_sizes, most_nodes))
    nodes = nodes.toArrow().sort_by("gram")

    def get_level(language: str, depth: int) -> tuple[np.ndarray, np.ndarray]:
        level_nodes = nodes.filter(
            (pc.field("lang") == language) & (pc.field("depth") == depth)
        )
        return level_nodes["gram"].to_numpy(), level_nodes["uses"].to_numpy()

    languages = tuple(sorted(nodes["lang"].unique().to_pylist()))
    trees = tuple(
        ContextTree([get_level(language, depth) for depth in range(order + 1)])
        for language in languages
    )
    frequencies = np.array([doc_counts[language] for language in languages])
    return LanguageModel(
        order, languages, trees, np.log2(frequencies.sum() / frequencies)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, based only on its ``text``.

    ``score`` is the posterior probability of the predicted language, with ties broken by language name. Texts
    that are null or contain no letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if the
    model has no languages. Long texts are scored in bounded windows without truncation. Ids may be null or
    duplicated, other columns are ignored, and empty input gives empty output.
    """
    return _predict(documents, model).select(
        "key.doc_id", "lang_pred", "score", "bits_per_byte"
    )


def filter_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose text is in one of the model's languages, preserving all columns.

    A text is dropped if it is ``und``, scores below ``min_score``, or exceeds ``max_bits_per_byte``, as happens
    with an unknown script. A model with no languages rejects only texts that contain no letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    is_accepted = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    rejected_keys = (
        _predict(documents, model)
        .filter(~coalesce(is_accepted, lit(False)))
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(documents)
        .join(broadcast_if_small(rejected_keys), "key", "left_anti")
        .select("row.*")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        for language in batch["lang"].unique():
            stream, _ = build_byte_stream(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            for _, ngrams in iter_ngram_windows(stream, order):
                freqs = pc.value_counts(ngrams)
                distinct, counts = freqs.filter(
                    ends_in_text_byte(freqs.field("values").to_numpy(), order)
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": distinct,
                        "uses": counts,
                    }
                )


def _max_nodes_per_tree(tree_sizes: Sequence[int], total: int) -> int:
    """Return the largest per-tree node limit that keeps ``tree_sizes`` within the ``total`` budget."""
    remaining = sorted(tree_sizes, reverse=True)
    while len(remaining) > 1 and remaining[-1] <= total // len(remaining):
        total -= remaining.pop()
    return total // len(remaining)


def _prune_by_frequency(nodes: DataFrame, max_per_language: int) -> DataFrame:
    """Prune by a frequency threshold. An n-gram is never more frequent than its suffix, so trees stay connected."""
    bucket = floor(log2("uses") * 8)
    histogram = nodes.groupBy("lang", bucket.alias("band")).count()
    in_budget = (
        F.sum("count").over(Window.partitionBy("lang").orderBy(desc("band")))
        <= max_per_language
    )
    cutoffs = (
        histogram.withColumn("fits", in_budget)
        .filter("fits")
        .groupBy("lang")
        .agg(F.min("band").alias("lowest"))
    )
    return (
        nodes.join(broadcast(cutoffs), "lang")
        .filter(bucket >= col("lowest"))
        .drop("lowest")
    )


def _predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in slice_batches(batches):
            best = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            rate = np.zeros(len(batch))
            has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            if model.languages and has_letters.any():
                bits, n_bytes = model.code_lengths(batch["text"].filter(has_letters))
                total_bits = bits + model.prior_bits
                best[has_letters] = total_bits.argmin(axis=1)
                score[has_letters] = 1 / np.exp2(
                    total_bits.min(axis=1, keepdims=True) - total_bits
                ).sum(axis=1)
                rate[has_letters] = (
                    bits[np.arange(len(bits)), best[has_letters]] / n_bytes
                )
            bits_per_byte = pa.array(rate, mask=best == len(model.languages))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "lang_pred": labels.take(best),
                    "score": score,
                    "bits_per_byte": bits_per_byte,
                }
            )

    return map_batches(
        documents.select(document_key(), sanitize_text("text")),
        predict_batches,
        _PREDICTION,
    )
