"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are canonicalised (see ``templates``) and joined on token window hashes. Aligned matches are grouped
into an occurrence of an item. An occurrence is contamination if enough of it is verbatim, or if enough of its
template matches and its slots are substituted consistently: values repeated in the item are repeated in the document,
and distinct names stay distinct. Windows that are mostly numbers or units are hashed literally and must match exactly.

Document windows are prefiltered with a bitmap of the benchmark before the join. A window shared by n items produces
n matches, so strip any common instruction prefix from the item texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lag,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from kerbflow.llm.batches import map_batches, lengths_to_offsets, slice_batches
from kerbflow.llm.frames import KEY_SCHEMA, document_key, to_keyed_rows, sanitize_text
from kerbflow.llm.hashing import hash_windows
from kerbflow.llm.templates import NAME, PRONOUN, UNIT, WORD, Canonicaliser, Tokens
from kerbflow.operators.skew import broadcast_if_small

# A filler is the hash of the token in a slot, with the slot kind in its low bits. It is 0 for ordinary words.
_KIND_MASK = 7
_WINDOW_SCHEMA = "window long, place int, length int, fillers array<long>"
_FILTER_BITS_PER_WINDOW = 1024
_MAX_FILTER_BITS = 1 << 28

# Takes the hashes of all windows of one width and returns the indices of the join candidates.
WindowFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    window: number of consecutive tokens that must match. A shorter item is treated as a single window.
    least_words: minimum ordinary words for a window to match as a template, since placeholders alone match
        anything. Windows with fewer must match literally. Also the minimum item length, in tokens of any kind.
    least_tokens, least_share: matching windows must cover this many tokens, or this fraction of the item.
    least_consistency: minimum fraction of matched slots that do not conflict with another slot.
    """

    window: int = 8
    least_words: int = 4
    least_tokens: int = 13
    least_share: float = 0.8
    least_consistency: float = 0.9


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Flag whether each document (``doc_id``, ``text``) contains a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and ``match``
    (``verbatim`` or ``template``) for the item with the highest coverage, breaking ties by lowest id.

    Texts are searched in full, regardless of length. Null and empty documents are clean. Items that are null, empty
    or shorter than ``least_words`` tokens never match. Items are deduplicated by text, keeping the lowest id. Duplicate
    documents are each reported, and ids may be null. Other columns are ignored, and either table may be empty.
    """
    best_match = F.max(
        struct("coverage", (-col("item_id")).alias("order"), "match", "item_id")
    ).alias("best")
    n_items = size(collect_set("item")).alias("n_items")
    leak_summary = (
        _find_leaks(documents, benchmark, rule).groupBy("key").agg(n_items, best_match)
    )
    return (
        documents.select(document_key())
        .join(broadcast_if_small(leak_summary, row_bytes=96), "key", "left")
        .selectExpr(
            "key.doc_id",
            "best IS NOT NULL AS contaminated",
            "bigint(nvl(n_items, 0)) AS n_items",
            "best.item_id",
            "nvl(best.coverage, 0) AS coverage",
            "best.match",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would mark as contaminated, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_leaks(documents, benchmark, rule).select("key").distinct()
    )
    return (
        to_keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per benchmark item occurrence that satisfies ``rule``."""
    extract_windows = partial(
        _extract_windows, canonicaliser=Canonicaliser(), rule=rule
    )
    items = benchmark.groupBy(sanitize_text("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    items = items.select(
        struct("item_id", xxhash64("text").alias("item")).alias("key"), "text"
    )
    item_windows = map_batches(
        items,
        partial(extract_windows, widths=range(rule.least_words, rule.window + 1)),
        f"key struct<item_id: long, item: long>, {_WINDOW_SCHEMA}",
    )
    item_windows = item_windows.selectExpr(
        "window", "key.*", "length", "place AS item_place", "fillers AS item_fillers"
    )
    item_windows = broadcast_if_small(item_windows, row_bytes=80 + 8 * rule.window)

    widths, n_windows = item_windows.agg(
        collect_set(size("item_fillers")), count("*")
    ).first()
    extract_candidates = partial(
        extract_windows,
        widths=sorted(widths),
        screen=_build_bitmap_filter(item_windows, n_windows),
    )
    doc_windows = map_batches(
        documents.select(document_key(), sanitize_text("text")),
        extract_candidates,
        f"{KEY_SCHEMA}, {_WINDOW_SCHEMA}",
    )
    occurrences = _group_occurrences(
        doc_windows.drop("length").distinct().join(item_windows, "window"), rule
    )

    min_tokens = least(lit(rule.least_tokens), col("length") * rule.least_share)
    is_template_match = (col("covered") >= min_tokens) & (
        _substitution_consistency() >= rule.least_consistency
    )
    # Check the document span too: one window can cover a longer span of a repetitive item, such as a run of zeros.
    occurrences = occurrences.filter(col("extent") >= min_tokens)
    return occurrences.filter(
        (col("verbatim") >= min_tokens) | is_template_match
    ).selectExpr(
        "key",
        "item_id",
        "item",
        "covered / length AS coverage",
        "if(verbatim = covered, 'verbatim', 'template') AS match",
    )


def _group_occurrences(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Group matches with a similar offset between their document and item positions into occurrences."""
    shift_window = Window.partitionBy("key", "item").orderBy("shift")
    with_shift = matches.withColumn("shift", col("place") - col("item_place"))
    with_shift = with_shift.withColumn(
        "opens", col("shift") - lag("shift").over(shift_window) >= rule.window
    )
    with_occurrence = with_shift.withColumn(
        "occurrence", count_if("opens").over(shift_window)
    )

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    span = expr("sequence(item_place, item_place + size(fillers) - 1)")
    slots = expr(
        "filter(transform(item_fillers, (was, i) -> struct(item_place + i AS at, was AS was, fillers[i] AS now)),"
        f" slot -> (slot.was & {_KIND_MASK}) NOT IN ({WORD}, {PRONOUN}))"
    )
    return with_occurrence.groupBy(
        "key", "item", "item_id", "length", "occurrence"
    ).agg(
        size(collect_union(span)).alias("covered"),
        size(collect_union(when(expr("fillers = item_fillers"), span))).alias(
            "verbatim"
        ),
        collect_union(slots).alias("slots"),
        expr("max(place + size(fillers)) - min(place) AS extent"),
    )


def _substitution_consistency() -> Column:
    """Return one minus the fraction of conflicting ``slots``.

    A slot conflicts if it gives a token a second replacement, or maps two names or units to the same value.
    """

    def count_distinct_sql(fields: str, slots: str) -> str:
        return f"size(array_distinct(transform({slots}, slot -> xxhash64({fields}))))"

    name_unit_slots = (
        f"filter(slots, slot -> (slot.was & {_KIND_MASK}) IN ({NAME}, {UNIT}))"
    )
    one_to_many = f"{count_distinct_sql('slot.was, slot.now', 'slots')} - {count_distinct_sql('slot.was', 'slots')}"
    many_to_one = f"{count_distinct_sql('slot.was, slot.now', name_unit_slots)} - {count_distinct_sql('slot.now', name_unit_slots)}"
    return expr(f"1 - ({one_to_many} + {many_to_one}) / greatest(size(slots), 1)")


def _build_bitmap_filter(item_windows: DataFrame, n_windows: int) -> WindowFilter:
    """Build a bitmap join prefilter (at most 32 MB) that accepts all benchmark windows, with few false positives."""
    n_bits = min(
        _MAX_FILTER_BITS,
        1 << (max(1, n_windows) * _FILTER_BITS_PER_WINDOW).bit_length(),
    )
    position = col("window").bitwiseAND(n_bits - 1) + 1
    bucket_bitmap = bitmap_construct_agg(bitmap_bit_position(position))
    buckets = item_windows.groupBy(bitmap_bucket_number(position)).agg(bucket_bitmap)
    bitmap = np.zeros(n_bits // 8, np.uint8)
    for bucket_number, bucket in buckets.collect():
        bitmap[(bucket_number - 1) * len(bucket) :][: len(bucket)] = np.frombuffer(
            bucket, np.uint8
        )[: len(bitmap)]

    def filter_windows(hashes: np.ndarray) -> np.ndarray:
        bitmap_bytes = bitmap[(hashes.view(np.int64) & n_bits - 1) >> 3]
        return np.flatnonzero(bitmap_bytes >> (hashes.astype(np.uint8) & 7) & 1 != 0)

    return filter_windows


def _extract_windows(
    batches: Iterator[pa.RecordBatch],
    canonicaliser: Canonicaliser,
    rule: ContaminationRule,
    widths: range | list[int],
    screen: WindowFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield document windows that pass the ``screen`` filter, or benchmark item windows if no filter is given."""
    for chunk in slice_batches(batches):
        tokens_with_names = canonicaliser.tokens(chunk["text"])
        for tokens in (tokens_with_names.without_names(), tokens_with_names):
            template = tokens.template()
            word_prefix_sums = lengths_to_offsets(tokens.kinds == WORD)
            for width in widths:
                hashes = hash_windows(template, width)
                is_literal = (
                    word_prefix_sums[width:] - word_prefix_sums[:-width]
                    < rule.least_words
                )
                if tokens is not tokens_with_names and is_literal.any():
                    np.copyto(
                        hashes, hash_windows(tokens.values, width), where=is_literal
                    )
                starts = screen(hashes) if screen else np.arange(len(hashes))
                row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                keep_mask = starts + width <= tokens.offsets[row_indices + 1]
                if tokens is tokens_with_names:
                    kinds = tokens.kinds[starts[:, None] + np.arange(width)]
                    keep_mask &= ~is_literal[starts] & (kinds == NAME).any(axis=1)
                if not screen:
                    keep_mask &= (
                        np.minimum(np.diff(tokens.offsets)[row_indices], rule.window)
                        == width
                    )
                yield _build_window_batch(
                    chunk["key"],
                    tokens,
                    row_indices[keep_mask],
                    starts[keep_mask],
                    hashes,
                    width,
                )


def _build_window_batch(
    keys: pa.Array,
    tokens: Tokens,
    row_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    kinds = tokens.kinds[token_indices]
    fillers = (tokens.values[token_indices].view(np.int64) & ~_KIND_MASK | kinds) * (
        kinds != WORD
    )
    return pa.record_batch(
        {
            "key": keys.take(row_indices),
            "window": hashes[starts].view(np.int64),
            "place": (starts - tokens.offsets[row_indices]).astype(np.int32),
            "length": np.diff(tokens.offsets)[row_indices].astype(np.int32),
            "fillers": pa.ListArray.from_arrays(
                np.arange(len(row_indices) + 1, dtype=np.int32) * width, fillers
            ),
        }
    )
