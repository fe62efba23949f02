"""Detect and redact personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Strict patterns produce the base spans, which are always reported. Lenient patterns generate many more
candidates, which boosted trees score by format and context. A candidate is accepted if its calibrated
probability meets the threshold for its kind and it overlaps no base span. Overlaps between candidates are
resolved by maximising expected coverage, so a candidate straddling two adjacent card numbers replaces neither.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, substring, xxhash64

from kerbflow.llm.batches import map_batches, slice_batches, make_batch_converter
from kerbflow.llm.boosting import BoostedTrees, find_precision_threshold
from kerbflow.llm.frames import sanitize_text
from kerbflow.llm.personal_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    find_number_runs,
)
from kerbflow.llm.span_examples import (
    generate_labelled_examples,
    generate_labelled_runs,
)
from kerbflow.llm.span_features import extract_span_features

_CONTEXT_CHARS = 120
_CANDIDATE_BATCH_SIZE = 4096
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, probability: double, is_base: boolean>>"


@dataclass(frozen=True)
class SpanModel:
    """A calibrated boosted-tree classifier with a probability threshold for each kind of personal data."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return ``(kind, start, end, probability, is_base)`` for each detected span, sorted by kind and start."""
        detections = [(span, 1.0, True) for span in find_base_spans(text)]
        base_mask = np.zeros(len(text), bool)
        for span, *_ in detections:
            base_mask[span.start : span.end] = True
        candidates = (
            span
            for span in find_candidate_spans(text)
            if not base_mask[span.start : span.end].any()
        )
        detections += [
            (span, probability, False)
            for probability, span in _select_non_overlapping_spans(
                self._passing(text, candidates)
            )
        ]
        return [
            (KINDS[span.kind], span.start, span.end, *metadata)
            for span, *metadata in sorted(detections)
        ]

    def _passing(
        self, text: str, candidates: Iterator[Span]
    ) -> Iterator[tuple[float, Span]]:
        runs = None
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            runs = find_number_runs(text) if runs is None else runs
            probabilities = self.trees.probabilities(
                _to_feature_matrix(
                    [extract_span_features(text, span, runs) for span in batch]
                )
            ).tolist()
            yield from (
                pair
                for pair in zip(probabilities, batch)
                if pair[0] >= self.thresholds[pair[1].kind]
            )


def train_span_model(
    documents: DataFrame,
    examples: int = 6000,
    num_snippets: int = 1000,
    target_precision: float = 0.99,
    seed: int = 0,
) -> SpanModel:
    """Train the classifier on a bounded sample of ``examples`` synthetic values inserted into real text.

    Context comes from 120-character snippets taken from the middle of ``num_snippets`` hash-sampled documents.
    A third of the examples are held out to calibrate probabilities and select thresholds that reach
    ``target_precision``. One additional multi-number run is generated for every four examples.
    """
    snippet_col = substring("text", (length("text") / 2).cast("int"), _CONTEXT_CHARS)
    is_sampled = (
        pmod(
            xxhash64("text", lit(seed)),
            lit(1 + documents.count() // (4 * num_snippets)),
        )
        == 0
    )
    snippets_df = (
        documents.filter(is_sampled)
        .select(sanitize_text("text"))
        .select(snippet_col.alias("snippet"))
        .distinct()
    )
    sampled_df = snippets_df.orderBy(xxhash64("snippet", lit(seed))).limit(num_snippets)
    snippets = [row.snippet for row in sampled_df.collect()]

    def build_dataset(
        num_examples: int, dataset_seed: int
    ) -> tuple[np.ndarray, np.ndarray, list[Span]]:
        """Return features, labels and spans for all candidates, with offsets into the concatenated texts."""
        single_examples = [
            (text, [true_span])
            for text, true_span in generate_labelled_examples(
                snippets, num_examples, dataset_seed
            )
        ]
        feature_rows = []
        labels = []
        spans = []
        offset = 0
        for text, true_spans in [
            *single_examples,
            *generate_labelled_runs(snippets, num_examples // 4, dataset_seed),
        ]:
            runs = find_number_runs(text)
            for span in find_candidate_spans(text):
                feature_rows.append(extract_span_features(text, span, runs))
                labels.append(span in true_spans)
                spans.append(Span(span.kind, offset + span.start, offset + span.end))
            offset += len(text)
        return _to_feature_matrix(feature_rows), np.array(labels), spans

    features, labels, _ = build_dataset(examples - examples // 3, 2 * seed)
    trees = BoostedTrees.fit(features, labels)
    features, labels, spans = build_dataset(examples // 3, 2 * seed + 1)
    trees = trees.calibrated(features, labels)
    probabilities = trees.probabilities(features)
    # Candidates dropped during overlap resolution are never reported, so they do not count against precision.
    reported = {
        span
        for _, span in _select_non_overlapping_spans(
            pair for pair in zip(probabilities, spans) if pair[0] >= 0.5
        )
    }
    kinds = np.array([span.kind if span in reported else -1 for span in spans])
    thresholds = (
        find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in range(len(KINDS))
    )
    return SpanModel(trees, tuple(thresholds))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected personal data ``spans`` for each row.

    Each span has ``kind``, ``start``, ``end``, ``probability`` and ``is_base``. Offsets are in code points, with
    an exclusive end. Base spans of different kinds may overlap. Ties between overlapping candidates go to the
    one that ends first. Null and empty texts have no spans, and long texts are never truncated. IDs may be null
    or duplicated, other columns are ignored, and empty input produces empty output.
    """
    schema = f"doc_id long, {_SPANS_SCHEMA}"
    to_batches = make_batch_converter(schema)

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (doc_id, spans) for doc_id, _, spans in _search(batches, model)
        )

    return map_batches(_select_texts(documents), detect_spans, schema)


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return the output of ``find_personal_data`` plus the redacted ``text``.

    Spans are replaced with placeholders such as ``<EMAIL>``. Null text becomes an empty string.
    """
    schema = f"doc_id long, text string, {_SPANS_SCHEMA}"
    to_batches = make_batch_converter(schema)

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _search(batches, model)
        return to_batches(
            (doc_id, _mask_spans(text.as_py(), spans), spans)
            for doc_id, text, spans in results
        )

    return map_batches(_select_texts(documents), redact_batches, schema)


def _to_feature_matrix(feature_rows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_rows), np.uint8).reshape(
        len(feature_rows), -1
    )


def _select_non_overlapping_spans(
    candidates: Iterable[tuple[float, Span]],
) -> Iterator[tuple[float, Span]]:
    """Select non-overlapping spans by weighted interval scheduling, maximising the sum of probability * length."""
    sorted_candidates = sorted(
        candidates, key=lambda candidate: (candidate[1].end, candidate[1])
    )
    ends = [span.end for _, span in sorted_candidates]
    best_scores = [0.0]
    for probability, span in sorted_candidates:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start)]
                + probability * (span.end - span.start),
            )
        )
    remaining = len(sorted_candidates)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            yield sorted_candidates[remaining - 1]
            remaining = bisect_right(ends, sorted_candidates[remaining - 1][1].start)
        else:
            remaining -= 1


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text("text"))


def _search(
    batches: Iterator[pa.RecordBatch], model: SpanModel
) -> Iterator[tuple[int | None, pa.Scalar, list]]:
    for batch in slice_batches(batches):
        prefilter_mask = pc.match_substring_regex(
            batch["text"], PREFILTER_PATTERN
        ).to_pylist()
        for doc_id, text, passes_prefilter in zip(
            batch["doc_id"].to_pylist(), batch["text"], prefilter_mask
        ):
            yield doc_id, text, model.find(text.as_py()) if passes_prefilter else []


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
