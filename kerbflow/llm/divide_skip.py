"""T-occurrence search over the inverted index of one shard of sets.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). Each posting list entry is a bitmap over a page of 64 sets, so a group of
near-duplicates costs one heap operation or probe per page instead of one per set.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from kerbflow.llm.batches import search_sorted, is_run_start

_PAGE_SIZE = 64
# Cost of a probe relative to a heap operation, from the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 1 << 16
_EMPTY_ARRAY = np.zeros(0, np.int64)


def merge_skip(
    values: Sequence[int], lists: Iterable[tuple[int, int]], min_count: int
) -> list[int]:
    """Return the values that occur in at least ``min_count`` of the ``lists``.

    Each list is a (start, end) index range identifying an ascending slice of ``values``.
    """
    heap = [(values[start], start, end) for start, end in lists]
    heapify(heap)
    matches = []
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            matches.append(min_value)
            target = min_value + 1
        else:
            # Values below the next list's head occur in too few lists, so all popped lists can skip ahead to it.
            while len(popped) < min_count - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, position, end in popped:
            position = bisect_left(values, target, position, end)
            if position < end:
                heappush(heap, (values[position], position, end))
    return matches


class InvertedIndex:
    """Maps each element to a sorted posting list of the pages whose sets contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        self._pages = math.ceil(len(sets) / _PAGE_SIZE)
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        elements, set_ids = (
            elements[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )
        is_list_start = is_run_start(elements)
        list_ids = np.cumsum(is_list_start) - 1
        entries = list_ids * self._pages + set_ids // _PAGE_SIZE
        entry_starts = np.flatnonzero(is_run_start(entries))

        self._elements = elements[is_list_start]
        self._lengths = np.bincount(list_ids)
        self._entries = entries[entry_starts]
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << (set_ids % _PAGE_SIZE).astype(np.uint64), entry_starts
        )
        self._starts = np.append(
            np.flatnonzero(is_list_start[entry_starts]), len(entry_starts)
        )
        self._entry_pages = (self._entries % self._pages).tolist()

    def similar(self, query: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the ids of sets whose Jaccard similarity with ``query`` is at least ``threshold_pct`` percent."""
        size = len(query)
        candidate_sizes = self.sizes[
            (100 * self.sizes >= threshold_pct * size)
            & (100 * size >= threshold_pct * self.sizes)
        ]
        if not len(candidate_sizes):
            return _EMPTY_ARRAY
        min_overlap = -(
            -threshold_pct
            * (size + int(candidate_sizes.min()))
            // (100 + threshold_pct)
        )
        set_ids, overlaps = self.overlapping(query, min_overlap)
        return set_ids[
            100 * overlaps >= threshold_pct * (size + self.sizes[set_ids] - overlaps)
        ]

    def overlapping(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets sharing at least ``min_overlap`` elements with ``query``."""
        found, indices = search_sorted(self._elements, query)
        lists = indices[found]
        if len(lists) < min_overlap:
            return _EMPTY_ARRAY, _EMPTY_ARRAY
        lists = lists[np.argsort(self._lengths[lists])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(self._lengths[lists[-1]]) + 1)),
        )
        short_lists = lists[: len(lists) - n_long]
        long_lists = lists[len(lists) - n_long :]

        ranges = zip(
            self._starts[short_lists].tolist(), self._starts[short_lists + 1].tolist()
        )
        pages = np.array(
            merge_skip(self._entry_pages, ranges, min_overlap - n_long), np.int64
        )
        counts = self._probe(short_lists, pages)
        has_candidate = (counts >= min_overlap - n_long).any(axis=1)
        pages = pages[has_candidate]
        counts = counts[has_candidate] + self._probe(long_lists, pages)
        rows, columns = np.nonzero(counts >= min_overlap)
        return pages[rows] * _PAGE_SIZE + columns, counts[rows, columns]

    def _probe(self, lists: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Count how many of the ``lists`` contain each set in ``pages``, locating each page by binary search."""
        counts = np.zeros((len(pages), min(_PAGE_SIZE, len(self.sizes))), np.int64)
        step = 1 + _PROBE_BATCH_SIZE // max(1, len(pages))
        for start in range(0, len(lists) if len(pages) else 0, step):
            found, indices = search_sorted(
                self._entries, lists[start : start + step, None] * self._pages + pages
            )
            bits = (self._bits[indices] * found).astype("<u8")[..., None].view(np.uint8)
            counts += np.unpackbits(
                bits, axis=2, count=counts.shape[1], bitorder="little"
            ).sum(0, dtype=np.int32)
        return counts
