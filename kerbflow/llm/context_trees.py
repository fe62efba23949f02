"""Prediction by partial matching (PPM) with static counts, using escape method C and full exclusion.

An n-gram is a byte and the ``order`` bytes before it, packed into a little-endian integer. The low bytes
hold the context, so shifting right by one byte gives the n-gram of the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.batches import flatten_bytes, search_sorted

# Pads the context at the start of each text. This byte never occurs in valid UTF-8.
START = 0xFF
_SPACE = 0x20
_WINDOW = 1 << 21
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class _Level:
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model for one language that gives the code length of any byte in any context."""

    def __init__(
        self, counts_by_order: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Build the tree from sorted n-grams and their counts for each order, starting at 0.

        Each n-gram's suffix must be present in the next lower order.
        """
        self._levels: list[_Level] = []
        for order, (ngrams, counts) in enumerate(counts_by_order):
            contexts, context_ids = np.unique(
                _context(ngrams, order), return_inverse=True
            )
            n_successors = np.bincount(context_ids)
            totals = np.bincount(context_ids, counts) + n_successors
            # After an escape, the bytes that this context predicted are excluded from the shorter one.
            excluded_mass = np.bincount(
                context_ids, np.exp2(-self.code_lengths(ngrams >> 8))
            )
            escape_bits = np.log2(totals / n_successors * (1 - excluded_mass))
            self._levels.append(
                _Level(
                    ngrams, np.log2(totals[context_ids] / counts), contexts, escape_bits
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Expects n-grams of the tree's highest order."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            found, indices = search_sorted(level.grams, ngrams)
            bits[pending[found]] += level.gram_bits[indices[found]]
            pending, ngrams = pending[~found], ngrams[~found]
            escaped, indices = search_sorted(level.contexts, _context(ngrams, order))
            bits[pending[escaped]] += level.escape_bits[indices[escaped]]
            ngrams = ngrams >> 8
        bits[pending] += 8
        return bits


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * order) - 1)


def build_byte_stream(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a normalised byte stream with ``order`` start markers before each text, and the offset of each prefix.

    Letters are lowercased and each run of other ASCII characters is collapsed to one space, since digits,
    punctuation and markup do not help identify the language.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    stream = np.insert(letters, np.repeat(offsets[:-1], order), START)
    keep_mask = stream != _SPACE
    keep_mask[1:] |= stream[:-1] != _SPACE
    stream = stream[keep_mask]
    return stream, np.flatnonzero(stream == START)[::order]


def iter_ngram_windows(
    stream: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield all n-grams of ``stream`` in bounded-size windows, as (start offset, n-grams) pairs."""
    padded = np.concatenate([stream, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(max(0, len(stream) - order), "<i8", padded, strides=(1,))
    for start in range(0, len(int64_view), _WINDOW):
        yield start, _context(int64_view[start : start + _WINDOW], order + 1)


def ends_in_text_byte(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the n-grams that end in a text byte rather than a start marker."""
    return ngrams >> 8 * order != START
