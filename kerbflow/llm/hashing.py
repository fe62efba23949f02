"""Vectorised 64-bit hashing of words and word windows."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORISED_LENGTH = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned ``values`` in place. It is bijective, so it adds no collisions."""
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``, reading eight bytes at a time, vectorised across spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
        remaining = lengths[pending] - offset
        next_blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_blocks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    n_windows = max(0, len(word_hashes) - width + 1)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)
