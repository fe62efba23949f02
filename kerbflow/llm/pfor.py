"""Vectorised patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block stores 256 values as offsets from the block minimum:

    base        4 bytes    minimum value, little-endian
    width       1 byte     number of bits packed per value
    exceptions  1 byte     number of values that need more than ``width`` bits
    high_bytes  1 byte     number of bytes used for each exception's high bits
    planes      32 bytes per bit plane, ``width`` planes: one bit of every value, in little-endian bit order
    positions   1 byte per exception: its index in the block
    high_bits   ``high_bytes`` per exception: its offset from ``base``, shifted right by ``width``

See Zukowski, Heman, Nes and Boncz, "Super-Scalar RAM-CPU Cache Compression" (2006).
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the concatenated block bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` per cent of its values. The final block is
    padded by repeating the last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.partition(blocks, rank, axis=1)[:, rank])

    overflow = blocks >> headers["width"][:, None]
    exception_indices = np.flatnonzero(overflow != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["high_bytes"] = (_bit_lengths(overflow.max(axis=1)) + 7) // 8
    exception_mask = _prefix_mask(headers["exceptions"])
    positions = np.zeros(exception_mask.shape, np.uint8)
    high_bits = np.zeros(exception_mask.shape, "<u4")
    positions[exception_mask], high_bits[exception_mask] = (
        exception_indices % BLOCK_SIZE,
        overflow.ravel()[exception_indices],
    )

    max_width = int(headers["width"].max())
    byte_planes = [
        (blocks >> shift).astype(np.uint8) for shift in range(0, max_width, 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8), axis=1, bitorder="little")
        for bit in range(max_width)
    ]
    padded = np.hstack(
        [
            headers.view(np.uint8).reshape(len(blocks), -1),
            *bit_planes,
            positions,
            high_bits.view(np.uint8),
        ]
    )
    stored_mask = _stored_byte_mask(headers)
    return padded[stored_mask], stored_mask.sum(axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks starting at ``block_offsets``. They must be contiguous and cover all of ``data``."""
    if not len(block_offsets):
        return np.zeros(0, "<u4")
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    stored_mask = _stored_byte_mask(headers)
    exception_mask = _prefix_mask(headers["exceptions"])
    max_width = int(headers["width"].max())
    padded = np.zeros(stored_mask.shape, np.uint8)
    padded[stored_mask] = data
    _, bit_planes, positions, high_bits = np.hsplit(
        padded,
        np.cumsum(
            [_HEADER_DTYPE.itemsize, max_width * _PLANE_BYTES, exception_mask.shape[1]]
        ),
    )

    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for shift in range(0, max_width, 8):
        byte_plane = np.zeros(blocks.shape, np.uint8)
        for bit in reversed(range(shift, min(shift + 8, max_width))):
            byte_plane += byte_plane
            byte_plane += np.unpackbits(
                bit_planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES],
                axis=1,
                bitorder="little",
            )
        blocks.view(np.uint8)[:, shift // 8 :: 4] = byte_plane
    block_indices = np.nonzero(exception_mask)[0]
    blocks[block_indices, positions[exception_mask]] |= (
        high_bits.copy().view("<u4")[exception_mask] << headers["width"][block_indices]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a boolean mask in which the first ``counts[i]`` entries of row ``i`` are true."""
    return np.arange(int(counts.max())) < counts[:, None]


def _stored_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bytes, given each section is padded to its maximum size across blocks."""
    exception_mask = _prefix_mask(headers["exceptions"])
    high_bytes_mask = exception_mask[:, :, None] & (
        np.arange(4) < headers["high_bytes"][:, None, None]
    )
    plane_mask = np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1)
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            plane_mask,
            exception_mask,
            high_bytes_mask.reshape(len(headers), -1),
        ]
    )
