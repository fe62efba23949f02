"""Binary file format for token ids. All integers are little-endian.

    blocks      the concatenated token ids of all documents, in ``pfor`` blocks
    index       an 8-byte start offset per block, followed by the 8-byte end offset of the last block
    documents   17 bytes per document: its id, a validity flag for the id, and its end offset in tokens
    footer      the block count and document count, 8 bytes each, followed by the magic bytes

Every block but the last is full, so any token range needs two range reads: one for the index, one for the blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from kerbflow.llm.batches import lengths_to_offsets
from kerbflow.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from kerbflow.llm.storage import read_range

_MAGIC = b"KFPFOR01"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


def write_token_file(
    file: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: float,
) -> tuple[int, int]:
    """Write batches of (document ids, token ids, document end offsets) and return the document and token counts."""
    sizes = []
    documents = [np.zeros(0, _DOCUMENT_DTYPE)]
    pending = np.zeros(0, np.uint32)
    num_tokens = 0

    def write_blocks(token_ids: np.ndarray) -> None:
        data, block_sizes = encode_blocks(token_ids, percentile)
        file.write(data)
        sizes.append(block_sizes)

    for doc_ids, token_ids, end_offsets in batches:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            num_tokens + end_offsets,
        ]
        documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        num_tokens += len(token_ids)
        pending = np.concatenate([pending, token_ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    index = lengths_to_offsets(np.concatenate(sizes)).astype("<i8")
    doc_table = np.concatenate(documents)
    file.write(
        index.tobytes()
        + doc_table.tobytes()
        + struct.pack(_FOOTER_FORMAT, len(index) - 1, len(doc_table), _MAGIC)
    )
    return len(doc_table), num_tokens


class TokenFile:
    """Random-access reader for a token file. ``doc_ids`` and ``offsets`` map each document to its token range."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_blocks, num_documents, magic = struct.unpack(
            _FOOTER_FORMAT,
            read_range(file, footer_offset, struct.calcsize(_FOOTER_FORMAT)),
        )
        if magic != _MAGIC:
            raise ValueError("this is not a complete token file")
        table_offset = footer_offset - num_documents * _DOCUMENT_DTYPE.itemsize
        doc_table = np.frombuffer(
            read_range(file, table_offset, footer_offset - table_offset),
            _DOCUMENT_DTYPE,
        )
        self._index_at = table_offset - 8 * (num_blocks + 1)
        self.doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
        self.offsets = np.concatenate([[0], doc_table["end"]])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"places {start} to {end} lie outside the file's {self.offsets[-1]} ids"
            )
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        index = read_range(
            self._file,
            self._index_at + 8 * start_block,
            8 * (end_block - start_block + 1),
        )
        block_offsets = np.frombuffer(index, "<i8")
        data = np.frombuffer(
            read_range(
                self._file, block_offsets[0], block_offsets[-1] - block_offsets[0]
            ),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]
