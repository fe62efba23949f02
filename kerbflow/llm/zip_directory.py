"""Locate the members of a ZIP file from its central directory, using only range reads.

Record layouts and signatures follow the ZIP specification (APPNOTE), sections 4.3.7 to 4.3.16 and 4.5.3.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from kerbflow.llm.storage import read_range

STORED, DEFLATED = 0, 8
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"
_CENTRAL_HEADER = b"PK\x01\x02", "<4x4xHH4xIIIHHH8xI"
_EOCD = b"PK\x05\x06", "<4x6xHIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4x28xQQQ"
_EXTRA_64, _SEE_EXTRA_64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A file in the archive, whose data occupies ``stored_size`` bytes starting at ``offset``."""

    name: str
    method: int
    crc: int
    offset: int
    stored_size: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 archive. Raises ``ValueError`` if it is corrupt."""
    n_entries, size, offset = _find_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(n_entries):
        flags, method, crc, stored_size, size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, pos
        )
        name_offset = pos + _record_size(_CENTRAL_HEADER)
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset], extra
        )
        # Name and extra field lengths can differ between the local header and the central directory.
        local_lengths = _unpack(
            _LOCAL_HEADER, read_range(file, header_offset, _record_size(_LOCAL_HEADER))
        )
        data_offset = header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths)
        members.append(Member(name, method, crc, data_offset, stored_size))
        pos = name_offset + sum(lengths)
    return members


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's content in chunks, and verify its CRC after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for bytes_read in range(0, member.stored_size, _READ_BYTES):
        chunk = read_range(
            file,
            member.offset + bytes_read,
            min(_READ_BYTES, member.stored_size - bytes_read),
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum")


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_offset = max(
        0,
        file.size()
        - _record_size(_ZIP64_EOCD_LOCATOR)
        - _record_size(_EOCD)
        - _MAX_COMMENT_BYTES,
    )
    tail = read_range(file, tail_offset, file.size() - tail_offset)
    eocd_pos = tail.rfind(
        _EOCD[0], 0, max(0, len(tail) - _record_size(_EOCD) + len(_EOCD[0]))
    )
    # The signature can also appear in the archive comment. The real EOCD record's comment ends exactly at EOF.
    while eocd_pos >= 0 and eocd_pos + _record_size(_EOCD) + _unpack(
        _EOCD, tail, eocd_pos
    )[-1] != len(tail):
        eocd_pos = tail.rfind(_EOCD[0], 0, eocd_pos)
    if eocd_pos < 0:
        raise ValueError("this is no complete ZIP file: its end record is missing")
    locator_pos = eocd_pos - _record_size(_ZIP64_EOCD_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_pos):
        (zip64_eocd_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
        return _unpack(
            _ZIP64_EOCD, read_range(file, zip64_eocd_offset, _record_size(_ZIP64_EOCD))
        )
    return _unpack(_EOCD, tail, eocd_pos)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores them in order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _EXTRA_64:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_EXTRA_64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_EXTRA_64 else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, fmt = record_spec
    if not data.startswith(signature, offset) or offset + _record_size(
        record_spec
    ) > len(data):
        raise ValueError(f"the ZIP file is damaged: a record {signature!r} is missing")
    return struct.unpack_from(fmt, data, offset)
