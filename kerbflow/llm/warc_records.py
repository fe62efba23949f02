"""Serialize and parse WARC 1.1 records for HTTP responses, and build their CDXJ index lines."""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote

REVISIT_TYPE = "warc/revisit"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_GZIP_MARK = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS
_URL_PARTS = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")


@dataclass(frozen=True)
class Capture:
    """A page to archive. If set, ``revisits`` is the id of the page whose record stores the payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    sha256: str
    revisits: int | None

    def target(self) -> str:
        """Return the URL percent-encoded for use in a header, or a placeholder URN if the URL is missing."""
        return (
            quote(self.url, safe=punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record(self, warc_date: str) -> bytes:
        """Serialize the record as a separate gzip member so it can be decompressed independently."""
        http_headers = f"{_HTTP_HEADERS}Content-Length: {len(self.payload)}\r\n\r\n"
        is_revisit = self.revisits is not None
        block = http_headers.encode() + (b"" if is_revisit else self.payload)
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(self.page_id),
            "WARC-Date": warc_date,
            "WARC-Target-URI": self.target(),
            "WARC-Page-ID": self.page_id,
            "WARC-Payload-Digest": f"sha256:{self.sha256}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": self._record_id(self.revisits) if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return gzip.compress(
            b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"]),
            1,
            mtime=0,
        )

    def index_line(
        self, warc_date: str, filename: str, offset: int, length: int
    ) -> str:
        target_uri = self.target()
        url_parts = _URL_PARTS.match(target_uri.lower())
        sort_key = (
            f"{','.join(reversed(url_parts[1].split('.')))}){url_parts[2] or '/'}"
            if url_parts
            else target_uri
        )
        fields = {
            "url": target_uri,
            "mime": "text/html" if self.revisits is None else REVISIT_TYPE,
            "status": "200",
        }
        fields |= {
            "digest": f"sha256:{self.sha256}",
            "filename": filename,
            "offset": offset,
            "length": length,
        }
        return f"{sort_key} {re.sub('[^0-9]', '', warc_date)} {json.dumps(fields)}\n"

    def _record_id(self, page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{self.sha256}').urn}>"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header fields keyed by lowercase name, and the payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Record:
        """Parse one uncompressed or gzipped record. Raises if it is truncated or corrupt."""
        data = zlib.decompress(raw, _GZIP) if raw.startswith(_GZIP_MARK) else raw
        header, _, body = data.partition(b"\r\n\r\n")
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError("the index points at no complete WARC record")
        is_http = fields.get("content-type", "").startswith("application/http")
        return cls(
            fields,
            body[:length].partition(b"\r\n\r\n")[2] if is_http else body[:length],
        )

    def page_id(self) -> int | None:
        raw_id = self.fields.get("warc-page-id", "")
        return int(raw_id) if re.fullmatch(r"-?[0-9]{1,19}", raw_id) else None
