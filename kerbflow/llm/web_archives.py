"""Write web archives as ZIP packages in the WACZ layout, and read them without extraction.

A package stores WARC files under ``archive/`` without ZIP compression, and their CDXJ indexes under
``indexes/``. The ZIP central directory locates each member and the index locates each record within it, so
any record can be fetched with a single range read. Indexes are loaded as a DataFrame, which can be filtered
before any records are fetched.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, lit, sha2, struct

from kerbflow.llm.batches import MEGABYTE, map_rows
from kerbflow.llm.storage import (
    commit_manifest,
    create_file,
    unique_file_name,
    open_file,
    read_manifest,
    read_range,
)
from kerbflow.llm.warc_records import REVISIT_TYPE, Capture, Record
from kerbflow.llm.zip_directory import STORED, Member, read_directory, stream_member
from kerbflow.operators.skew import (
    join_aggregate,
    broadcast_if_small,
    repartition_by_keys,
)
from kerbflow.sources.files import Folder
from kerbflow.workspace import materialize

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_MANIFEST_SCHEMA = "name string, n_records long"
_INDEX_SCHEMA = "package string, offset long, length long, url string, digest string, is_revisit boolean"
_PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_RECORDS_PER_PACKAGE = 200_000
# Records that start within the same byte range of this size are coalesced into a single read.
_RANGE_READ_BYTES = MEGABYTE


def write_packages(
    pages: DataFrame,
    output_dir: str,
    least_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, in packages of about ``package_bytes``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the rest as revisit records. Records are dated ``captured_at``, which defaults to now.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL becomes ``urn:page:<id>``.
    Duplicate rows each produce a record, so a duplicated largest id produces multiple responses. Null ids
    sort lowest. Other columns are ignored, and an empty input produces no packages. Fails if ``output_dir``
    already contains packages.
    """
    output_dir = Folder(pages.sparkSession, output_dir).qualified()
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    captures = captures.withColumn("sha256", sha2("payload", 256))
    duplicates = captures.filter(F.length("payload") >= least_revisit_bytes).groupBy(
        "sha256"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    captures = captures.join(
        broadcast_if_small(duplicates, row_bytes=128), "sha256", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "sha256",
        "if(page_id <=> original, NULL, original) AS revisits",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for package_number, first_row in enumerate(rows):
            name = unique_file_name(
                TaskContext.get().partitionId(), package_number, ".wacz"
            )
            with create_file(f"{output_dir}/{name}") as file:
                n_records = _write_package(
                    file,
                    (Capture(*row) for row in chain([first_row], rows)),
                    warc_date,
                    package_bytes,
                )
            yield name, n_records

    commit_manifest(map_rows(captures, write_partition, _MANIFEST_SCHEMA), output_dir)


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Return a ``package`` column with the full path of each package ``write_packages`` committed to ``directory``."""
    prefix = lit(f"{Folder(spark, directory).qualified()}/")
    return read_manifest(spark, directory, _MANIFEST_SCHEMA).select(
        concat(prefix, "name").alias("package")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return ``package``, ``offset``, ``length``, ``url``, ``digest`` and ``is_revisit`` for each indexed record.

    The job fails if a package is corrupt, has no index, or applies ZIP compression to its WARC files.
    """
    return map_rows(
        repartition_by_keys(packages.select("package"), "package"),
        _entries,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame, predicate: str = "true") -> DataFrame:
    """Fetch ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` for entries matching ``predicate``.

    A revisit takes its payload from the response with the same digest, which may be in any package, and
    ``refers_to`` is that response's page id. Both are null if the index has no matching response.
    """
    index = materialize(index)
    location_cols = ("package", "offset", "length")
    originals = (
        index.filter("NOT is_revisit")
        .groupBy("digest")
        .agg(F.min(struct(*location_cols)).alias("original"))
    )
    filtered_index = index.filter(predicate)
    revisits = join_aggregate(
        filtered_index.filter("is_revisit"), originals, ["digest"], "left"
    )
    entries = filtered_index.filter("NOT is_revisit").unionByName(
        revisits, allowMissingColumns=True
    )
    entries = entries.select(
        floor(col("offset") / _RANGE_READ_BYTES).alias("stretch"),
        *location_cols,
        "original",
    )
    return map_rows(
        repartition_by_keys(entries, "package", "stretch").sortWithinPartitions(
            "package", "offset"
        ),
        _fetch_records,
        _PAGES_SCHEMA,
    )


def _write_package(
    file: pa.NativeFile, captures: Iterator[Capture], warc_date: str, max_bytes: int
) -> int:
    """Write captures until the package reaches its size or record limit, and return the number written."""
    index_lines, resources = [], []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = capture.record(warc_date)
            index_lines.append(
                capture.index_line(
                    warc_date, posixpath.basename(_ARCHIVE), offset, len(record)
                ).encode()
            )
            yield record
            offset += len(record)
            if offset >= max_bytes or len(index_lines) == _RECORDS_PER_PACKAGE:
                return

    def write_member(
        package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
    ) -> None:
        digest, size = hashlib.sha256(), 0
        with package.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                size += member.write(chunk)
                digest.update(chunk)
        checksum = f"sha256:{digest.hexdigest()}"
        resources.append(
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": checksum,
                "bytes": size,
            }
        )

    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        write_member(package, _ARCHIVE, serialize_records())
        write_member(package, _INDEX, sorted(index_lines))
        metadata = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _entries(packages: Iterator[tuple]) -> Iterator[tuple]:
    for (package,) in packages:
        with open_file(package) as file:
            members = read_directory(file)
            archives = {
                posixpath.basename(member.name): member
                for member in members
                if ".warc" in member.name
            }
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes or any(
                member.method != STORED for member in archives.values()
            ):
                raise ValueError(
                    f"{package} needs an index, and WARC files that are stored as they are"
                )
            for line in chain.from_iterable(
                _iter_lines(file, index) for index in indexes
            ):
                if b"{" in line and not line.startswith(b"!"):
                    entry = json.loads(line.split(b" ", 2)[2])
                    offset = archives[
                        posixpath.basename(entry["filename"])
                    ].offset + int(entry["offset"])
                    is_revisit = entry.get("mime") == REVISIT_TYPE
                    yield package, offset, int(entry["length"]), entry[
                        "url"
                    ], entry.get("digest"), is_revisit


def _iter_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = stream_member(file, member)
    partial_line = b""
    for chunk in _gunzip(chunks) if member.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)


def _fetch_records(entries: Iterator[tuple]) -> Iterator[tuple]:
    for package, package_entries in groupby(entries, itemgetter(1)):
        with open_file(package) as file:
            for _, range_entries in groupby(package_entries, itemgetter(0)):
                yield from _fetch_range(file, [entry[2:] for entry in range_entries])


def _fetch_range(file: pa.NativeFile, entries: list[tuple]) -> Iterator[tuple]:
    """Fetch nearby records with a single range read, reading each response their revisits refer to only once."""
    start = entries[0][0]
    data = read_range(
        file, start, max(offset + length for offset, length, _ in entries) - start
    )
    for original_location, group in groupby(
        sorted(entries, key=lambda entry: str(entry[2])), itemgetter(2)
    ):
        original = original_location and _read_record(**original_location)
        for offset, length, _ in group:
            record = Record.parse(data[offset - start : offset - start + length])
            record_type = record.fields.get("warc-type")
            inline_payload = None if record_type == "revisit" else record.payload
            resolved_fields = (
                (original.page_id(), original.payload)
                if original
                else (None, inline_payload)
            )
            yield record.page_id(), record.fields.get(
                "warc-target-uri"
            ), record_type, *resolved_fields


def _read_record(package: str, offset: int, length: int) -> Record:
    with open_file(package) as file:
        return Record.parse(read_range(file, offset, length))
