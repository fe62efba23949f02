"""Tests for ZIP-packaged web archives (WACZ): round trips and reading third-party packages."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from kerbflow.llm.plans import ARCHIVE_PAGES_SQL, archive_pages
from kerbflow.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from kerbflow.llm.zip_directory import DEFLATED, STORED, read_directory, stream_member
from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_matches_sql,
    create_df,
    sort_nulls_first,
    collect_sorted_tuples,
)


def build_zip_archive(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content, compression in members:
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def read_zip_members(data):
    reader = pa.BufferReader(data)
    return [
        (member.name, b"".join(stream_member(reader, member)), member.method)
        for member in read_directory(reader)
    ]


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = [
        ("é/a", b"stored" * 9, STORED),
        ("empty", b"", STORED),
        ("b", b"deflated" * 999, DEFLATED),
    ]
    data = build_zip_archive(
        members, comment=b"PK\x05\x06 looks like an end record but is a comment"
    )
    assert (b"PK\x06\x06" in data) == zip64
    assert read_zip_members(data) == members
    assert read_zip_members(build_zip_archive([])) == []


def test_reads_directory_exceeding_16_bit_member_count():
    assert (
        len(
            read_directory(
                pa.BufferReader(
                    build_zip_archive((str(n), b"", 0) for n in range(66_000))
                )
            )
        )
        == 66_000
    )


def test_corrupt_archive_raises_value_error():
    # The corruption is synthetic.
    data = build_zip_archive([("a", b"content", zipfile.ZIP_STORED)])
    overwritten = [
        data.replace(b"content", b"CONTENT"),
        data.replace(b"PK\x01\x02", b"????"),
    ]
    for corrupt_data in (b"", data[:-5], data[10:], *overwritten):
        with pytest.raises(ValueError):
            read_zip_members(corrupt_data)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    oversized_html = "WARC/1.1\r\n\r\n😀" * 200_000
    pages = [
        *((n, f"http://a.invalid/{n}", large_html) for n in (1, 9, 9, 3, None)),
        *((n, "http://a.invalid/x y\r\nWARC-Type: z", small_html) for n in (4, 5)),
        (6, None, None),
        (7, "", ""),
        (-8, "http://a.invalid/long", oversized_html),
    ]
    output_dir = str(tmp_path / "with space")
    write_packages(create_df(spark, PAGE_SCHEMA, pages), output_dir, package_bytes=900)
    index_df = read_index(list_packages(spark, output_dir))
    revisit_ids = {1, 3, None}
    assert collect_sorted_tuples(
        read_records(index_df), "page_id", "record_type", "refers_to", "payload"
    ) == sort_nulls_first(
        (
            n,
            "revisit" if n in revisit_ids else "response",
            9 if n in revisit_ids else None,
            (html or "").encode(),
        )
        for n, _, html in pages
    )
    assert collect_sorted_tuples(read_records(index_df, "url LIKE '%/3'")) == [
        (3, "http://a.invalid/3", "revisit", 9, large_html.encode())
    ]

    packages = list((tmp_path / "with space").glob("*.wacz"))
    warc_bytes = b"".join(
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in packages
    )
    assert (
        len(packages) > 3
        and warc_bytes.count(b"WARC-Record-ID") == len(pages)
        and warc_bytes.count(large_html.encode()) == 2
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_packages(create_df(spark, PAGE_SCHEMA, pages), output_dir)


def test_empty_input_and_orphan_files_yield_no_records(spark, tmp_path):
    write_packages(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))
    (tmp_path / "part-000000-0000-lost.wacz").write_bytes(b"half a file")
    assert read_records(read_index(list_packages(spark, str(tmp_path)))).count() == 0


def test_reads_third_party_package_with_uncompressed_records_and_compressed_index(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:x\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    index_lines = [
        f"urn:x 2020 {json.dumps({'url': 'urn:x', 'filename': name, 'offset': '3', 'length': str(len(record))})}\n"
        for name in ("one.warc", "two.warc")
    ]
    index_member = (
        "indexes/index.cdx.gz",
        b"".join(gzip.compress(line.encode()) for line in index_lines),
        zipfile.ZIP_DEFLATED,
    )

    def write_and_read_package(name, compression):
        warc_members = [
            (f"archive/{member}.warc", b"..." + record, compression)
            for member in ("one", "two")
        ]
        (tmp_path / name).write_bytes(build_zip_archive([index_member, *warc_members]))
        return collect_sorted_tuples(
            read_records(
                read_index(
                    spark.createDataFrame(pa.table({"package": [str(tmp_path / name)]}))
                )
            )
        )

    assert (
        write_and_read_package("stored.wacz", zipfile.ZIP_STORED)
        == [(None, "urn:x", "resource", None, b"hello")] * 2
    )
    with pytest.raises(PythonException, match="stored as they are"):
        write_and_read_package("deflated.wacz", zipfile.ZIP_DEFLATED)


def test_archive_pages_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        archive_pages(spark, sample_dir), sample_dir, "pages", ARCHIVE_PAGES_SQL
    )
