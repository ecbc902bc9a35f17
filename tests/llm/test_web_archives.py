"""Round-trip tests for web archive packages, including third-party ZIPs. Pages are synthetic."""

import gzip
import json
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.llm import warc, zip_directory
from claimsift.llm.storage import mounted_path
from claimsift.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from claimsift.llm.zip_directory import BadArchive
from tests.comparing import collect_rows
from tests.llm.corpora import inject_task_failures, make_prose

PAGE_SCHEMA = "page_id long, url string, html string, payload string"
HUNDRED_BYTES = "é" * 50
EMBEDDED_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\x00"


def read_all_records(spark, package_dir):
    return read_records(read_index(list_packages(spark, package_dir)))


def write_third_party_package(path, compression=zipfile.ZIP_STORED):
    """Write two plain WARC records, a gzipped index and a comment mimicking the ZIP end record."""
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (
            len(body),
            body,
        )
        for body in (b"first", b"second")
    ]
    byte_ranges = [(0, len(records[0])), (len(records[0]), len(records[1]))]
    lines = ["!meta 0 {}"] + [
        "key 2024 "
        + json.dumps(
            {"filename": "ü.warc", "offset": str(offset), "length": str(length)}
        )
        for offset, length in byte_ranges
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        package.writestr("pages/pages.jsonl", "{}" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("archive/ü.warc", b"".join(records), compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in lines),
        )
    return path.read_bytes()


@pytest.mark.usefixtures("either_route")
def test_pages_round_trip_and_revisits_refer_to_smallest_id(spark, output_dir):
    expected = [
        (5, HUNDRED_BYTES, "revisit", 0),
        (0, HUNDRED_BYTES, "response", None),
        (0, HUNDRED_BYTES, "response", None),
        (None, HUNDRED_BYTES, "revisit", 0),
        (7, "x" * 99, "response", None),
        (8, "x" * 99, "response", None),
        (9, None, "response", None),
        (10, "", "response", None),
        (-11, EMBEDDED_ARCHIVE_MARKERS, "response", None),
        (12, make_prose(400_000, "long"), "response", None),
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: revisit",
        "https://www.b.example/é?q={1}",
    ] * 3
    rows = [
        (page_id, url, html, "clash")
        for (page_id, html, *_), url in zip(expected, urls)
    ]
    write_packages(
        create_literal_df(spark, rows, PAGE_SCHEMA).coalesce(2),
        output_dir,
        package_bytes=600,
    )
    resolved_df = resolve_revisits(read_all_records(spark, output_dir))
    actual = collect_rows(resolved_df, "page_id", "payload", "record_type", "refers_to")
    assert Counter(actual) == Counter(
        (page_id, (html or "").encode(), *rest) for page_id, html, *rest in expected
    )
    for (path,) in collect_rows(list_packages(spark, output_dir)):
        with zipfile.ZipFile(mounted_path(path)) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_filtered_index_reads_only_selected_record(spark, output_dir):
    rows = [
        (page_id, f"http://example.org/{page_id}", make_prose(50, page_id), None)
        for page_id in range(20)
    ]
    write_packages(
        inject_task_failures(create_literal_df(spark, rows, PAGE_SCHEMA).coalesce(1)),
        output_dir,
    )
    index_df = read_index(list_packages(spark, output_dir))
    entries = collect_rows(index_df, "package", "url", "offset", "length")
    assert len(entries) == 20
    for path, url, offset, length in entries:
        if url != "http://example.org/7":
            # Corrupt the other records so that reading them would fail.
            with open(mounted_path(path), "r+b") as file:
                file.seek(offset)
                file.write(bytes(length))
    selected_df = read_records(index_df.filter("url = 'http://example.org/7'"))
    assert collect_rows(selected_df, "page_id", "payload") == [
        (7, make_prose(50, 7).encode())
    ]


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 16)
    content = bytearray(write_third_party_package(tmp_path / "one.wacz"))
    # As in a very large archive, only the ZIP64 record holds the central directory offset.
    eocd_offset = content.index(b"PK\x05\x06")
    content[eocd_offset + 8 : eocd_offset + 20] = b"\xff" * 12
    Path(tmp_path, "one.wacz").write_bytes(content)
    assert b"PK\x06\x06" in content
    payloads = collect_rows(read_all_records(spark, str(tmp_path)), "payload")
    assert sorted(payloads) == [(b"first",), (b"second",)]


def test_rejects_deflated_warc_file(spark, tmp_path):
    write_third_party_package(tmp_path / "one.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="has no stored ü.warc"):
        read_all_records(spark, str(tmp_path)).collect()


def test_corrupt_input_raises_bad_archive(tmp_path):
    content = write_third_party_package(tmp_path / "one.zip")
    # These inputs are deliberately truncated or corrupted.
    for corrupted in (
        b"",
        content[:-60],
        content[50:],
        content.replace(b"PK\x01\x02", b"PKPK"),
    ):
        with pytest.raises(BadArchive):
            zip_directory.read_directory(pa.BufferReader(corrupted))
    altered = pa.BufferReader(content.replace(b"second", b"secant"))
    with pytest.raises(BadArchive, match="checksum"):
        list(
            zip_directory.read_member(altered, zip_directory.read_directory(altered)[1])
        )
    for record in (
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        gzip.compress(b"WARC/1.1")[:-3],
    ):
        with pytest.raises(BadArchive):
            warc.parse_record(record)


@pytest.mark.usefixtures("sixteen_tasks")
def test_skewed_payload_writes_are_distributed_across_tasks(spark, output_dir):
    pages_df = spark.range(1500).selectExpr(
        "id AS page_id",
        "concat('https://example.org/', id) AS url",
        "concat(repeat('<p>', 40), greatest(id, 499)) AS html",
    )
    write_packages(pages_df, output_dir)
    index_df = read_index(list_packages(spark, output_dir))
    revisits_df = resolve_revisits(read_records(index_df)).filter(
        "record_type = 'revisit'"
    )
    actual = collect_rows(
        revisits_df.join(index_df, "url"), "page_id", "refers_to", "package"
    )
    assert sorted(row[:2] for row in actual) == [
        (page_id, 0) for page_id in range(1, 500)
    ]
    assert max(Counter(package for *_, package in actual).values()) < 0.2 * len(actual)
