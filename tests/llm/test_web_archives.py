"""Tests that WACZ packages from any writer are read without extraction. Some inputs are intentionally corrupt."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxledger.llm.queries import archived_pages
from rxledger.llm.warc_records import format_record, parse_records
from rxledger.llm.web_archives import (
    list_packages,
    read_indexes,
    read_records,
    write_packages,
)
from rxledger.llm.zip_directory import GZIP, CorruptArchiveError, inflate, list_members
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_zip_archive(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data, compression in members:
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def make_resource_record(url, payload):
    return format_record({"WARC-Type": "resource", "WARC-Target-URI": url}, payload)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 50])
def test_central_directory_locates_every_stored_member(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a": b"1" * 100,
        "empty": b"",
        "archive/é.warc": b"PK\x01\x02" * 30,
        "small and far": b"z",
    }
    data = make_zip_archive(
        [(*member, zipfile.ZIP_STORED) for member in contents.items()],
        b"PK\x05\x06" + bytes(40),
    )
    assert (b"PK\x06\x06" in data) == (zip64_from == 50)
    file = pa.BufferReader(data)
    assert {
        m.name: file.read_at(m.stored_bytes, m.data_offset(file))
        for m in list_members(file)
    } == contents


def test_lists_members_of_zip64_and_empty_archives():
    data = make_zip_archive((str(i), b"", zipfile.ZIP_STORED) for i in range(66_000))
    assert sum(1 for _ in list_members(pa.BufferReader(data))) == 66_000
    assert list(list_members(pa.BufferReader(make_zip_archive([])))) == []


def test_corrupt_input_raises_error():
    valid_zip = make_zip_archive([("a", b"data", zipfile.ZIP_STORED)])
    record = make_resource_record("u", b"payload")
    for data in (
        b"",
        b"not a package",
        valid_zip[:-3],
        valid_zip.replace(b"PK\x01\x02", b"????"),
    ):
        with pytest.raises(CorruptArchiveError):
            list(list_members(pa.BufferReader(data)))
    for data in (
        record[:-8],
        record[:12],
        b"junk" + record,
        record.replace(b"Length: 7", b"Length: x"),
    ):
        with pytest.raises(CorruptArchiveError):
            list(parse_records([data]))
    for data in (gzip.compress(record)[:-4], gzip.compress(record)[:-8] + bytes(8)):
        with pytest.raises(CorruptArchiveError):
            list(inflate([data], GZIP))


@pytest.mark.parametrize("chunk", [1, 7, 10_000])
def test_parses_records_regardless_of_chunk_size(chunk):
    payloads = [b"", b"\r\n\r\nWARC/1.1\r\n", b"last"]
    data = b"".join(
        gzip.compress(make_resource_record("u", payload)) for payload in payloads
    )
    decompressed_chunks = inflate(
        (data[offset : offset + chunk] for offset in range(0, len(data), chunk)), GZIP
    )
    assert [record.payload for record in parse_records(decompressed_chunks)] == payloads


def test_reads_package_from_third_party_writer(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n2\r\nin\r\n7;x\r\n chunks\r\n0\r\n\r\n"
    indexed_record = gzip.compress(
        format_record(
            {"WARC-Target-URI": "wanted", "Content-Type": "application/http"},
            http_response,
        )
    )
    # The indexed offset skips invalid leading bytes, so only a range read can succeed.
    index_json = json.dumps(
        {
            "url": "wanted",
            "filename": "a.warc.gz",
            "offset": "4",
            "length": str(len(indexed_record)),
        }
    )
    members = [
        ("archive/a.warc.gz", b"junk" + indexed_record + b"junk", zipfile.ZIP_STORED),
        (
            "archive/unindexed.warc",
            make_resource_record("one", b"1") + make_resource_record("two", b"2"),
            zipfile.ZIP_STORED,
        ),
        (
            "archive/deflated.warc",
            make_resource_record("three", b"3" * 3_000_000),
            zipfile.ZIP_DEFLATED,
        ),
        (
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\nwanted)/ 2020 {index_json}".encode()),
            zipfile.ZIP_STORED,
        ),
    ]
    (tmp_path / "crawl 100%").mkdir()
    (tmp_path / "crawl 100%" / "é.wacz").write_bytes(make_zip_archive(members))
    entries_df = read_indexes(list_packages(spark, str(tmp_path)))
    payloads_by_url = dict(read_records(entries_df).select("url", "payload").collect())
    assert payloads_by_url == {
        "wanted": b"in chunks",
        "one": b"1",
        "two": b"2",
        "three": b"3" * 3_000_000,
    }
    assert read_records(entries_df.filter("url = 'wanted'")).count() == 1


def test_written_packages_are_standard_zip_files_of_bounded_size(spark, tmp_path):
    rng = random.Random(1)
    pages = [
        (page_id, f"https://example.org/{page_id}", rng.randbytes(500).hex())
        for page_id in range(60)
    ]
    write_packages(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        package_bytes=20_000,
    )
    packages = sorted(tmp_path.glob("*.wacz"))
    assert len(packages) > 1
    for package in packages:
        with zipfile.ZipFile(package) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )

    (tmp_path / "left by a lost executor.wacz").write_bytes(packages[0].read_bytes())
    records_df = read_records(read_indexes(list_packages(spark, str(tmp_path))))
    assert (
        sorted(
            records_df.selectExpr("bigint(page_id)", "url", "string(payload)").collect()
        )
        == pages
    )


def test_handles_revisit_records_and_edge_case_rows(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "long " * 600_000
    responses = [
        (9, "b", large_html),
        (9, "b", large_html),
        (2, "", small_html),
        (3, "c", small_html),
    ]
    responses += [(4, "d", None), (5, "e", ""), (7, "f", huge_html)]
    revisits = {
        (1, "a\r\nWARC-Type: fake", large_html): 9,
        (None, None, large_html): 9,
        (6, "é é", huge_html): 7,
    }
    pages_df = with_clashing_columns(
        spark.createDataFrame([*responses, *revisits], PAGES_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page in [*responses, *revisits]:
        payload = (page[2] or "").encode()
        record_type = "revisit" if page in revisits else "response"
        expected.append(
            (
                page[0],
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                revisits.get(page),
            )
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)).collect(), expected)


def test_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_full_table_payload_digests_match_source(spark, small):
    pages = pq.read_table(f"{small}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], hashlib.sha1((page["html"] or "").encode()).hexdigest())
        for page in pages
    ]
    assert sorted(
        archived_pages(spark, small).select("page_id", "payload_digest").collect()
    ) == sorted(expected)
