"""Read and write web archives packaged as ZIP files (the WACZ layout), without extracting them.

A package contains WARC files, stored without ZIP compression and gzipped per record, and CDXJ indexes
of those records. Reading has three stages, and each DataFrame can be filtered before the next stage:

    packages = list_packages(spark, folder)
    entries = read_indexes(packages).where("url LIKE 'https://example.org/%'")
    records = read_records(entries)

Tasks parse each package's central directory, convert its indexes into byte ranges within the package,
and read only those ranges, so many tasks can read one large package in parallel. Executors open
the files through Arrow's file systems: local or mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxledger.functions.frames import select_columns, aggregate_by
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise
from rxledger.llm.parcels import Batches
from rxledger.llm.tasks import BATCH_BYTES, map_partitions
from rxledger.llm.warc_records import (
    WarcRecord,
    format_record,
    format_index_line,
    parse_index,
    parse_records,
    escape_target_uri,
)
from rxledger.llm.zip_directory import (
    DEFLATED,
    GZIP,
    RAW_DEFLATE,
    CorruptArchiveError,
    inflate,
    list_members,
    read_range,
)
from rxledger.sources.files import Location

MANIFEST = "manifest"
ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Cap the record count because each package's index is sorted in memory.
RECORDS_PER_PACKAGE = 200_000
# Size of the contiguous byte range of a package that is assigned to a single task.
STRIPE_BYTES = 4 << 20

INDEX_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("package", "member", "url", "timestamp"), pa.string()),
        **{"offset": pa.int64(), "length": pa.int64(), "deflated": pa.bool_()},
    }
)
# Maps output column names to WARC header fields.
WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("package", *WARC_HEADER_FIELDS), pa.string()),
        "payload": pa.binary(),
    }
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths in the folder's manifest, or all ZIP files under the folder if it has none."""
    if Location(spark, f"{folder}/{MANIFEST}").exists():
        return spark.read.schema("package string").parquet(f"{folder}/{MANIFEST}")
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.load(folder).select(F.col("path").alias("package"))


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return one index entry per record, with its ``url`` and its ``offset`` and ``length`` in the package.

    A WARC file that is unindexed or ZIP-compressed can only be read sequentially, so it produces a single
    entry with a null URL. Null and duplicate paths are dropped, and a corrupt package fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        return _batch_rows(
            (
                entry
                for row in _iter_rows(batches)
                for entry in _read_package_entries(row["package"])
            ),
            INDEX_ENTRY_SCHEMA,
        )

    # Repartition explicitly: Spark sizes partitions by bytes, which underestimates the work per path.
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    paths = packages.select("package").dropna().distinct().repartition(num_partitions)
    return map_partitions(
        paths, read_partition, from_arrow_schema(INDEX_ENTRY_SCHEMA).toDDL()
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records for the given index entries, with their main header fields and full ``payload``."""

    def iter_records(batches: Batches) -> Iterator[dict]:
        for package, package_entries in groupby(
            _iter_rows(batches), key=lambda entry: entry["package"]
        ):
            with _open_package(package) as file:
                for entry in package_entries:
                    content = _read_member_content(
                        file,
                        entry["member"],
                        entry["offset"],
                        entry["length"],
                        entry["deflated"],
                    )
                    yield from (
                        _record_to_row(package, record)
                        for record in parse_records(content)
                    )

    spark = entries.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    byte_ranges = entries.select(
        "package", "member", "offset", "length", "deflated"
    ).dropna()
    byte_ranges = byte_ranges.repartition(
        num_partitions, "package", F.expr(f"offset div {STRIPE_BYTES}")
    )
    sorted_ranges = byte_ranges.sortWithinPartitions("package", "offset")
    schema = from_arrow_schema(RECORD_SCHEMA).toDDL()
    return map_partitions(
        sorted_ranges,
        lambda batches: _batch_rows(iter_records(batches), RECORD_SCHEMA),
        schema,
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as one WARC record. The folder must not have a manifest yet.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the largest id
    becomes a response record and the others become revisit records that refer to it. Rows tied on that id
    are all responses, and null ids sort lowest. Null HTML gives an empty payload, and pages are never
    truncated. Empty input produces no packages. Extra columns are ignored, whatever their names.

    Each task attempt writes to unique file names, and Spark commits only the successful attempt's part of
    the manifest, so orphaned files from a lost executor are never read.
    """
    root = Location(pages.sparkSession, folder).absolute()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = select_columns(
        pages,
        "page_id",
        url="make_valid_utf8(url)",
        payload="CAST(coalesce(html, '') AS binary)",
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    dedup_candidates = materialise(
        payloads.where(F.length("payload") >= revisit_from_bytes).drop("payload")
    )
    originals = aggregate_by(
        dedup_candidates,
        ["digest"],
        original="max(struct(page_id, url))",
        copies="count(*)",
    )
    captures = lookup_join(
        payloads,
        materialise(originals.where("copies > 1").drop("copies")),
        ["digest"],
        like=dedup_candidates,
    )

    def write_partition(batches: Batches) -> Batches:
        rows = _iter_rows(batches)
        for first_row in rows:
            package = f"{root}/{uuid4().hex}.wacz"
            _write_package(package, chain([first_row], rows), date, package_bytes)
            yield pa.record_batch({"package": [package]})

    map_partitions(captures, write_partition, "package string").write.parquet(
        f"{folder}/{MANIFEST}"
    )


def _read_package_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = list(list_members(file))
        archives = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        data_offsets = {member: member.data_offset(file) for member in archives}
        seekable = {
            posixpath.basename(member.name): member
            for member in archives
            if member.method != DEFLATED
        }
        indexed = set()
        for index in indexes:
            content = _read_member_content(
                file,
                index.name,
                index.data_offset(file),
                index.stored_bytes,
                index.method == DEFLATED,
            )
            for entry in parse_index(content):
                if member := seekable.get(posixpath.basename(entry["filename"])):
                    if (
                        not 0
                        <= entry["offset"]
                        < entry["offset"] + entry["length"]
                        <= member.stored_bytes
                    ):
                        raise CorruptArchiveError(
                            f"{index.name} points outside {member.name}"
                        )
                    indexed.add(member)
                    location = {
                        "member": member.name,
                        "offset": data_offsets[member] + entry["offset"],
                        "deflated": False,
                    }
                    yield entry | location | {"package": package}
        for member in archives:
            if member not in indexed:
                location = {
                    "offset": data_offsets[member],
                    "length": member.stored_bytes,
                    "deflated": member.method == DEFLATED,
                }
                yield location | {"package": package, "member": member.name}


def _read_member_content(
    file: pa.NativeFile, member: str, offset: int, length: int, deflated: bool
) -> Iterable[bytes]:
    chunks = read_range(file, offset, length)
    chunks = inflate(chunks, RAW_DEFLATE) if deflated else chunks
    return inflate(chunks, GZIP) if member.endswith(".gz") else chunks


def _record_to_row(package: str, record: WarcRecord) -> dict:
    fields = {
        column: record.fields.get(name) for column, name in WARC_HEADER_FIELDS.items()
    }
    return fields | {"package": package, "payload": record.payload}


def _write_package(
    package: str, captures: Iterator[dict], date: str, package_bytes: int
) -> None:
    """Write captures until the package reaches its size or record limit, or the iterator is exhausted."""
    filesystem, path = _resolve_filesystem(package)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        index_lines, bytes_written, checksum = [], 0, hashlib.sha256()
        with archive.open(ARCHIVE_MEMBER, "w", force_zip64=True) as member:
            for capture in captures:
                uri = escape_target_uri(capture["url"])
                record = gzip.compress(
                    _format_capture_record(capture, uri, date), compresslevel=1, mtime=0
                )
                location = {
                    "offset": bytes_written,
                    "length": len(record),
                    "filename": posixpath.basename(ARCHIVE_MEMBER),
                }
                index_lines.append(
                    format_index_line(
                        uri, date, digest=f"sha1:{capture['digest']}", **location
                    )
                )
                checksum.update(record)
                bytes_written += member.write(record)
                if (
                    bytes_written >= package_bytes
                    or len(index_lines) >= RECORDS_PER_PACKAGE
                ):
                    break
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, compresslevel=1)
        members = (ARCHIVE_MEMBER, bytes_written, checksum), (
            INDEX_MEMBER,
            len(index),
            hashlib.sha256(index),
        )
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for name, size, digest in members
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(metadata))


def _format_capture_record(capture: dict, uri: str, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        """Build a deterministic id, so that a revisit can reference a record written by another task."""
        return f"<{uuid5(NAMESPACE_URL, f'{page_id}/' + capture['digest']).urn}>"

    payload = capture["payload"]
    original = capture["original"]
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(capture["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == capture["page_id"]:
        return format_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields, http_header)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path. Arrow needs percent-encoding, and ``s3:`` for ``s3a:``."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", re.sub("^/", "file:/", path)), safe="/:@")
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(package)
    try:
        with filesystem.open_input_file(path) as file:
            yield file
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded batches, estimating each row as its payload plus a fixed overhead."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 512 + len(row.get("payload", b""))
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
