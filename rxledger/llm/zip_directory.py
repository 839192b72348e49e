"""Locate the members of a ZIP file with a few range reads, following the ZIP specification (APPNOTE)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
# zlib wbits values for gzip-wrapped and raw deflate streams.
GZIP, RAW_DEFLATE = 31, -15
CHUNK_BYTES = 1 << 20

# (signature, struct layout) for each record type. Unused fields are skipped as padding.
EOCD_RECORD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
ZIP64_EOCD_RECORD = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
MAX_COMMENT_BYTES = 0xFFFF
# The sentinel for a value that is stored in the ZIP64 extra field, and that field's header ID.
OVERFLOWED, ZIP64_TAG = 0xFFFFFFFF, 1
ENCRYPTED_FLAG, UTF8_FLAG = 1 << 0, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a package or one of its records is malformed."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_bytes: int
    header_offset: int
    encrypted: bool

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Reads the local header, as its extra field may differ from the directory's."""
        if self.encrypted or self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is encrypted or compressed by an unsupported method"
            )
        header_size = LOCAL_HEADER[1].size
        return (
            self.header_offset
            + header_size
            + sum(
                _unpack_fields(
                    LOCAL_HEADER, file.read_at(header_size, self.header_offset)
                )
            )
        )


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    count, size, offset = _locate_directory(file)
    directory = b"".join(read_range(file, offset, size))
    pos = 0
    for _ in range(count):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack_fields(CENTRAL_DIRECTORY_HEADER, directory, pos)
        )
        name_end = pos + CENTRAL_DIRECTORY_HEADER[1].size + lengths[0]
        name = directory[pos + CENTRAL_DIRECTORY_HEADER[1].size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            extra, uncompressed_size, compressed_size, header_offset
        )
        yield ZipMember(
            name, method, compressed_size, header_offset, bool(flags & ENCRYPTED_FLAG)
        )
        pos += CENTRAL_DIRECTORY_HEADER[1].size + sum(lengths)


def read_range(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """Read a byte range of the file in chunks of at most ``CHUNK_BYTES``."""
    for start in range(offset, offset + length, CHUNK_BYTES):
        chunk_size = min(CHUNK_BYTES, offset + length - start)
        if len(chunk := file.read_at(chunk_size, start)) < chunk_size:
            raise CorruptArchiveError("The file ends too early")
        yield chunk


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of at most ``CHUNK_BYTES``."""
    decompressor = None
    try:
        for pending in chunks:
            output_full = False
            while pending or output_full:
                decompressor = decompressor or zlib.decompressobj(wbits)
                yield (output := decompressor.decompress(pending, CHUNK_BYTES))
                output_full = len(output) == CHUNK_BYTES and not decompressor.eof
                pending, decompressor = (
                    (decompressor.unused_data, None)
                    if decompressor.eof
                    else (decompressor.unconsumed_tail, decompressor)
                )
    except zlib.error as error:
        raise CorruptArchiveError(f"Damaged compressed data: {error}") from error
    if decompressor:
        raise CorruptArchiveError("Compressed data ends too early")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    start = max(
        file.size()
        - ZIP64_EOCD_LOCATOR[1].size
        - EOCD_RECORD[1].size
        - MAX_COMMENT_BYTES,
        0,
    )
    tail = file.read_at(file.size() - start, start)
    pos = max(len(tail) - EOCD_RECORD[1].size + len(EOCD_RECORD[0]), 0)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    while (pos := tail.rfind(EOCD_RECORD[0], 0, pos)) >= 0:
        disk_number, *directory_fields, comment_length = _unpack_fields(
            EOCD_RECORD, tail, pos
        )
        if pos + EOCD_RECORD[1].size + comment_length != len(tail):
            continue
        locator_pos = pos - ZIP64_EOCD_LOCATOR[1].size
        if locator_pos >= 0 and tail.startswith(ZIP64_EOCD_LOCATOR[0], locator_pos):
            disk_number, *directory_fields = _unpack_fields(
                ZIP64_EOCD_RECORD,
                file.read_at(
                    ZIP64_EOCD_RECORD[1].size,
                    *_unpack_fields(ZIP64_EOCD_LOCATOR, tail, locator_pos),
                ),
            )
        if disk_number:
            raise CorruptArchiveError("The archive spans several files")
        return tuple(directory_fields)
    raise CorruptArchiveError("No ZIP directory was found")


def _apply_zip64_extra(extra: bytes, *values: int) -> list[int]:
    """Replace overflowed values from the ZIP64 extra field, which stores only those values, in the order given."""
    pos, num_overflowed = 0, values.count(OVERFLOWED)
    while num_overflowed and pos + 4 + 8 * num_overflowed <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == OVERFLOWED else value for value in values
            ]
        pos += 4 + size
    return list(values)


def _unpack_fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise CorruptArchiveError(
            f"Expected a ZIP record that starts with {signature!r}"
        )
    return layout.unpack_from(data, offset)
