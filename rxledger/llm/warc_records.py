"""Serialisation and parsing of WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from rxledger.llm.zip_directory import CorruptArchiveError

BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body with chunked transfer encoding removed, or the whole block for non-HTTP records."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header, _, body = self.block.partition(BLANK_LINE)
        return (
            _decode_chunked_body(body)
            if "chunked" in _parse_fields(header).get("transfer-encoding", "").lower()
            else body
        )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse WARC records from a byte stream, buffering only one record at a time."""
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                while buffer.startswith(b"\r\n"):
                    del buffer[:2]
                if not b"WARC/".startswith(buffer[:5]) and buffer != b"\r":
                    raise CorruptArchiveError("Expected the start of a WARC record")
                if (header_end := buffer.find(BLANK_LINE)) < 0:
                    break
                fields = _parse_fields(buffer[:header_end])
                del buffer[: header_end + len(BLANK_LINE)]
                if not fields.get("content-length", "").isdecimal():
                    raise CorruptArchiveError("A WARC record has no valid length")
            if len(buffer) < (length := int(fields["content-length"])):
                break
            yield WarcRecord(fields, bytes(buffer[:length]))
            del buffer[:length]
            fields = None
    if fields is not None or buffer.strip():
        raise CorruptArchiveError("A WARC record ends too early")


def escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header. A missing URL becomes ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_index_line(uri: str, date: str, **metadata: object) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host labels so that a site's pages sort together."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    return f"{key} {''.join(filter(str.isdigit, date))} {json.dumps({'url': uri, **metadata})}\n"


def parse_index(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse a CDXJ index, yielding each line's JSON fields along with its ``timestamp``."""
    for line in _iter_lines(chunks):
        if not line.strip() or line.startswith(b"!"):
            continue
        try:
            _, timestamp, json_block = line.decode().split(" ", 2)
            entry = json.loads(json_block)
            location = {
                "filename": entry["filename"],
                "offset": int(entry["offset"]),
                "length": int(entry["length"]),
            }
        except (ValueError, KeyError, TypeError) as error:
            raise CorruptArchiveError(
                f"Not a CDXJ index line: {line[:80]!r}"
            ) from error
        yield entry | location | {"timestamp": timestamp}


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if it is not chunked, since some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    try:
        while (
            size := int(
                body[offset : (start := body.index(b"\r\n", offset) + 2)].split(b";")[
                    0
                ],
                16,
            )
        ) > 0:
            chunks.append(body[start : start + size])
            offset = start + size + 2
    except ValueError:
        return body
    return b"".join(chunks)
