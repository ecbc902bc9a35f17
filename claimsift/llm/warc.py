"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

from claimsift.llm.zip_directory import BadArchive

# The standard WARC profile for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_INVALID_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f{}]")
_HOST_AND_PATH = re.compile(r"https?://(?:www\.)?([^/?#]*)/?([^#]*)")


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references its response by id."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_record: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string,"
    " refers_to_record string, payload binary"
)


def format_record(record: Record, digest: str) -> bytes:
    """Serialize a response or revisit as a standalone gzip member. Revisits omit the payload."""
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(record.payload) + _BLANK_LINE
    if not record.refers_to_record:
        block += record.payload
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": _format_target_uri(record.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": record.refers_to_record,
        "WARC-Profile": record.refers_to_record and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WBITS)


def parse_record(data: bytes) -> Record:
    """Parse a plain or gzipped record. For an HTTP message, the payload is the raw body."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(gunzip([data]))
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = _parse_int_field(fields, "content-length")
    if (
        not version.startswith("WARC/")
        or length is None
        or not 0 <= length <= len(rest)
    ):
        raise BadArchive(
            "The index points at something other than a whole WARC record."
        )
    payload = rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return Record(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _parse_int_field(fields, "warc-page-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        None if fields.get("warc-type") == "revisit" else payload,
    )


def format_index_line(
    record: Record, digest: str, filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line: a SURT-style sort key, the timestamp and the record location."""
    url = _format_target_uri(record.url)
    key = url.lower()
    if match := _HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if record.refers_to_record else "text/html",
        "status": 200,
        "digest": f"sha256:{digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {re.sub('[^0-9]', '', record.date)} {json.dumps(entry)}\n"


def parse_index(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse CDXJ index entries from a stream of chunks, skipping blank and header lines."""
    for line in _iter_lines(chunks):
        if line.strip() and not line.startswith(b"!"):
            try:
                yield json.loads(line.split(b" ", 2)[-1])
            except ValueError as error:
                raise BadArchive(f"This is no CDXJ line: {line[:80]!r}") from error


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress one or more gzip members from a stream of chunks."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise BadArchive(f"A gzip member is damaged: {error}") from error
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise BadArchive("A gzip member is cut short.")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _format_target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS_RE.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
