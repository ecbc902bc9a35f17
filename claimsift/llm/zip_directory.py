"""List and stream the members of a ZIP or ZIP64 file using range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# Signatures and layouts from the ZIP format specification; unused fields are skipped.
_END = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
STORED, DEFLATED = 0, 8

_READ_BYTES = 1 << 18


class BadArchive(ValueError):
    """Raised when a package is corrupt or its layout does not support range reads."""


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List an archive's members using only its end records and central directory."""
    num_entries, size, offset = _locate_directory(file)
    directory = read_exactly(file, offset, size)
    members, position = [], 0
    for _ in range(num_entries):
        flags, method, crc32, *fields = _unpack(_CENTRAL_HEADER, directory, position)
        stored_size, size, name_size, extra_size, comment_size, header_offset = fields
        name_start = position + _CENTRAL_HEADER[1].size
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchive(f"{name} is encrypted.")
        extra = directory[extra_start : extra_start + extra_size]
        members.append(
            Member(
                name,
                method,
                crc32,
                *_apply_zip64_extra([size, stored_size, header_offset], extra),
            )
        )
        position = extra_start + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = read_exactly(file, member.header_offset, _LOCAL_HEADER[1].size)
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise BadArchive(
            f"{member.name} is compressed by the unknown method {member.method}."
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for offset in range(0, member.stored_size, _READ_BYTES):
        chunk = read_exactly(
            file, start + offset, min(_READ_BYTES, member.stored_size - offset)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise BadArchive(f"{member.name} does not match its checksum.")


def read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read ``size`` bytes at ``offset``, raising ``BadArchive`` if the range is out of bounds."""
    if min(offset, size) < 0 or offset + size > file.size():
        raise BadArchive(f"The file does not hold {size} bytes at offset {offset}.")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + _END[1].size + _MAX_COMMENT_BYTES)
    tail = read_exactly(file, file.size() - tail_size, tail_size)
    eocd_start = _find_end_record(tail)
    disk, num_entries, size, offset, _ = _unpack(_END, tail, eocd_start)
    if eocd_start >= locator_size and tail.startswith(
        _ZIP64_LOCATOR[0], eocd_start - locator_size
    ):
        (record_offset,) = _unpack(_ZIP64_LOCATOR, tail, eocd_start - locator_size)
        record = read_exactly(file, record_offset, _ZIP64_END[1].size)
        disk, num_entries, size, offset = _unpack(_ZIP64_END, record)
    if disk:
        raise BadArchive("The archive is split over several files.")
    return num_entries, size, offset


def _find_end_record(tail: bytes) -> int:
    """Find the EOCD record whose comment ends at EOF; the signature can also occur in a comment."""
    signature, layout = _END
    position = len(tail)
    while (position := tail.rfind(signature, 0, position)) >= 0:
        trailing_bytes = len(tail) - position - layout.size
        if (
            trailing_bytes >= 0
            and layout.unpack_from(tail, position)[-1] == trailing_bytes
        ):
            return position
    raise BadArchive("The file does not end as a ZIP archive does.")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflow 32 bits with those from the ZIP64 extra field."""
    num_overflows = values.count(_ZIP64_SENTINEL)
    while num_overflows and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA and 8 * num_overflows <= size <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{num_overflows}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    if num_overflows:
        raise BadArchive("A member lacks its ZIP64 sizes.")
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise BadArchive(f"A record with the signature {signature.hex()} is missing.")
    return layout.unpack_from(data, position)
