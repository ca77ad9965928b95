"""Encode WARC records as gzip members, and read the records that start within any byte range of a file."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 14
# A payload can be a nested archive, which deflate stores verbatim. Stored blocks are limited to 65,535 bytes,
# so any longer run of contiguous records must belong to the outer file.
_VALIDATION_BYTES = 1 << 16

# Crawlers store responses verbatim, and some servers use LF instead of CRLF line endings.
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED = re.compile(rb"\ntransfer-encoding:.*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})(?:[ ;].*|\r)?\n")


class CorruptArchiveError(ValueError):
    """Raised when no complete record is found at an expected offset."""


class Member(NamedTuple):
    """A WARC record and its byte range in the file. Header field names are lower-case."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + BLANK_LINE + block + BLANK_LINE, level, _GZIP_WBITS)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name, skipping the first line."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into header and body, decoding any chunked transfer encoding."""
    separator = _END_OF_HTTP_HEADER.search(message)
    header = message[: separator.start()]
    body = message[separator.end() :]
    return header, _decode_chunked_body(body) if _CHUNKED.search(header) else body


def members_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Member]:
    """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

    Ranges that partition a file yield each record exactly once.
    """
    offset = 0 if start == 0 else _find_first_record(file, start, end, file_size)
    if offset is None:
        return
    while offset < end:
        member = _read_member(file, offset)
        yield member
        offset = member.end
    # Fail here on corruption, because the next range's reader would silently skip a record it cannot validate.
    _validate_record_boundary(file, offset, file_size)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not a complete sequence of chunks.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while match := _CHUNK_SIZE.match(body, offset):
        if not (chunk_size := int(match[1], 16)):
            return b"".join(chunks)
        offset = match.end() + chunk_size
        chunks.append(body[match.end() : offset])
    return body


def _find_first_record(
    file: BinaryIO, start: int, end: int, file_size: int
) -> int | None:
    for candidate in _find_magic_offsets(file, start, end):
        try:
            _validate_record_boundary(file, candidate, file_size)
        except CorruptArchiveError:
            continue
        return candidate
    return None


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        data = file.read(min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        index = data.find(GZIP_MAGIC)
        while index >= 0:
            yield offset + index
            index = data.find(GZIP_MAGIC, index + 1)


def _validate_record_boundary(file: BinaryIO, start: int, file_size: int) -> None:
    offset = start
    while offset < min(start + _VALIDATION_BYTES, file_size):
        offset = _read_member(file, offset).end


def _read_member(file: BinaryIO, start: int) -> Member:
    """Decode the record at offset ``start``, validating its version line, content length and gzip checksum."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    end = start
    try:
        while not decompressor.eof and (data := file.read(_READ_BYTES)):
            end += len(data)
            parts.append(decompressor.decompress(data))
            if not _VERSION_PREFIX.startswith(parts[0][: len(_VERSION_PREFIX)]):
                break
    except zlib.error as exc:
        raise CorruptArchiveError(f"no valid gzip member at byte {start}") from exc
    header, _, body = b"".join(parts).partition(BLANK_LINE)
    fields = parse_fields(header)
    content_length = fields.get("content-length", "")
    if not (
        decompressor.eof
        and header.startswith(_VERSION_PREFIX)
        and content_length.isdecimal()
    ):
        raise CorruptArchiveError(f"no complete record at byte {start}")
    if len(body) < int(content_length) or body[int(content_length) :].strip():
        raise CorruptArchiveError(
            f"the member at byte {start} does not hold exactly one record"
        )
    return Member(
        start, end - len(decompressor.unused_data), fields, body[: int(content_length)]
    )
