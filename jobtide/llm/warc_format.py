"""Read and write WARC 1.1 records (ISO 28500) in gzip files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CHUNK = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_RECORD_END = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a stream is not valid gzip or has a malformed or truncated WARC record."""


class GzipMember(NamedTuple):
    """Byte offset and length of a record's gzip member, plus its headers by lowercase name."""

    offset: int
    length: int
    fields: dict[str, str]


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + _RECORD_END


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if header or line.strip():
            header += line
            if not header.startswith(b"WARC/") or len(header) >= _MAX_HEADER_BYTES:
                raise CorruptArchiveError("expected the header of a record")
            if line in (b"\r\n", b"\n"):
                return bytes(header)
    if header:
        raise CorruptArchiveError("the last header is cut off")
    return b""


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    fields = {name.lower(): value.strip() for name, colon, value in lines if colon}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return fields


def _copy_records(
    stream: BinaryIO, target: BinaryIO, level: int
) -> Iterator[GzipMember]:
    offset = 0
    while header := _read_header(stream):
        fields = _parse_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP)
        buffer, length = compressor.compress(header), 0
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK))):
                raise CorruptArchiveError("the last record is cut off")
            remaining -= len(chunk)
            buffer += compressor.compress(chunk)
            if len(buffer) >= _CHUNK:
                buffer, length = b"", length + target.write(buffer)
        length += target.write(
            buffer + compressor.compress(_RECORD_END) + compressor.flush()
        )
        yield GzipMember(offset, length, fields)
        offset += length


def rewrite_as_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[GzipMember]:
    """Decompress ``source`` in one pass and write each record, unchanged, as its own gzip member.

    The source may contain one or more members with arbitrary boundaries. Records are streamed in
    chunks, so memory usage is independent of record size. For corrupt input, raises
    ``CorruptArchiveError`` after yielding the last complete record.
    """
    try:
        with gzip.GzipFile(fileobj=source, mode="rb") as stream:
            yield from _copy_records(stream, target, level)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def read_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields and payload, stripping the headers from HTTP messages."""
    record = io.BytesIO(zlib.decompress(member, _GZIP))
    fields = _parse_fields(_read_header(record))
    block = record.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        return fields, block.partition(b"\r\n\r\n")[2]
    return fields, block
