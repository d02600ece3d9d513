"""Serialize WARC records, and parse their headers without reading their blocks.

Each record is written as a separate gzip member, with the member length stored in an extra field of the gzip header.
Standard gzip readers ignore that field; this reader uses it to skip unneeded blocks without decompressing them.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# A gzip header with no timestamp or file name, up to the 8-byte value of its only extra field, "ML" (member length).
_GZIP_MEMBER_PREFIX = (
    b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
_LENGTH = struct.Struct("<Q")
_TRAILER = struct.Struct("<II")
_COMPRESSION_LEVEL = 3

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | \Z")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")

# Headers keyed by lowercase name, and a lazy block reader that is only valid until the next record is read.
Record = tuple[dict[str, str], Callable[[], bytes]]


class WarcError(ValueError):
    """Raised when a stream is not valid WARC or is truncated mid-record."""


def pack(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and percent-encoding unsafe header characters."""
    fields = {
        name: value
        for name, value in headers.items()
        if value is not None and name.lower() != "content-length"
    }
    lines = [
        f"{_escape_header_value(name)}: {_escape_header_value(value)}"
        for name, value in fields.items()
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    body = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    length = len(_GZIP_MEMBER_PREFIX) + _LENGTH.size + len(body) + _TRAILER.size
    return (
        _GZIP_MEMBER_PREFIX
        + _LENGTH.pack(length)
        + body
        + _TRAILER.pack(zlib.crc32(record), len(record) % (1 << 32))
    )


def _escape_header_value(value: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", value)


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable WARC file, either uncompressed or gzipped."""
    while True:
        start = file.tell()
        prefix = file.read(len(_GZIP_MEMBER_PREFIX) + _LENGTH.size)
        file.seek(start)
        if prefix[: -_LENGTH.size] != _GZIP_MEMBER_PREFIX:
            break
        member = file.read(*_LENGTH.unpack(prefix[-_LENGTH.size :]))
        if _LENGTH.pack(len(member)) != prefix[-_LENGTH.size :]:
            raise WarcError("The file ends inside a record")
        yield next(_parse_records(gzip.GzipFile(fileobj=io.BytesIO(member))))
    yield from _parse_records(
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix[:2] == _GZIP_MEMBER_PREFIX[:2]
        else file
    )


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"Expected a WARC record, found {version[:40]!r}")
        headers = _parse_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise WarcError("A record has no Content-Length")
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, lambda: stream.read(length)
        stream.seek(end)
        if not stream.read(1):
            raise WarcError("The file ends inside a record")


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (None if not HTTP) and payload, decoding any chunked transfer encoding."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    if not (_CHUNKED.search(head) and _CHUNK_SIZE.match(body)):
        return head, body
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return head, b"".join(chunks)
