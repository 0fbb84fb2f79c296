"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 2**16
MAX_HEADER_BYTES = 2**24
COMPRESSION_LEVEL = 4

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a WARC record is corrupt."""


@dataclass
class Record:
    """A parsed WARC record, with the offset of its gzip member and an error message, if any.

    Header names are lowercased. The payload is the block without its HTTP status line and headers,
    exactly as transmitted.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and length headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **block_headers}.items()),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    A corrupt record has an `error` and no payload, and reading resumes at the next gzip member.
    """
    offset, unread = 0, b""
    while unread := unread or archive.read(READ_BYTES):
        member = _GzipMemberReader(archive, unread)
        record = Record(offset)
        try:
            _parse_record(io.BufferedReader(member, READ_BYTES), record)
        except (WarcError, zlib.error) as error:
            record.error = str(error)
        yield record
        if member.inflater.eof:
            unread = member.inflater.unused_data
            offset += member.bytes_taken - len(unread)
        else:
            offset, unread = _find_member(archive, offset + 1)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, unread: bytes):
        self.archive = archive
        self.unread = unread
        self.bytes_taken = len(unread)
        self.inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            data = self.inflater.decompress(self.unread, len(buffer))
            self.unread = self.inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not self.inflater.eof:
                self.unread = self.archive.read(READ_BYTES)
                self.bytes_taken += len(self.unread)
                if not self.unread:
                    raise WarcError("the archive ends inside a gzip member")
        return 0


def _parse_record(member: BinaryIO, record: Record) -> None:
    if not member.readline(READ_BYTES).startswith(b"WARC/"):
        raise WarcError("the member does not start with a WARC version")
    headers = record.headers = _read_headers(member)
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise WarcError("Content-Length is missing or not a number")
    block = _read_exactly(member, int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the member does not end where Content-Length says")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = _extract_http_body(block) if is_http else block
    _verify_digest(headers.get("warc-block-digest"), block, "block")
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers.get("warc-payload-digest"), payload, "payload")
    record.payload = payload


def _read_headers(member: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise WarcError("the header does not end")
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_exactly(member: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while length:
        chunks.append(member.read(min(length, READ_BYTES)))
        if not chunks[-1]:
            raise WarcError("the block is shorter than Content-Length says")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _extract_http_body(block: bytes) -> bytes:
    message = io.BytesIO(block)
    while message.readline().rstrip(b"\r\n"):
        pass
    return message.read()


def _verify_digest(expected: str | None, data: bytes, label: str) -> None:
    """Verify `data` against an `algorithm:value` digest, with the value in hex or Base32."""
    if expected is None:
        return
    algorithm, _, value = expected.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"the {label} digest uses the unknown algorithm {algorithm!r}")
    digest = hashlib.new(algorithm, data).digest()
    if value != digest.hex() and value.rstrip("=") != _base32(digest):
        raise WarcError(f"the {label} digest does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _find_member(archive: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Find the next gzip header from `offset`, returning its offset and the bytes read ahead."""
    archive.seek(offset)
    overlap = b""
    while data := archive.read(READ_BYTES):
        data = overlap + data
        if (index := data.find(_GZIP_MAGIC)) >= 0:
            return offset + index, data[index:]
        overlap = data[1 - len(_GZIP_MAGIC) :]
        offset += len(data) - len(overlap)
    return offset, b""
