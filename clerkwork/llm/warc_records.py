"""Serialize WARC records (ISO 28500) as gzip members and parse them sequentially from a file."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from clerkwork.runtime.tasks import Record

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 26
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^\x20|\x20$")


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete record."""


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and percent-encoding header control characters."""
    computed_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}\r\n"
        for name, value in {**headers, **computed_headers}.items()
        if value is not None
    ]
    return zlib.compress(
        f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n",
        level,
        _GZIP_FORMAT,
    )


class _GzipMemberReader(io.RawIOBase):
    """A streaming decompressor for one gzip member that leaves ``archive`` positioned just past the member."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise CorruptRecordError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def scan_records(archive: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield each record in a seekable file with its gzip member's ``offset``, holding one in memory at a time.

    A corrupt byte range yields one record with only ``offset`` and ``error``. Reading resumes at the next valid member.
    """
    in_corrupt_range = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        member = io.BufferedReader(_GzipMemberReader(archive))
        try:
            while member.peek(1):
                record = _parse_record(*_read_frame(member, max_record_bytes))
                # Peek so that zlib verifies the member's CRC before the record is yielded.
                member.peek(1)
                in_corrupt_range = False
                yield record | {"offset": offset}
        except (CorruptRecordError, zlib.error) as error:
            if not in_corrupt_range:
                yield {"offset": offset, "error": str(error)}
            in_corrupt_range = not _skip_member(archive, member, offset)


def _skip_member(archive: BinaryIO, member: BinaryIO, offset: int) -> bool:
    """Skip the rest of a gzip member. If decompression fails, scan for the next member and return False."""
    try:
        while member.read(_READ_BYTES):
            pass
        return True
    except (CorruptRecordError, zlib.error):
        position = archive.seek(offset + 1)
        while (
            magic_index := (chunk := archive.read(_READ_BYTES)).find(_GZIP_MAGIC)
        ) < 0 and len(chunk) == _READ_BYTES:
            position = archive.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)
        if magic_index >= 0:
            archive.seek(position + magic_index)
        return False


def _read_frame(
    member: BinaryIO, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Read a record's headers, keyed by lowercase name, and its block of Content-Length bytes."""
    if not member.readline(16).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        remaining_bytes -= len(line)
        if not line.endswith(b"\n"):
            raise CorruptRecordError("the headers do not end")
        if name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            key, _, value = line.partition(b":")
            name = key.strip().lower().decode(errors="replace")
            headers[name] = value.strip().decode(errors="replace")
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")
    if (length := int(headers["content-length"])) > max_record_bytes:
        raise CorruptRecordError(f"a block of {length} bytes is too large")
    block = member.read(length)
    if member.read(4) != b"\r\n\r\n":
        raise CorruptRecordError("the block does not end where Content-Length says")
    return headers, block


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    separator = _BLANK_LINE.search(block) if is_http else None
    payload_start = separator.end() if separator else 0
    payload = block[payload_start:]
    record_type = headers.get("warc-type")
    # Revisit and segmented records do not contain the full payload, so their payload digest cannot be verified.
    is_partial = record_type == "revisit" or "warc-segment-number" in headers
    digest_inputs = {"warc-block-digest": block} | (
        {} if is_partial else {"warc-payload-digest": payload}
    )
    mismatches = [
        name
        for name, data in digest_inputs.items()
        if name in headers and not _digest_matches(headers[name], data)
    ]
    return {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": block[:payload_start].decode("latin-1") or None,
        "payload": None if record_type == "revisit" else payload,
        "error": f"wrong {' and '.join(mismatches)}" if mismatches else None,
    }


def _digest_matches(declared_digest: str, data: bytes) -> bool:
    """Check ``data`` against an ``algorithm:value`` digest in Base32 or hex. Unknown algorithms never match."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
