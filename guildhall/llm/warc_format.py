"""WARC (ISO 28500) serialization: write single records and recover all valid records from a file."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
VERSION_BYTES = 10
RESYNC_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern)
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
CHUNK_BYTES = 1 << 13
LARGE_BLOCK_BYTES = 1 << 20


class CorruptRecordError(Exception):
    """Raised when a record or its gzip member fails validation."""


@dataclass(frozen=True)
class Record:
    """A validated record. `offset` is the start of the record or its gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range from which no further records could be recovered, with its first validation error."""

    offset: int
    length: int
    reason: str


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1" + header.encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes, level: int = 3) -> bytes:
    return zlib.compress(record, level, GZIP_WBITS)


def recover_records(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable file, plain or gzipped, and the gaps between them.

    A valid record has a version line, the mandatory fields, the declared length, a terminating blank line, matching
    digests and, if gzipped, a matching checksum. After an error, reading resumes at the next gzip member or version
    line that starts a valid record. In a multi-record member, records after the corruption cannot be recovered.
    """
    file_size = file.seek(0, io.SEEK_END)
    position, pending_gap = 0, None
    while position < file_size:
        try:
            for record in _read_records_at(file, position):
                if pending_gap:
                    yield Gap(
                        pending_gap.offset,
                        position - pending_gap.offset,
                        pending_gap.reason,
                    )
                    pending_gap = None
                yield record
            position = file.tell()
        except CorruptRecordError as error:
            pending_gap = pending_gap or Gap(position, file_size - position, str(error))
            position = _find_resync_offset(file, position + 1)
    if pending_gap:
        yield pending_gap


def _read_records_at(file: BinaryIO, offset: int) -> Iterator[Record]:
    """Yield the plain record, or the gzip member's records, at `offset`. Leaves the file positioned after them."""
    file.seek(offset)
    is_gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(offset)
    if not is_gzipped:
        yield _read_record(file, offset)
        return
    member = io.BufferedReader(_GzipMemberReader(file))
    lookahead = member.peek(1)
    while lookahead:
        record = _read_record(member, offset)
        # Peek ahead so that the member's checksum is verified before its last record is yielded.
        lookahead = member.peek(1)
        if lookahead and not lookahead.startswith(b"W"):
            raise CorruptRecordError("stray bytes follow the record")
        yield record


def _read_record(stream: BinaryIO, offset: int) -> Record:
    if not VERSION_LINE_PATTERN.fullmatch(stream.read(VERSION_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _read_fields(stream)
    if not all(name in fields for name in MANDATORY_FIELDS):
        raise CorruptRecordError("a mandatory field is missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("the length is no number")
    block = _read_block(stream, int(fields["content-length"]))
    _verify_digest(block, fields.get("warc-block-digest"), "block")

    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        header_separator = re.search(rb"\r?\n\r?\n", block)
        payload = block[header_separator.end() :] if header_separator else b""
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    return Record(offset, fields, payload)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if not line.endswith("\r\n"):
            raise CorruptRecordError("the header is cut short")
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptRecordError("a header line has no name")
        name = name.lower()
        # Without this check, a truncated header that runs into the next record would be accepted as that record's.
        if name in fields and name in MANDATORY_FIELDS:
            raise CorruptRecordError("a mandatory field is repeated")
        fields[name] = value.strip(" \t\r\n")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a content block in chunks. A corrupt `length` may be huge, so the buffer is not preallocated."""
    if length > LARGE_BLOCK_BYTES and stream.seekable():
        start = stream.tell()
        stream.seek(min(start + length, stream.seek(0, io.SEEK_END)))
        _expect_record_terminator(stream)
        stream.seek(start)
    block = bytearray()
    while chunk := stream.read(min(length - len(block), LARGE_BLOCK_BYTES)):
        block += chunk
    _expect_record_terminator(stream)
    return bytes(block)


def _expect_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the block does not end where its length says")


def _verify_digest(content: bytes, declared_digest: str | None, label: str) -> None:
    """Verify a base32 or hex digest. Digests with an unknown algorithm are accepted without verification."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"the {label} digest is wrong")


def _find_resync_offset(file: BinaryIO, position: int) -> int:
    """Return the first candidate gzip member or record offset at or after `position`, or the end of the file."""
    while True:
        file.seek(position)
        chunk = file.read(CHUNK_BYTES + VERSION_BYTES)
        if match := RESYNC_PATTERN.search(chunk):
            return position + match.start()
        if len(chunk) <= CHUNK_BYTES:
            return position + len(chunk)
        position += CHUNK_BYTES


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses the single gzip member at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(CHUNK_BYTES)
            if not compressed:
                raise CorruptRecordError("the gzip member is cut short")
            try:
                decompressed = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptRecordError("the gzip member is corrupt") from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
