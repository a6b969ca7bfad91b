"""Encode WARC records (ISO 28500) and recover them from corrupt files.

A file may contain uncompressed records, gzip members or both. When validation fails, the reader
scans for the next gzip member or version line that passes all checks and reports the skipped bytes
as a gap. A member may contain multiple records, as when a whole file is gzipped; the same scan then
runs on its decompressed content.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import BinaryIO

MAX_RECORD_BYTES = 1 << 28

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 22
_MAX_BUFFERED_MEMBER_BYTES = 1 << 23
_READ_BYTES = 1 << 13
_BLOCK_READ_BYTES = 1 << 20

# Each call returns a new iterator over a gzip member's decompressed chunks, from the beginning.
_ChunkSource = Callable[[], Iterator[bytes]]


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the file.

    ``payload`` is None if the record exceeds the size limit; its size and digest are still set.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int
    payload_sha1: str


@dataclass(frozen=True)
class Gap:
    """A corrupt byte range and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


class _MemberReader(io.RawIOBase):
    """Seekable stream over a gzip member's chunks that buffers data until it is released."""

    def __init__(self, source: _ChunkSource):
        self._source, self._position = source, 0
        self._restart()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (self._position if whence == io.SEEK_CUR else 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position < self._released:
            self._restart()
        offset = self._position - self._released
        with suppress(StopIteration, _CorruptRecordError):
            while len(self._held) < offset + len(buffer):
                self._held += next(self._pieces)
        data = self._held[offset : offset + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def release_before(self, position: int) -> None:
        if position > self._released:
            del self._held[: position - self._released]
            self._released = position

    def _restart(self) -> None:
        """Restart the chunk iterator and advance it to the current position."""
        self._pieces, self._held, self._released = self._source(), bytearray(), 0
        while self._released + len(self._held) < self._position:
            self._released += len(self._held)
            self._held = bytearray(next(self._pieces))


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **computed}.items()),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=3, mtime=0) if compress else record


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps of a seekable file, which together cover every byte.

    Only one record is in memory at a time. Records larger than ``max_record_bytes`` are validated
    and hashed in chunks, then yielded without a payload.

    If a gzip member contains a corrupt record, the whole member is reported as a gap, but its valid
    records are still yielded. If the gzip stream itself is corrupt, only records with a block
    digest are recovered, and their ``start`` and ``end`` both equal the member's start offset.
    """
    size = file.seek(0, io.SEEK_END)
    position = 0
    pending_gap = None
    recovered_ids = set()
    while position < size:
        record_ids = set()
        try:
            for record in _read_records_at(file, position, max_record_bytes):
                # Scanning a corrupt member can find the same records in its uncompressed blocks.
                if record.fields["warc-record-id"] in recovered_ids:
                    raise _CorruptRecordError("repeated record")
                if pending_gap:
                    yield Gap(pending_gap[0], position, pending_gap[1])
                yield record
                record_ids.add(record.fields["warc-record-id"])
                pending_gap = None
            position = record.end
        except _CorruptRecordError as error:
            recovered_ids |= record_ids
            pending_gap = pending_gap or (position, str(error))
            position = _find_next_record_start(file, position + 1)
    if pending_gap:
        yield Gap(pending_gap[0], size, pending_gap[1])


def _find_next_record_start(file: BinaryIO, position: int) -> int:
    overlap = len(b"WARC/1.1\r\n") - 1
    while True:
        file.seek(position)
        chunk = file.read(_READ_BYTES)
        if match := _RECORD_START_PATTERN.search(chunk):
            return position + match.start()
        if len(chunk) < _READ_BYTES:
            return position + len(chunk)
        position += _READ_BYTES - overlap


def _read_records_at(file: BinaryIO, position: int, max_bytes: int) -> Iterator[Record]:
    """Yield the plain record or member's records at ``position``, then raise if any was corrupt."""
    file.seek(position)
    if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        yield from _read_member(file, position, max_bytes)
    else:
        file.seek(position)
        fields, *payload = _read_plain(file, max_bytes)
        yield Record(position, file.tell(), fields, *payload)


def _read_member(file: BinaryIO, start: int, max_bytes: int) -> Iterator[Record]:
    source, end, failure = _validate_member(file, start)
    content = io.BufferedReader(_MemberReader(source))
    position = 0
    is_intact = failure is None
    while not position or content.peek(1):
        content.raw.release_before(position)
        try:
            fields, *payload = _read_plain(
                content, max_bytes, content.raw.release_before
            )
        except _CorruptRecordError as error:
            failure = failure or str(error)
            position = content.seek(_find_next_record_start(content, position + 1))
            continue
        position = content.tell()
        # Skip a record that ends a corrupt member: its header may be bad even if its block is valid.
        if is_intact or (
            _parse_declared_digest(fields, "block")[0] in _DIGESTS and content.peek(1)
        ):
            yield Record(start, end, fields, *payload)
    if failure:
        raise _CorruptRecordError(failure)


def _validate_member(
    file: BinaryIO, start: int
) -> tuple[_ChunkSource, int, str | None]:
    """Return a gzip member's chunk source, end offset and error message, if any.

    Large or corrupt members are not buffered, so their chunk source decompresses them again.
    """
    chunks, size = [], 0
    try:
        for chunk in _decompress_member(file, start):
            if (size := size + len(chunk)) <= _MAX_BUFFERED_MEMBER_BYTES:
                chunks.append(chunk)
    except _CorruptRecordError as error:
        return (
            partial(_decompress_member, file, start, bytewise_from=file.tell()),
            start,
            str(error),
        )
    is_buffered = size <= _MAX_BUFFERED_MEMBER_BYTES
    return (
        (
            partial(iter, chunks)
            if is_buffered
            else partial(_decompress_member, file, start)
        ),
        file.tell(),
        None,
    )


def _decompress_member(
    file: BinaryIO, position: int, bytewise_from: float = inf
) -> Iterator[bytes]:
    """Yield decompressed chunks, leaving the file at the member's end or before the bad chunk."""
    decompressor = zlib.decompressobj(wbits=31)
    file.seek(position)
    while not decompressor.eof:
        if not (chunk := file.read(_READ_BYTES if position < bytewise_from else 1)):
            raise _CorruptRecordError("truncated member")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error:
            file.seek(position)
            raise _CorruptRecordError("corrupt member") from None
        position += len(chunk)
    file.seek(position - len(decompressor.unused_data))


def _read_plain(
    file: BinaryIO, max_bytes: int, release_before: Callable[[int], None] | None = None
) -> tuple[dict[str, str], bytes | None, int, str]:
    """Read an uncompressed record and return its fields, payload, payload size and payload SHA-1.

    The payload is None if the block is larger than ``max_bytes``.
    """
    fields = _read_fields(file)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad length")
    length = int(fields["content-length"])
    block_hashers = _create_hashers(fields, "block")
    payload_hashers = _create_hashers(fields, "payload", "sha1")
    chunks = _iter_block_chunks(file, length, block_hashers)
    payload_chunks = []
    size = 0
    is_http = fields.get("content-type", "").startswith("application/http")
    for chunk in _skip_headers(chunks) if is_http else chunks:
        size += len(chunk)
        for hasher in payload_hashers.values():
            hasher.update(chunk)
        if length <= max_bytes:
            payload_chunks.append(chunk)
        elif release_before:
            release_before(file.tell())
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad length")
    _check_digest(fields, "block", block_hashers)
    # Revisit, truncated and segmented records lack the full payload, so skip its digest check.
    incomplete = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields["warc-type"] != "revisit" and not incomplete:
        _check_digest(fields, "payload", payload_hashers)
    sha1 = base64.b32encode(payload_hashers["sha1"].digest()).decode()
    return fields, b"".join(payload_chunks) if length <= max_bytes else None, size, sha1


def _iter_block_chunks(
    file: BinaryIO, length: int, hashers: Mapping
) -> Iterator[bytes]:
    while length:
        if not (chunk := file.read(min(length, _BLOCK_READ_BYTES))):
            raise _CorruptRecordError("truncated record")
        length -= len(chunk)
        for hasher in hashers.values():
            hasher.update(chunk)
        yield chunk


def _skip_headers(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the bytes after the first blank line, which may span a chunk boundary."""
    header = b""
    for chunk in chunks:
        header, separator, body = (header[1 - len(_BLANK_LINE) :] + chunk).partition(
            _BLANK_LINE
        )
        yield body
        if separator:
            yield from chunks


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse the WARC header into a dict keyed by lowercase field name."""
    if not _VERSION_LINE.fullmatch(file.readline(16)):
        raise _CorruptRecordError("no version line")
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("bad header")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next one, which shows up as duplicate required fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("bad header")
        fields[name] = value.strip()
    if not fields.keys() >= _REQUIRED_FIELDS:
        raise _CorruptRecordError("missing field")
    return fields


def _parse_declared_digest(fields: Mapping[str, str], part: str) -> tuple[str, str]:
    algorithm, _, declared_digest = (
        fields.get(f"warc-{part}-digest", "").lower().partition(":")
    )
    return algorithm, declared_digest


def _create_hashers(
    fields: Mapping[str, str], part: str, *extra_algorithms: str
) -> dict:
    """Return new hashers by name for the declared and extra algorithms, if supported."""
    algorithms = {_parse_declared_digest(fields, part)[0], *extra_algorithms}
    return {name: hashlib.new(name) for name in algorithms if name in _DIGESTS}


def _check_digest(fields: Mapping[str, str], part: str, hashers: Mapping) -> None:
    algorithm, declared_digest = _parse_declared_digest(fields, part)
    if algorithm in _DIGESTS:
        digest = hashers[algorithm].digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if declared_digest.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"wrong {part} digest")
