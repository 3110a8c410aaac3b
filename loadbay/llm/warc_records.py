"""Serialize and parse WARC records, and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa

from loadbay.llm.inflating import (
    GZIP_WBITS,
    FileByteSource,
    GzipMemberSource,
    ByteSource,
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_TERMINATOR = b"\r\n\r\n"
# Header fields that the WARC standard requires in every record.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIRST_READ, _READ = 2**12, 2**18
# Larger headers are treated as corrupt, and larger records do not fit in a single Spark value.
_MAX_HEADER_BYTES = 2**20
_MAX_RECORD_BYTES = 2**31 - 2**24


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a valid gzip member or WARC record.

    ``end`` is the end offset of the corrupt bytes, if known.
    """

    def __init__(self, fault: str, end: int | None = None):
        super().__init__(fault)
        self.end = end


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. If gzipped, ``offset`` and ``length`` refer to its gzip member.

    When a member contains several entries, only the last has a non-zero length.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    offset: int
    length: int
    fault: str


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(fields: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, so corruption cannot affect other records."""
    fields = fields | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, GZIP_WBITS
    )


def recover_records(file: pa.NativeFile) -> Iterator[Record | CorruptRange]:
    """Yield the valid records of a plain or gzipped file and the corrupt ranges between them.

    After a failed check, parsing resumes at each following gzip signature or version line until it
    finds a valid record. Together, the records and corrupt ranges cover the file exactly.

    A multi-record member is decompressed as a stream, regardless of size. If it is truncated or
    corrupt, the records before the error are kept as long as they pass their own checks. A record
    of about 2 GiB or more does not fit in a Spark value and is reported as a corrupt range with
    that reason.
    """
    return _recover_records(FileByteSource(file))


def _recover_records(source: ByteSource) -> Iterator[Record | CorruptRange]:
    offset, first_error = 0, None
    while magic := source.read(offset, len(_GZIP_MAGIC)):
        source.release(offset)
        try:
            is_gzip = magic == _GZIP_MAGIC
            for entry in (
                _read_gzip_member(source, offset)
                if is_gzip
                else [_read_plain_record(source, offset)]
            ):
                if first_error:
                    yield CorruptRange(
                        first_error[0], offset - first_error[0], first_error[1]
                    )
                yield entry
                offset, first_error = entry.offset + entry.length, None
        except CorruptRecordError as error:
            first_error = first_error or (offset, str(error))
            offset = error.end or _find_next_record_start(source, offset + 1)
    if first_error:
        yield CorruptRange(first_error[0], offset - first_error[0], first_error[1])


def _read_gzip_member(
    source: ByteSource, offset: int
) -> Iterator[Record | CorruptRange]:
    """Yield the entries of the gzip member at ``offset``.

    A member usually contains one record, but a file compressed as a whole is a single member. The
    latest record is buffered, so a single-record member is emitted only if its gzip check passes.
    """
    member = GzipMemberSource(source, offset)
    pending = []
    valid_bytes = 0
    is_multi_record = False
    for entry in _recover_records(member):
        if isinstance(entry, Record):
            yield from pending
            pending = []
            valid_bytes = entry.offset + entry.length
            is_multi_record = (
                entry.offset > 0 or member.read(valid_bytes, 5) == b"WARC/"
            )
        pending.append(replace(entry, offset=offset, length=0))
    if not valid_bytes or (member.fault and not is_multi_record):
        raise CorruptRecordError(
            member.fault or (pending[0].fault if pending else "empty gzip member")
        )
    if member.fault:
        yield replace(
            pending[0],
            length=GzipMemberSource(source, offset).bytes_needed_for(valid_bytes),
        )
        raise CorruptRecordError(member.fault)
    yield from pending[:-1]
    yield replace(pending[-1], length=member.consumed)


def _read_plain_record(source: ByteSource, offset: int) -> Record:
    prefix = source.read(offset, _FIRST_READ)
    if not _VERSION_LINE.match(prefix):
        raise CorruptRecordError("no version line")
    if _HEADER_TERMINATOR not in prefix:
        prefix = source.read(offset, _MAX_HEADER_BYTES)
    header, terminator, _ = prefix.partition(_HEADER_TERMINATOR)
    if not terminator:
        raise CorruptRecordError("header does not end")
    fields = _fields(header)
    size = int(fields["content-length"])
    block_start = offset + len(header) + len(_HEADER_TERMINATOR)
    end = block_start + size + len(_HEADER_TERMINATOR)
    trailer = source.read(block_start + size, 16)
    if not trailer.startswith(_HEADER_TERMINATOR):
        raise CorruptRecordError("block does not have the stated length")
    # If the length is confirmed, skip the block on error: it could only contain embedded records.
    known_end = (
        end
        if trailer == _HEADER_TERMINATOR
        or _RECORD_START_PATTERN.match(trailer, len(_HEADER_TERMINATOR))
        else None
    )
    if size > _MAX_RECORD_BYTES:
        raise CorruptRecordError("record is too large for one value", known_end)
    block = source.read(block_start, size)
    if not _digest_matches(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("block does not have the stated digest", known_end)
    return Record(offset, end - offset, fields, block)


def _fields(header: bytes) -> dict[str, str]:
    """Parse and validate header fields, keyed by lowercase name.

    Duplicate required fields are rejected: they indicate a truncated header running into the next.
    """
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if not colon or (name.lower() in _REQUIRED_HEADERS and name.lower() in fields):
            raise CorruptRecordError("malformed header line")
        fields[name.lower()] = value.strip()
    if missing := [name for name in _REQUIRED_HEADERS if name not in fields]:
        raise CorruptRecordError(f"header lacks {missing[0]}")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("content length is not a number")
    return fields


def _digest_matches(block: bytes, expected_digest: str) -> bool:
    """Verify a base32 or hex digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))


def _find_next_record_start(source: ByteSource, offset: int) -> int:
    """Return the offset of the next gzip signature or version line, or the end offset if none."""
    overlap = len(b"WARC/1.1\r\n") - 1
    while True:
        source.release(offset)
        window = source.read(offset, _READ + overlap)
        if match := _RECORD_START_PATTERN.search(window):
            return offset + match.start()
        if len(window) <= _READ:
            return offset + len(window)
        offset += _READ
