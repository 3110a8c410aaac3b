"""Offset-based, bounded-memory reads from a file or from one of its decompressed gzip members."""

from __future__ import annotations

import zlib
from contextlib import suppress
from copy import copy
from typing import Protocol

import pyarrow as pa

GZIP_WBITS = 16 + zlib.MAX_WBITS

_FIRST_STEP, _STEP = 2**12, 2**18
# Reads further ahead than this do not buffer the bytes they skip.
_MAX_LOOKAHEAD_BYTES = 2**24
# Maximum number of input bytes zlib may have consumed beyond those needed for its output so far.
_READ_AHEAD = 8


class ByteSource(Protocol):
    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset``, or fewer at the end of the source."""

    def release(self, offset: int) -> None:
        """Allow data before ``offset`` to be discarded. The caller must not read it again."""


class FileByteSource(ByteSource):
    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        return self._file.read_at(length, offset) if length > 0 else b""


class GzipMemberSource(ByteSource):
    """The decompressed content of the gzip member at ``offset``.

    If the member is corrupt or truncated, the content ends early and ``fault`` holds the error.
    zlib verifies the CRC and size when it reaches the end of the member.
    """

    def __init__(self, source: ByteSource, offset: int):
        self._source = source
        self._offset = offset
        self._step = _FIRST_STEP
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._pending = b""
        self._start, self._window = 0, bytearray()
        self.consumed = 0
        self.fault: str | None = None

    def read(self, offset: int, length: int) -> bytes:
        if (
            offset > self._start + len(self._window) + _MAX_LOOKAHEAD_BYTES
            and not self._has_ended()
        ):
            lookahead = copy(self)
            lookahead._inflater, lookahead._window = (
                self._inflater.copy(),
                self._window.copy(),
            )
            lookahead.release(offset)
            return lookahead.read(offset, length)
        while (
            self._start + len(self._window) < offset + length and not self._has_ended()
        ):
            self._inflate(_STEP)
        return bytes(memoryview(self._window)[offset - self._start :][:length])

    def release(self, offset: int) -> None:
        while True:
            discarded_bytes = min(offset - self._start, len(self._window))
            del self._window[:discarded_bytes]
            self._start += discarded_bytes
            if self._start == offset or self._has_ended():
                return
            self._inflate(min(offset - self._start, _STEP))

    def bytes_needed_for(self, content_bytes: int) -> int:
        """Return a lower bound on the compressed bytes needed to produce ``content_bytes`` of output.

        Must be called before reading.
        """
        self.release(content_bytes)
        return max(self.consumed - _READ_AHEAD, 0)

    def _has_ended(self) -> bool:
        return self._inflater.eof or self.fault is not None

    def _inflate(self, max_length: int) -> None:
        compressed = self._pending or self._source.read(
            self._offset + self.consumed, self._step
        )
        self._step, snapshot = min(2 * self._step, _STEP), self._inflater.copy()
        try:
            decompressed = self._inflater.decompress(compressed, max_length)
        except zlib.error as error:
            self.fault = f"gzip member is corrupt: {error}"
            # The failed call returned no output. Replay byte by byte to recover data before the error.
            with suppress(zlib.error):
                for i in range(len(compressed)):
                    self._window += snapshot.decompress(compressed[i : i + 1])
                    self.consumed += 1
            return
        self._pending = self._inflater.unconsumed_tail
        unconsumed = self._inflater.unused_data if self._inflater.eof else self._pending
        self._window += decompressed
        self.consumed += len(compressed) - len(unconsumed)
        if not (compressed or decompressed or self._inflater.eof):
            self.fault = "gzip member is cut off"
