"""Word shingle hashing for use on executors."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_SEED = 42


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the unsigned XXH64 of each space-joined ``width``-word shingle, including duplicates.

    Only A to Z are lowercased and only ASCII whitespace separates words. A text with fewer than
    ``width`` words is a single shingle, and a text without words has none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(width, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, lazily to avoid copying the batch. Nulls become empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
