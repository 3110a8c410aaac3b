"""Byte-level BPE tokenization for texts of any length."""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loadbay.settings import MissingSettings

# Pre-tokenization pattern that GPT-2 style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_SIZE = 2**14
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> str:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingSettings(["TOKENIZER_DIR"])
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """BPE encoder backed by a ``.tiktoken`` rank file, initialized lazily in each task.

    ``end_of_text`` is the id after the last rank. ``markers`` are special tokens that take the ids
    after that, one each.
    """

    def __init__(
        self, ranks_path: str | os.PathLike | None = None, markers: Sequence[str] = ()
    ):
        self._vocabulary = read_vocabulary(ranks_path, "byte_bpe_50k.tiktoken")
        self.end_of_text = max(map(int, self._vocabulary.split()[1::2])) + 1
        self._markers = {
            text: token_id
            for token_id, text in enumerate(markers, self.end_of_text + 1)
        }
        self.id_type = np.dtype(
            "<u2" if self.end_of_text + len(markers) < 2**16 else "<u4"
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the exact token ids of the full text."""
        marker_pattern = "(" + "|".join(map(re.escape, self._markers)) + ")"
        ids = [np.empty(0, self.id_type)]
        for part in re.split(marker_pattern, text) if self._markers else [text]:
            ids += (
                [[self._markers[part]]]
                if part in self._markers
                else self._in_stretches(part)
            )
        return np.concatenate(ids, dtype=self.id_type, casting="unsafe")

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each token's start and end offsets in UTF-8 bytes."""
        ids = self.encode(text)
        byte_lengths = self._token_bytes[ids]
        ends = np.cumsum(byte_lengths)
        return ids, np.stack([ends - byte_lengths, ends]).T

    def _in_stretches(self, text: str) -> Iterator[np.ndarray]:
        """Encode in bounded chunks, because tiktoken's stack usage grows with whitespace runs.

        Chunks end at a word boundary. A chunk without one is pre-tokenized here with
        ``SPLIT_PATTERN`` instead.
        """
        start = 0
        while len(text) - start > _CHUNK_SIZE:
            if chunk_match := _UP_TO_LAST_WORD_END.match(
                text, start, start + _CHUNK_SIZE
            ):
                yield self._splitting.encode_to_numpy(
                    chunk_match[0], disallowed_special=()
                )
                start = chunk_match.end()
                continue
            ids, chunk_end = [], start + _CHUNK_SIZE
            for pretoken in regex.finditer(SPLIT_PATTERN, text, pos=start):
                ids += self._merging.encode_ordinary(pretoken[0])
                if (start := pretoken.end()) >= chunk_end:
                    break
            yield np.array(ids)
        if start < len(text):
            yield self._splitting.encode_to_numpy(text[start:], disallowed_special=())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(str.split, self._vocabulary.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        token_to_id = self._ranks | {
            text.encode(): token_id for text, token_id in self._markers.items()
        }
        byte_lengths = np.zeros(max(token_to_id.values()) + 1, np.int64)
        byte_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        return byte_lengths

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        # With no special tokens defined, tiktoken's search for them stops at every character.
        special_tokens = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )


def token_count(
    text: Column | str, ranks_path: str | os.PathLike | None = None
) -> Column:
    """Return the exact token count of the full text, or 0 if it is null or empty."""
    encoder = Encoder(ranks_path)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            (len(encoder.encode(text.as_py() or "")) for text in texts), pa.int64()
        )

    return count_tokens(text)


def to_list_array(rows: Sequence[np.ndarray], value_type: type) -> pa.ListArray:
    """Convert one or more arrays to an Arrow list array without a Python object per value."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(value_type))
