"""Interpolated Kneser-Ney character n-gram models, trained in Spark and stored as sorted arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    length,
    substring,
)

from loadbay.scratch import materialize

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_CHUNK = 2**20
# Fallback for characters unseen at every n-gram order: uniform over a large alphabet.
_UNSEEN_CHAR_PROBABILITY = 1 / 10_000


@dataclass(frozen=True)
class SortedHashes:
    """Lookup table from n-gram hash to value, backed by binary search over a sorted array."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: pd.Series, values: pd.Series) -> "SortedHashes":
        unique_hashes, first_indices = np.unique(
            hashes.to_numpy().view(np.uint64), return_index=True
        )
        return cls(unique_hashes, values.to_numpy()[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """P(c | context) = discounted[context + c] + backoff[context] * P(c | shorter context)."""

    discounted: SortedHashes
    backoff: SortedHashes

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each window's last character, given its context."""
        probability = np.full(len(windows), _UNSEEN_CHAR_PROBABILITY)
        for start in reversed(range(windows.shape[1])):
            discounted = self.discounted.get(_hash_windows(windows[:, start:]), 0.0)
            probability = (
                discounted
                + self.backoff.get(_hash_windows(windows[:, start:-1]), 1.0)
                * probability
            )
        return -np.log2(probability)


def estimate(samples: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Train one model per ``lang`` on all n-grams of the ``text`` column.

    Only the models are collected to the driver. Each has at most ``order`` entries per character
    of training text.
    """

    @arrow_udf("long")
    def hash_ngrams(ngrams: pa.Array) -> pa.Array:
        padded = np.array(pc.utf8_lpad(ngrams, order, "\0").to_pylist(), f"U{order}")
        return pa.array(
            _hash_windows(padded.view(np.uint32).reshape(-1, order)).view(np.int64)
        )

    ngram_counts = (
        samples.select("lang", "text")
        .mapInArrow(
            partial(_count_ngrams, order), "lang string, gram string, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    highest_order = materialize(ngram_counts)

    # Lower orders use continuation counts (distinct preceding characters), not occurrence counts.
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    distinct_suffixes = highest_order.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    lower_orders = distinct_suffixes.groupBy(
        "lang", substring("gram", 2, order).alias("gram")
    ).count()
    ngrams = highest_order.unionByName(lower_orders).withColumn("n", length("gram"))

    order_window = Window.partitionBy("lang", "n")
    n_once, n_twice = (
        count_if(col("count") == count).over(order_window) + 1 for count in (1, 2)
    )
    ngrams = ngrams.withColumns(
        {
            "discount": n_once / (n_once + 2 * n_twice),
            "context": expr("left(gram, n - 1)"),
        }
    )
    context_window = Window.partitionBy("lang", "n", "context")
    total = F.sum("count").over(context_window)
    entries = ngrams.select(
        "lang",
        hash_ngrams("gram").alias("gram"),
        hash_ngrams("context").alias("context"),
        ((col("count") - col("discount")) / total).cast("float").alias("discounted"),
        (col("discount") * F.count("*").over(context_window) / total)
        .cast("float")
        .alias("backoff"),
    )
    return {
        lang: CharacterModel(
            SortedHashes.of(rows["gram"], rows["discounted"]),
            SortedHashes.of(rows["context"], rows["backoff"]),
        )
        for lang, rows in entries.toArrow().to_pandas().groupby("lang")
    }


def compute_cross_entropies(
    models: list[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's bits per character under each model, and its scored length."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts))
    for text_ids, windows, codes in _iter_distinct_windows(
        (text.as_py() for text in texts), order
    ):
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        lengths[text_ids[starts]] += np.diff(starts, append=len(text_ids))
        for model_index, model in enumerate(models):
            bits[text_ids[starts], model_index] += np.add.reduceat(
                model.bits(windows)[codes], starts
            )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            for _, windows, codes in _iter_distinct_windows(texts, order):
                ngrams = (
                    windows.astype(np.uint32, order="C")
                    .view(f"U{order}")
                    .ravel()
                    .tolist()
                )
                counts = np.bincount(codes)
                yield pa.record_batch(
                    {"lang": [lang] * len(ngrams), "gram": ngrams, "count": counts}
                )


def _iter_distinct_windows(
    texts: Iterable[str | None], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, each scored character's text index, the distinct ``order``-length windows,
    and the index of the window ending at each character. Each window then needs only one lookup.
    """
    for segment_text_ids, segments in _chunk_texts(texts, order):
        code_points = _normalize_code_points("".join(segments))
        text_ids = np.repeat(segment_text_ids, [len(segment) for segment in segments])
        # Repeated spaces and a segment's first order - 1 characters are context only, not scored.
        is_scored = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
        starts = np.cumsum([0, *map(len, segments[:-1])])
        is_scored[(starts[:, None] + np.arange(order - 1)).ravel()] = False
        scored_indices = np.flatnonzero(is_scored[order - 1 :])
        if len(scored_indices):
            windows = sliding_window_view(code_points, order)
            codes, unique_hashes = pd.factorize(_hash_windows(windows)[scored_indices])
            unique_indices = np.empty(len(unique_hashes), np.int64)
            unique_indices[codes] = scored_indices
            yield text_ids[order - 1 :][scored_indices], windows[unique_indices], codes


def _chunk_texts(
    texts: Iterable[str | None], order: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield bounded-size chunks of texts. Segments of a long text overlap by the context length."""
    text_ids, segments, size = [], [], 0
    for text_id, text in enumerate(texts):
        padded = f"{' ' * (order - 1)}{text} " if text else ""
        for start in range(0, len(padded) - order + 1, _CHARS_PER_CHUNK):
            text_ids.append(text_id)
            segments.append(padded[start : start + _CHARS_PER_CHUNK + order - 1])
            if (size := size + len(segments[-1])) >= _CHARS_PER_CHUNK:
                yield text_ids, segments
                text_ids, segments, size = [], [], 0
    if segments:
        yield text_ids, segments


def _normalize_code_points(text: str) -> np.ndarray:
    """Return code points with letters and marks lowercased and everything else mapped to space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    mapping = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(mapping):
        char = chr(code_point)
        mapping[code_point] = (
            ord(char.lower()[0]) if category(char)[0] in "LM" else _SPACE
        )
    return mapping[code_points]


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(windows), np.uint64)
    for code_points in windows.T:
        hashes += code_points
        hashes *= _MULTIPLIER
    return hashes
