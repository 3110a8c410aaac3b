"""Detect and collapse periodic runs (tandem repeats) of words in a text.

Two suffixes form a maximal pair if their common prefix cannot be extended in either direction. If
they are close enough for that prefix to overlap itself, the pair is a run and its distance is a
period. Pairs are found by a bottom-up traversal of the LCP-interval tree (Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"), which avoids extending candidates
word by word.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadbay.llm.documents import null_to_empty, unique_column_name
from loadbay.llm.suffixes import sort_repeated_suffixes

# Sorted start positions of an LCP interval's suffixes, keyed by the preceding word (their class).
PositionsByClass = dict[int, list[int]]
Run = tuple[int, int, int]

_RESULT_SCHEMA = (
    "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"
)
_WORD_WITH_LEADING_SPACE = re.compile(r"\s*+\S++|\s++", re.ASCII)
_BYTES_PER_CHUNK = 2**20
_NO_WORD = -1


def collapse_periodic_runs(
    docs: DataFrame, *, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find every run in each full ``text`` and collapse it to its first period.

    A run is a maximal span of at least ``min_length`` words that repeats its smallest period at
    least ``min_repeats`` times. Words are compared exactly.

    Returns each input row with ``runs`` (0-based ``start``, ``length`` and ``period`` in words,
    sorted by start, then period) and ``collapsed``: the text with the words after each run's first
    period removed, along with their leading whitespace. Runs may overlap or nest.

    A null text has no runs and stays null, an empty text stays empty, and empty input gives empty
    output. Rows are processed independently with no shuffle, so null ids, duplicate rows and skew
    need no special handling, but each text must fit in one task. Existing ``runs`` and
    ``collapsed`` columns are overwritten.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run has at least two words and two repeats")
    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def detect_runs(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for offset, chunk in _chunk_texts(texts):
            for text_id, runs in _find_runs(chunk, min_length, min_repeats).items():
                results[offset + text_id] = runs, _collapse_runs(
                    chunk[text_id].as_py(), runs
                )
        return pa.array(results, arrow_type)

    temp_column = unique_column_name(docs, "_detected")
    columns = {
        "runs": col(temp_column)["runs"],
        "collapsed": coalesce(col(temp_column)["text"], "text"),
    }
    return (
        docs.withColumn(temp_column, detect_runs(null_to_empty("text")))
        .withColumns(columns)
        .drop(temp_column)
    )


def _chunk_texts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Group whole texts into bounded-size chunks, each paired with the index of its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // _BYTES_PER_CHUNK
    )
    offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (
        (start, texts[start:end])
        for start, end in zip(offsets, [*offsets[1:], len(texts)])
    )


def _find_runs(
    texts: pa.Array, min_length: int, min_repeats: int
) -> dict[int, list[Run]]:
    """Return the runs keyed by text index, omitting texts that have none."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    word_ids = tokens.flatten().filter(is_word).dictionary_encode().indices.to_numpy()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    left_words = np.where(
        np.diff(text_ids, prepend=-1), _NO_WORD, np.roll(word_ids, 1)
    ).tolist()

    min_lcp = min(
        max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length)
    )
    starts, lcps = sort_repeated_suffixes(word_ids, text_ids, min_lcp)
    # Multiples of a period produce pairs over the same span, so keep the smallest distance per span.
    periods = {}
    for start, distance, lcp in _find_maximal_pairs(
        starts, lcps, left_words, min_repeats
    ):
        if (length := lcp + distance) >= min_length:
            periods[start, length] = min(
                distance, periods.get((start, length), distance)
            )

    runs = defaultdict(list)
    text_offsets = np.searchsorted(text_ids, np.arange(len(texts))).tolist()
    for start, period, length in sorted(
        (s, period, n) for (s, n), period in periods.items()
    ):
        text_id = int(text_ids[start])
        runs[text_id].append((start - text_offsets[text_id], length, period))
    return runs


def _find_maximal_pairs(
    starts: np.ndarray, lcps: np.ndarray, left_words: list[int], min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, LCP) for maximal pairs spanning at least ``min_repeats`` periods.

    Suffixes from different children of an interval differ right after its prefix, and suffixes of
    different classes differ right before it. Uses small-to-large merging: the smaller side is
    looked up in the larger, then merged into it.
    """
    open_intervals: list[tuple[int, int, PositionsByClass]] = []
    for start, next_lcp in zip(starts.tolist(), lcps.tolist()):
        size, classes = 1, {left_words[start]: [start]}
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            lcp, popped_size, to_merge = open_intervals.pop()
            if popped_size > size:
                classes, to_merge = to_merge, classes
            for start_a, start_b in _find_close_pairs(
                to_merge, classes, lcp // (min_repeats - 1), left_words
            ):
                yield min(start_a, start_b), abs(start_a - start_b), lcp
            for word, positions in to_merge.items():
                for position in positions:
                    insort(classes.setdefault(word, []), position)
            size += popped_size
        if next_lcp:
            open_intervals.append((next_lcp, size, classes))


def _find_close_pairs(
    smaller: PositionsByClass,
    larger: PositionsByClass,
    max_distance: int,
    left_words: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield start pairs of different classes within ``max_distance``, never visiting the rest."""
    for word, positions in smaller.items():
        for start in positions:
            low = max(start - max_distance, 0)
            high = start + max_distance
            candidate_words = (
                larger.keys() & left_words[low : high + 1]
                if len(larger) > max_distance
                else larger
            )
            for other_word in candidate_words:
                if other_word != word:
                    other_starts = larger[other_word]
                    for other_start in other_starts[
                        bisect_left(other_starts, low) : bisect_right(
                            other_starts, high
                        )
                    ]:
                        yield start, other_start


def _collapse_runs(text: str, runs: list[Run]) -> str:
    tokens = _WORD_WITH_LEADING_SPACE.findall(text)
    keep_mask = np.ones(len(tokens), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return "".join(compress(tokens, keep_mask.tolist()))
