"""Word-level suffix and LCP arrays, restricted to suffixes that start with a repeated n-gram."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sort_repeated_suffixes(
    word_ids: np.ndarray, owners: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that share at least ``min_length`` leading words within the same text.

    ``word_ids`` holds the concatenated word ids of several texts, and ``owners`` the text index of
    each word. Returns the suffix start positions, ordered so that suffixes with a common prefix
    are adjacent, and the longest common prefix (LCP) length of each suffix with the next, in
    words. LCP lengths below ``min_length`` are reported as 0.
    """
    starts, ngram_ids = _find_repeated_ngrams(word_ids, owners, min_length)
    if not len(starts):
        return starts, starts
    # A unique n-gram ends every match, so each run of them is replaced by one unique sentinel.
    ends = np.flatnonzero(np.diff(starts, append=-1) != 1) + 1
    symbols = np.insert(ngram_ids, ends, ngram_ids.max() + 1 + np.arange(len(ends)))
    order, lcp = (values[: len(starts)] for values in _build_suffix_array(symbols))
    return np.insert(starts, ends, -1)[order], np.where(lcp, lcp + min_length - 1, 0)


def _find_repeated_ngrams(
    word_ids: np.ndarray, owners: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and dense, collision-free ids of n-grams that may repeat within a text."""
    n_windows = len(word_ids) - ngram_size + 1
    if n_windows < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    windows = sliding_window_view(word_ids, ngram_size)
    hashes = owners[:n_windows].astype(np.uint64)
    for column in windows.T:
        hashes = hashes * _MULTIPLIER + column.astype(np.uint64)
    is_repeated = pd.Series(hashes).duplicated(keep=False).to_numpy()
    starts = np.flatnonzero(
        is_repeated & (owners[:n_windows] == owners[ngram_size - 1 :])
    )
    ngram_ids = owners[starts].astype(np.int64)
    for column in windows[starts].T:
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + column)[0]
    return starts, ngram_ids


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and derive the LCP array from its rank tables.

    ``symbols`` must be dense ids, and the last symbol must be unique.
    """
    ranks = [symbols]
    while ranks[-1].max() < len(symbols) - 1:
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        pairs = rank * len(symbols) + np.pad(rank[step:], (0, step))
        ranks.append(np.unique(pairs, return_inverse=True)[1])
    order = np.argsort(ranks.pop())
    lcp = np.zeros(len(symbols) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * (1 << level)
    return order, lcp
