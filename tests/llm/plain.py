"""Brute-force reference implementations of selected operators, following their definitions."""

import math
from hashlib import sha256

import numpy as np


def reference_find_runs(
    words: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return periodic runs as (start, length, period) by checking every period at every word."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(words) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def reference_run_digests(words: list[str]) -> tuple:
    runs = reference_find_runs(words)
    longest_run = [None] * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest_run = start, length, period, 1000 * length // period
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    texts = serialized_runs, " ".join(reference_collapse_runs(words, runs))
    return (
        len(runs),
        *longest_run,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def reference_mine_triplets(
    rows: list[tuple],
    anchor_modulus: int,
    positives=5,
    negatives=10,
    min_percent=30,
    max_percent=90,
) -> list[tuple]:
    """Mine triplets from (id, vector, label) rows by sorting all similarity scores per anchor."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, v)), i, label)
            for i, v, label in valid_rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positive_candidates = [
            (s, i) for s, i, label in scored if label == anchor_label and i != anchor_id
        ]
        negative_candidates = [
            (s, i) for s, i, label in scored if label != anchor_label
        ]
        for positive_score, positive_id in positive_candidates[:positives]:
            lower_bound, upper_bound = (
                min_percent * positive_score,
                max_percent * positive_score,
            )
            hard_negatives = [
                (s, i)
                for s, i in negative_candidates
                if lower_bound <= 100 * s <= upper_bound
            ]
            for rank, (negative_score, negative_id) in enumerate(
                hard_negatives[:negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triplets
