"""Tests for SimHash clustering against a brute-force reference, using synthetic texts and fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loadbay.llm import golay, queries
from tests.llm.corpus import (
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_rows(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def make_near_duplicate_rows():
    base_words = make_random_text("base", 900).split()
    edited_texts = [
        " ".join(base_words[:n] + [f"edit{n}"] * (n % 5) + base_words[n + n % 7 :])
        for n in range(0, 900, 31)
    ]
    texts = [
        *edited_texts,
        " ".join(base_words).upper(),
        "\n".join(base_words),
        "one two",
        "One  two",
        "two one",
    ]
    return [
        (100 + n, text, "a") for n, text in enumerate(texts)
    ] + make_edge_case_rows()


def test_words_map_to_one_or_six_codewords_and_share_one_within_hamming_distance_two():
    words = np.random.default_rng(0).integers(0, 2**23, 40)
    error_masks = np.array(
        [sum(bits) for n in range(3) for bits in combinations(1 << np.arange(23), n)]
    )
    for word in words:
        word_indices, codeword_indices = golay.find_nearby_codewords(word ^ error_masks)
        assert set(np.bincount(word_indices)) <= {1, 6}
        assert set(
            word_indices[np.isin(codeword_indices, codeword_indices[word_indices == 0])]
        ) == set(range(len(error_masks)))


def test_pairs_within_hamming_distance_four_have_exactly_one_first_matching_table():
    bits = [1 << bit for bit in range(64)]
    error_masks = [
        sum(flipped_bits)
        for count in range(1, 5)
        for flipped_bits in combinations(bits, count)
    ]
    error_masks = np.array(error_masks, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(error_masks))
    match_counts = np.zeros(len(error_masks), int)
    for (left_keys, left_fingerprints), (right_keys, right_fingerprints) in zip(
        golay.generate_fuzzy_keys(fingerprints),
        golay.generate_fuzzy_keys(fingerprints ^ error_masks),
    ):
        left_row_ids, right_row_ids = (
            np.cumsum(np.diff(v, prepend=v[0]) != 0)
            for v in (left_fingerprints, right_fingerprints)
        )
        shared_keys = np.intersect1d(
            left_row_ids << 40 | left_keys,
            right_row_ids << 40 | right_keys,
            assume_unique=True,
        )
        is_first = golay.is_first_matching_table(
            shared_keys & (2**40 - 1), error_masks[shared_keys >> 40]
        )
        match_counts += (
            np.bincount(shared_keys[is_first] >> 40, minlength=len(error_masks)) > 0
        )
    assert (match_counts == 1).all()
