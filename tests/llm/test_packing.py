"""Tests for length bucketing and batching, using synthetic documents."""

import base64
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from loadbay.llm import queries
from loadbay.llm.packing import (
    find_optimal_boundaries,
)
from loadbay.llm.tokens import SPLIT_PATTERN, Encoder, read_vocabulary
from tests.helpers import to_multiset
from tests.llm.corpus import make_random_text

SETTINGS = {"max_length": 64, "n_buckets": 4, "token_budget": 200}


@pytest.fixture(scope="module")
def encoding():
    entries = map(
        str.split, read_vocabulary(None, "byte_bpe_50k.tiktoken").splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def count_tokens(encoding):
    return lambda text: len(encoding.encode_ordinary(text or ""))


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        (*inner, max_length)
        for n in range(n_buckets)
        for inner in combinations(shorter_lengths, n)
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def assert_valid_plan(plan, doc_lengths, max_length, n_buckets, token_budget):
    expected_chunks = [
        (doc_id, start, min(max_length, length - start))
        for doc_id, length in doc_lengths
        for start in range(0, max(length, 1), max_length)
    ]
    assert to_multiset(
        (row.doc_id, row.token_start, row.n_tokens) for row in plan
    ) == to_multiset(expected_chunks)
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in plan)
    boundaries = find_optimal_boundaries(
        Counter(n for *_, n in expected_chunks if n), n_buckets
    )
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in (row for row in plan if row.n_tokens):
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) * length <= token_budget
        partial_batch_counts[length] += len(rows) < token_budget // length
    assert all(count <= 1 for count in partial_batch_counts.values())


def test_encoder_matches_tiktoken_on_long_unbroken_text(encoding):
    words = make_random_text(3, 9_000)
    encoder = Encoder()
    for text in (
        words.replace(" ", ","),
        words.replace(" ", "'s\t\t7"),
        words.replace(" ", ""),
    ):
        assert encoder.encode(text).tolist() == encoding.encode_ordinary(text)
    whitespace_text = "<|endoftext|>" + " " * 50_000 + "b <|endoftext|>"
    assert encoder.encode(whitespace_text).tolist() == encoding.encode_ordinary(
        whitespace_text
    )
