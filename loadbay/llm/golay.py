"""Fuzzy hashing with the binary Golay code, so that similar 64-bit fingerprints always share a key.

The (23, 12) code is perfect, so every 23-bit word decodes to one of 4,096 codewords. A word's
indices are those of the codewords that it and its one-bit neighbours decode to; there are either
one or six. Two words within Hamming distance 2 have a common neighbour, and therefore a common
index (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant
indexing").

A fingerprint is split into three segments of two halves each. If at most four bits differ, some
segment has at most two bit errors while two of the other four halves match exactly:

- if one segment has no errors, both of its halves match, and another segment has at most two;
- otherwise two segments have one error each, which leaves a matching half in both, and the third
  has at most two.

Each segment's indices are therefore combined with every pair of the other halves. This gives 18
hash tables and about 95 keys per fingerprint, of 32 to 34 bits each. The 12-bit index alone would
produce oversized buckets.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _MOST_INDICES = 23, 11, 6
_SEGMENTS = [(0, 22), (22, 43), (43, 64)]
_HALF_SEGMENTS = [(0, 11), (11, 22), (22, 33), (33, 43), (43, 54), (54, 64)]
_TABLES = [
    (segment, halves)
    for i, segment in enumerate(_SEGMENTS)
    for halves in combinations(_HALF_SEGMENTS[: 2 * i] + _HALF_SEGMENTS[2 * i + 2 :], 2)
]
_TABLE_SHIFT = 34


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 if and only if it is a codeword."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield its nearby codewords, padded with -1."""
    bit_masks = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = np.empty(2**_CHECK_BITS, np.int64)
    error_by_syndrome[compute_syndromes(errors)] = errors
    corrections = (
        bit_masks
        ^ error_by_syndrome[
            np.arange(2**_CHECK_BITS)[:, None] ^ compute_syndromes(bit_masks)
        ]
    )
    table = np.full((2**_CHECK_BITS, _MOST_INDICES), -1)
    for row, unique_corrections in zip(table, map(np.unique, corrections)):
        row[: len(unique_corrections)] = unique_corrections
    return table


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and 12-bit indices of nearby codewords."""
    corrections = _CORRECTION_TABLE[compute_syndromes(words)]
    positions, slots = np.nonzero(corrections >= 0)
    return positions, (words[positions] ^ corrections[positions, slots]) >> _CHECK_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of bucket keys and their fingerprints for each hash table."""
    decoded = {
        segment: find_nearby_codewords(_extract_bits(fingerprints, segment))
        for segment in _SEGMENTS
    }
    for table_index, (segment, (first_half, second_half)) in enumerate(_TABLES):
        positions, codeword_indices = decoded[segment]
        exact_bits = (
            _extract_bits(fingerprints, first_half) << 23
            | _extract_bits(fingerprints, second_half) << 12
        )
        yield table_index << _TABLE_SHIFT | exact_bits[
            positions
        ] | codeword_indices, fingerprints[positions]


def is_first_matching_table(keys: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
    """Check whether each key is from the first table guaranteed to match a pair with ``diff_bits``.

    Similar fingerprints collide in many tables, so this picks a single table to emit the pair.
    """
    first_table = np.full(len(keys), -1)
    for table_index, (segment, halves) in reversed(list(enumerate(_TABLES))):
        halves_match = (
            _extract_bits(diff_bits, halves[0]) | _extract_bits(diff_bits, halves[1])
        ) == 0
        first_table[
            halves_match & (np.bitwise_count(_extract_bits(diff_bits, segment)) <= 2)
        ] = table_index
    return first_table == keys >> _TABLE_SHIFT


def _extract_bits(values: np.ndarray, span: tuple[int, int]) -> np.ndarray:
    start, end = span
    return values >> start & (1 << end - start) - 1
