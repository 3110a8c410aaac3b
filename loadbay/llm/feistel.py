"""A keyed permutation over an arbitrary integer range, for format-preserving pseudonymization."""

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10
_SYMBOLS_PER_NUMBER = 1_024


class FeistelCipher:
    """A Feistel network over the smallest square that covers the domain, using cycle walking to
    stay in range (Black and Rogaway, "Ciphers with arbitrary finite domains").

    ``tweak`` selects an independent permutation, so the same digits in two different formats map
    to unrelated outputs.
    """

    def __init__(self, key: bytes, tweak: str, domain_size: int):
        self._size = domain_size
        self._side = math.isqrt(domain_size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        self._seed = hashlib.shake_256(
            b"%d:%b%d:%b:" % (len(key), key, domain_size, tweak.encode())
        )

    def step(self, value: int, steps: int) -> int:
        """Advance along a keyed cycle over the whole domain: 1 pseudonymizes and -1 restores.

        Unlike plain encryption, this has no fixed points, which matters in small domains.
        """
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_NUM_ROUNDS):
                left, right = right, (left + self._mix(round_index, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (right - self._mix(round_index, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _mix(self, round_index: int, half: int) -> int:
        state = self._seed.copy()
        state.update(bytes([round_index]) + half.to_bytes(self._width))
        return int.from_bytes(state.digest(self._width + 16))


def step_symbols(
    key: bytes, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence], steps: int
) -> list:
    """Permute a sequence with one alphabet per position by encoding it as a mixed-radix number.

    Very long sequences are split round-robin into chunks, each with its own permutation.
    """
    if (num_chunks := math.ceil(len(symbols) / _SYMBOLS_PER_NUMBER)) > 1:
        permuted = list(symbols)
        for chunk_index in range(num_chunks):
            chunk = slice(chunk_index, None, num_chunks)
            chunk_tweak = f"{tweak} {chunk_index} of {len(symbols)}"
            permuted[chunk] = step_symbols(
                key, chunk_tweak, symbols[chunk], alphabets[chunk], steps
            )
        return permuted
    value = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        value = value * len(alphabet) + alphabet.index(symbol)
    value = FeistelCipher(key, tweak, math.prod(map(len, alphabets))).step(value, steps)
    permuted = []
    for alphabet in reversed(alphabets):
        value, symbol_index = divmod(value, len(alphabet))
        permuted.append(alphabet[symbol_index])
    return permuted[::-1]
