import random
from hashlib import sha256

import pyarrow as pa
import pytest

from loadbay.llm import periodic_runs, suffixes
from tests.llm.plain import reference_run_digests


def make_repetitive_texts(count: int) -> list[str]:
    """Generate texts made of nested repeating blocks over a small vocabulary."""
    rng = random.Random(7)

    def make_block(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abé"[: rng.randint(1, 3)], k=rng.randint(1, 3))
        pattern = [
            word for _ in range(rng.randint(1, 2)) for word in make_block(depth - 1)
        ]
        return (pattern * rng.randint(1, 6))[rng.randint(0, 1) :]

    word_lists = (
        [word for _ in range(3) for word in make_block(rng.randint(0, 3))]
        for _ in range(count)
    )
    return [
        "".join(rng.choice([" ", "\n", " \t"]) + word for word in words)
        for words in word_lists
    ]


def test_hash_collisions_do_not_affect_detected_runs(monkeypatch):
    texts = pa.array(make_repetitive_texts(40))
    expected = periodic_runs._find_runs(texts, 6, 4)
    monkeypatch.setattr(suffixes, "_MULTIPLIER", 0)
    assert periodic_runs._find_runs(texts, 6, 4) == expected
