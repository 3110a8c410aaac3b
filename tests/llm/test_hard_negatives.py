import math
import random

import pyarrow as pa
import pytest

from loadbay.llm import hard_negatives
from loadbay.llm.hard_negatives import MiningRule
from loadbay.llm.queries import read_table
from tests.llm.plain import reference_mine_triplets

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_sorted_blocks_respect_size_limit_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK_BYTES", 160)
    batches = (
        pa.record_batch({"id": range(n + 9, n - 1, -1)}) for n in range(0, 50, 10)
    )
    blocks = [
        block["id"].to_pylist() for block in hard_negatives._iter_sorted_blocks(batches)
    ]
    assert blocks == [list(range(20)), list(range(20, 40)), list(range(40, 50))]


@pytest.mark.parametrize(
    "settings", [{"positives": 0}, {"max_percent": 101}, {"min_percent": 90}]
)
def test_mining_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MiningRule(**settings)
