"""Round-trip tests for chat formatting, using synthetic adversarial conversations."""

import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadbay.llm.chat import ChatTemplate, find_overlapping_tokens
from loadbay.llm.tokens import read_vocabulary

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "\\",
    "[",
    "/s>",
    "s>",
    "INST]",
    " ",
    "\n",
    "📦",
    "é",
    "ok",
    "$1",
]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_str(read_vocabulary(None, "byte_bpe_50k.json"))
    tokenizer.add_special_tokens(TEMPLATE.markers)
    return tokenizer


def test_find_overlapping_tokens_matches_linear_scan():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 12)])
    for span in ((start, end) for start in range(12) for end in range(start + 1, 13)):
        overlapping = [
            i
            for i, (start, end) in enumerate(offsets)
            if start < span[1] and end > span[0]
        ]
        assert find_overlapping_tokens(offsets, np.array([span])) == [
            (overlapping[0], overlapping[-1] + 1)
        ]


def test_rejects_template_with_unbracketed_marker():
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate(turn_end="\n\n")
