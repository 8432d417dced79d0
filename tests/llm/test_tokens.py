"""Token ids equal those of the vocabulary's own tokenizer file. The texts are made up for the test."""

import os

import pytest
from tokenizers import Tokenizer

from rowcheck.llm.tokens import default_path, tokenizer

TEXTS = [
    "",
    "It's 1,234 o'clock;  two  spaces\n\n\tand tabs ",
    "before<|endoftext|>after <|endoftext|>",
    "caf\u00e9 \u4f60\u597d \U0001f600\u200d\u00a0\u2003\u0085 \x00\x1c end",
    "a" * 5000,
]


@pytest.mark.parametrize("text", TEXTS)
def test_same_ids(text):
    own = Tokenizer.from_file(os.path.join(os.path.dirname(default_path()), "byte_bpe_50k.json"))
    assert tokenizer(default_path()).encode(text, allowed_special="all") == own.encode(text, add_special_tokens=False).ids
