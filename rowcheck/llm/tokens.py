"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one added token. A text that spells it gets this id.
ADDED = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, read once per worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in f)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
