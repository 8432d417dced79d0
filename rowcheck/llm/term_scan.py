"""Texts prepared for automata that find whole words.

A word is a run of letters, digits and non-ASCII characters, with A-Z in lower
case. In a prepared block every other byte is a space, one character stands
for one byte, and a space comes first and after each text. A pattern with a
space on both sides then matches whole words only, and never reaches from one
text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from rowcheck.llm.text_arrays import blocks, closed

_GUARD = 0x20
_WORD_BYTES = np.full(256, _GUARD, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
_WORD_BYTES[65:91] = np.arange(97, 123)


class TermBlock:
    """A block of texts as one guarded string.

    Word i is ``text[starts[i]:ends[i]]``; text k has the words ``first[k]``
    to ``first[k + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        plain = np.concatenate([[np.uint8(_GUARD)], _WORD_BYTES[data]])
        inside = plain != _GUARD
        self.text = plain.tobytes().decode("latin-1")
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets + 1)

    def __len__(self) -> int:
        return len(self.starts)

    def words(self, some: np.ndarray) -> Iterator[str]:
        """The words with these numbers."""
        text = self.text
        return (text[a:b] for a, b in zip(self.starts[some].tolist(), self.ends[some].tolist(), strict=True))

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def matches(self, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
        """Which words the automaton finds, in order, and what it emits for them."""
        found = np.fromiter(chain.from_iterable(automaton.iter(self.text)), np.int64).reshape(-1, 2)
        return np.searchsorted(self.ends, found[:, 0]), found[:, 1]


def guarded(word: str) -> str:
    """The pattern that matches exactly this word in a prepared block."""
    return f" {word} "


def term_blocks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, TermBlock]]:
    """Slices of whole texts with their words; a null text is empty."""
    place = batch.schema.get_field_index(text)
    batch = batch.set_column(place, pa.field(text, pa.large_string()), closed(batch.column(text)))
    for part, data, offsets in blocks(batch, text):
        yield part, TermBlock(data, offsets)


def terms_of(text: str | None) -> set[str]:
    """The distinct words of one short text, as they appear in prepared blocks."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    return set(_WORD_BYTES[raw].tobytes().decode("latin-1").split(" ")) - {""}
