"""Whole columns of text as NumPy arrays: word boundaries and word hashes without a Python object per word.

Words are runs of bytes other than space and 0x09-0x0D, so they are the same
whether a text is read as UTF-8 bytes or as characters. Hashes are 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_for(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, length.bit_length()))


def running_sums(data: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` needs of some bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_for(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [starts, ends); equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_for(len(sums) - 1)[1][starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def closed(column: pa.Array) -> pa.Array:
    """Every text with a space after it, so that no word reaches into the next text; a null text is empty."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), empty), empty, space)


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole texts with about ``size`` bytes each, so that arrays over them stay small."""
    _, offsets = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        part = batch.slice(start, end - start)
        yield part, *utf8(part.column(text))
        start = end


class Words:
    """The words of a block of texts.

    ``starts`` and ``ends`` are byte positions in the block, ``first[i]`` is
    the index of text i's first word (``first[-1]`` the number of words).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACES[data]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        joined = edges[inside[edges] & inside[edges + 1]]
        begins[joined] = stops[joined] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [starts, ends)."""
        if self._sums is None:
            self._sums = running_sums(self.data)
        return range_hashes(self._sums, starts, ends)

    def hashes(self) -> np.ndarray:
        return self.hash_of(self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values; the last n - 1 positions have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _BASE_INVERSE + hashes[k : k + count]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct n-word shingles, as sorted hashes.

    A text with fewer than n words has its whole word sequence as the one
    shingle; a text without words has none.
    """
    hashes = words.hashes()
    grams = rolling(hashes, n)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            out.append(rolling(hashes[a:b], int(b - a)) + np.uint64(b - a))
        else:
            out.append(np.empty(0, np.uint64))
    return out
