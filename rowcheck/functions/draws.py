"""Keyed pseudo-random draws for generated data.

A draw is Spark's 64-bit xxHash of (seed, salt, key) reduced to an unsigned
32-bit integer. It depends only on its inputs, so generated data is
identical under task retries, repartitioning and reruns, and it is computed
natively, without building strings.

Generators are written as SQL templates in which each draw appears as a
marker naming its salt. A template is rendered either inline (every marker
becomes its hash expression, for SQL functions) or over draw columns
(``apply``): each distinct draw is computed once per row in a first
projection, and the generator expressions then refer to those columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"__(draw|hash)_([a-z0-9_]+)__")


def draw(salt: str) -> str:
    """Marker for the unsigned 32-bit draw with this salt."""
    return f"__draw_{salt}__"


def hex_hash(salt: str) -> str:
    """Marker for 128 hex digits of SHA-512 over (seed, salt, key)."""
    return f"__hash_{salt}__"


def _text(key: str, seed: str, salt: str) -> str:
    return f"concat_ws('|', cast({seed} as string), '{salt}', cast({key} as string))"


def _inline(kind: str, salt: str, key: str, seed: str) -> str:
    if kind == "draw":
        return f"pmod(xxhash64(cast({seed} as bigint), '{salt}', cast({key} as string)), 4294967296)"
    return f"sha2({_text(key, seed, salt)}, 512)"


def render(template: str, key: str, seed: str) -> str:
    """Inline SQL: every draw computed where it is used."""
    return _MARK.sub(lambda m: _inline(m.group(1), m.group(2), key, seed), template)


def apply(df: DataFrame, outputs: dict[str, str], key: str, seed: int | str,
          keep: list[str] | None = None) -> DataFrame:
    """Add generated columns: ``outputs`` maps a column name to a template.
    Each distinct draw becomes one column, computed once per row."""
    marks = {}
    for t in outputs.values():
        for m in _MARK.finditer(t):
            marks[m.group(0)] = (m.group(1), m.group(2))
    s = str(seed)
    names = {mark: f"_{kind}_{salt}" for mark, (kind, salt) in marks.items()}
    staged = df.withColumns({names[mark]: F.expr(_inline(kind, salt, key, s)) for mark, (kind, salt) in marks.items()})
    cols = {name: F.expr(_MARK.sub(lambda m: names[m.group(0)], t)) for name, t in outputs.items()}
    out = staged.withColumns(cols)
    return out.drop(*names.values()) if not keep else out


def uniform_int(salt: str, lo: int, hi: int) -> str:
    """Integer uniform on lo..hi inclusive."""
    return f"({lo} + pmod({draw(salt)}, {hi - lo + 1}))"


def percent(salt: str) -> str:
    """Draw reduced to 0..99, for choosing a branch by percentage."""
    return f"pmod({draw(salt)}, 100)"


def weighted_case(salt: str, branches: list[tuple[int, str]]) -> str:
    """CASE over branches given as (percent share, SQL value); shares sum to 100."""
    if sum(p for p, _ in branches) != 100:
        raise ValueError("branch shares must add up to 100")
    p = percent(salt)
    parts, edge = [], 0
    for share, value in branches[:-1]:
        edge += share
        parts.append(f"WHEN {p} < {edge} THEN {value}")
    return f"(CASE {' '.join(parts)} ELSE {branches[-1][1]} END)"


def digits(salt: str, length: int) -> str:
    """Exactly ``length`` decimal digits (at most 30)."""
    if not 1 <= length <= 30:
        raise ValueError("length must be 1..30")
    # the low digits of a 32-bit draw are even; its first ones are not
    chunks = [f"lpad(cast({draw(f'{salt}{i}')} % 1000000 as string), 6, '0')" for i in range((length + 5) // 6)]
    return f"substr(concat({', '.join(chunks)}), 1, {length})"


def digits_between(salt: str, lo: int, hi: int) -> str:
    """A digit string whose length is uniform on lo..hi."""
    return f"substr({digits(salt, hi)}, 1, {uniform_int(f'{salt}_len', lo, hi)})"


LOWER_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def letters_between(salt: str, lo: int, hi: int) -> str:
    """Lowercase letters a-z, length uniform on lo..hi (hi at most 64)."""
    if not 1 <= lo <= hi <= 64:
        raise ValueError("need 1 <= lo <= hi <= 64")
    h = hex_hash(salt)
    chars = [f"substr('{LOWER_LETTERS}', pmod(conv(substr({h}, {2 * i + 1}, 2), 16, 10), 26) + 1, 1)"
             for i in range(hi)]
    return f"substr(concat({', '.join(chars)}), 1, {uniform_int(f'{salt}_len', lo, hi)})"


def pick_chars(salt: str, alphabets: list[str]) -> list[str]:
    """One character from each alphabet, all read from a single draw by
    mixed-radix digits (the product of alphabet sizes must stay below 2^32)."""
    total = 1
    for a in alphabets:
        total *= len(a)
    if total >= 2 ** 32:
        raise ValueError("too many characters for one draw")
    out, radix = [], 1
    for a in alphabets:
        idx = f"pmod(div({draw(salt)}, {radix}), {len(a)})"
        out.append(f"substr('{a}', {idx} + 1, 1)")
        radix *= len(a)
    return out
