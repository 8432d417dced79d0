"""Find credentials in text: known forms by pattern, unknown ones by the entropy of a sliding window.

The entropy scan looks at candidate strings (long runs of the characters that
keys are made of). A window slides over each; the character counts, and with
them the Shannon entropy, are updated by the one character that enters and the
one that leaves. A window counts as secret when its entropy reaches the limit
of its character class. Strings on the allow list (UUIDs, placeholders) are
suppressed.

Each text gives a list of spans (kind, start, end) in code points, end
exclusive, ordered by start and then kind. A null or empty text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
VALUE = re.compile(r"[^=]+=*")  # a name, a value or a key with its padding

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class EntropyLimits:
    """Bits per character from which a window is secret, by the narrowest class that holds all its characters.

    ``window`` is the number of characters looked at together. A string of
    letters alone is as varied as a long compound word, so its limit is high.
    """

    window: int = 20
    hexadecimal: float = 3.1
    letters: float = 4.15
    letters_and_digits: float = 3.6
    base64: float = 3.8
    allowed: tuple[str, ...] = (
        r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",  # UUID
        r"(?i:.*(?:example|placeholder|changeme|your[-_]).*)",
        r"(?:[A-Za-z]+[-_/])+[A-Za-z]*",  # words joined into a path or a slug
        r"(.)\1+|[-=_+/]+",  # rulers
    )

    def suppressed(self, candidate: str) -> bool:
        return any(re.fullmatch(p, candidate) for p in self.allowed)


_DIGITS, _HEX = frozenset("0123456789"), frozenset("0123456789abcdefABCDEF")
_CLASS = {c: (c not in _HEX, c in _DIGITS, not c.isalnum()) for c in map(chr, range(128))}


def random_parts(candidate: str, limits: EntropyLimits) -> list[tuple[int, int]]:
    """The parts of a candidate covered by windows of high entropy, as merged ranges."""
    n = limits.window
    gain = [c * log2(c) if c else 0.0 for c in range(n + 1)]
    counts: dict[str, int] = {}
    beyond_hex = digits = symbols = 0
    weighted, parts = 0.0, []
    for i, c in enumerate(candidate):
        seen = counts.get(c, 0)
        if i >= n:
            old = candidate[i - n]
            held = counts[old]
            weighted -= gain[held] - gain[held - 1]
            counts[old] = held - 1
            a, b, d = _CLASS[old]
            beyond_hex, digits, symbols = beyond_hex - a, digits - b, symbols - d
            seen = counts.get(c, 0)
        weighted += gain[seen + 1] - gain[seen]
        counts[c] = seen + 1
        a, b, d = _CLASS[c]
        beyond_hex, digits, symbols = beyond_hex + a, digits + b, symbols + d
        if i < n - 1:
            continue
        if symbols:
            limit = limits.base64 if digits else limits.letters
        elif not digits:
            limit = limits.letters
        else:
            limit = limits.letters_and_digits if beyond_hex else limits.hexadecimal
        if log2(n) - weighted / n >= limit:
            start = i - n + 1
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], i + 1)
            else:
                parts.append((start, i + 1))
    return parts


def secrets_in(text: str, limits: EntropyLimits) -> list[tuple[str, int, int]]:
    """All spans of one text. Entropy spans inside a span of another kind are left out."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    candidates = list(CANDIDATE.finditer(text))
    if candidates:  # every access key and hexadecimal key lies within one
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for m in candidates:
        for v in VALUE.finditer(m[0]):  # a harmless name does not hide the value beside it
            if len(v[0]) < limits.window or limits.suppressed(v[0]):
                continue
            for a, b in random_parts(v[0], limits):
                a, b = a + m.start() + v.start(), b + m.start() + v.start()
                if not any(s <= a and b <= e for _, s, e in known):
                    found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(df: DataFrame, text: str = "text", out: str = "secrets", limits: EntropyLimits | None = None) -> DataFrame:
    """Add the spans of every row's text as column ``out``, which replaces a column of that name."""
    limits = limits or EntropyLimits()

    @F.arrow_udf(SPAN_TYPE)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for column in texts:
            yield pa.array(
                [[{"kind": k, "start": a, "end": b} for k, a, b in secrets_in(t.as_py() or "", limits)] for t in column], kind
            )

    return df.withColumn(out, scan(F.col(text)))


def redacted(df: DataFrame, text: str = "text", limits: EntropyLimits | None = None, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mark``; overlapping spans become one mark, other texts stay as they are."""
    limits = limits or EntropyLimits()

    def clean(t: str | None) -> str | None:
        if not t or not (spans := secrets_in(t, limits)):
            return t
        parts, at = [], 0
        for _, a, b in spans:
            if a >= at:
                parts += [t[at:a], mark]
            at = max(at, b)
        return "".join([*parts, t[at:]])

    @F.arrow_udf("string")
    def clean_all(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([clean(t.as_py()) for t in column], pa.string())

    return df.withColumn(text, clean_all(F.col(text)))


def span_text(spans: str, kinds: Iterable[str] = KINDS) -> F.Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
