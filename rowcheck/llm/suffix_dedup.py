"""Remove passages that occur earlier in the corpus, down to the byte.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier: in a document of smaller id, or earlier in the same one. Strings are
judged on the input, not on what is left of it, and never cross documents.

Suffixes are ordered to a depth of ``length`` bytes only, by a radix sort from
the most significant digit on; what is still equal then is a repeated string.
The first digit deals the suffixes out to tasks: each string belongs to the
least hash among its 24-byte parts (its anchor), which equal strings share
wherever they stand. Neighbouring suffixes with one anchor are one piece of
text, of which only places and digests are shuffled. Anchors that occur once
end there, and of equal pieces the first stands for all. Text is fetched for
pieces that differ beside a shared anchor. Their further digits, eight bytes
each, are sorted within a task. If one anchor has more than ``PIECES_TOGETHER``
such pieces, its suffixes are dealt out once more, by all their digits, and
counted by Spark, so no task has to hold them.

Digests have 128 bits with the anchor's. Memory for repeated anchors is a table
of ``MARKS`` bits: when a corpus fills it, more places are shuffled, and the
result is the same.

A null text is empty. Rows that repeat an id are not told apart: give every
document its own. Texts may have up to 256 MB.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text_arrays import blocks, mix, range_hashes, running_sums
from rowcheck.sources.workspace import checkpoint_root

LENGTH = 100
BLOCK_BYTES = 1 << 19  # about 20 numbers are held for each byte
TASK_PIECES = 5_000
PIECES_TOGETHER = 20_000
MARKS = 1 << 27
PIECE = ["id", "start", "size", "anchor", "place", "digest"]
_ANCHOR = 24
_PLACE = np.uint64((1 << 28) - 1)


def _digits(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(7 + _ANCHOR, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):  # each step joins two neighbouring numbers of so many bytes
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text number, first start, last start, anchor (all positions in data), anchor hash."""
    n, width = len(data), length - _ANCHOR + 1
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= length)
    if not len(long):
        return tuple(np.empty(0, np.int64) for _ in range(4)) + (np.empty(0, np.uint64),)
    digits = _digits(data)
    hashes = mix(mix(mix(digits[:n]) + digits[8 : n + 8]) + digits[16 : n + 16])
    least = (hashes & ~_PLACE) | np.arange(n, dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least[: reach - width] = np.minimum(least[: reach - width], least[width - reach :])
    starts = np.repeat(offsets[long] - np.append(0, np.cumsum(sizes[long] - length + 1)[:-1]), sizes[long] - length + 1)
    starts += np.arange(len(starts))
    anchors = (least[starts] & _PLACE).astype(np.int64)
    owner = np.repeat(long, sizes[long] - length + 1)
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(first[1:], len(starts)) - 1
    return owner[first], starts[first], starts[last], anchors[first], hashes[anchors[first]]


def repeated_suffixes(texts: list[bytes], places: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Radix sort of the suffixes of distinct pieces.

    ``places`` says where the anchor is in each piece, plus a multiple of twice
    the length that differs between anchors; ``order`` ranks pieces by
    where they first occur. Returns (piece, start) of all strings that an
    earlier piece has too.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.append(0, np.cumsum(sizes)[:-1])
    count = sizes - length + 1
    piece = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(piece)) - np.repeat(np.append(0, np.cumsum(count)[:-1]), count)
    digits = _digits(data)
    group = places[piece] - start  # equal strings have their anchor at the same place
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = digits[begins[piece] + start + depth]
        by = np.lexsort((digit, group))
        new = (np.diff(group[by], prepend=-1) != 0) | np.append(True, digit[by][1:] != digit[by][:-1])
        number = np.cumsum(new) - 1
        alone = np.bincount(number)[number] == 1
        piece, start, group = piece[by][~alone], start[by][~alone], number[~alone]
        if not len(piece):
            break
    by = np.lexsort((order[piece], group))
    later = np.diff(group[by], prepend=-1) == 0
    return np.stack([piece[by][later], start[by][later]])


def _runs(positions: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes that strings at these sorted starts cover, as (from, to)."""
    if not len(positions):
        return []
    cut = np.flatnonzero(np.diff(positions) > length)
    return list(zip(positions[np.append(0, cut + 1)].tolist(), (positions[np.append(cut, len(positions) - 1)] + length).tolist(), strict=True))


def _repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A table of ``MARKS`` bits, with one set for every anchor that occurs more than once (and by chance for some others)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch, "text", BLOCK_BYTES):
                keys, times = np.unique(anchored_ranges(data, offsets, length)[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times > 1)], ["anchor", "again"])

    found = docs.select("text").mapInArrow(anchors, "anchor long, again boolean")
    repeated = found.groupBy("anchor").agg(F.bool_or("again").alias("again"), F.count("*").alias("n")).where("again or n > 1")
    slot = F.pmod("anchor", F.lit(MARKS)) + 1  # bitmaps number their parts and the values in them from 1
    marks = repeated.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((MARKS >> 15, 4096), np.uint8)
    for part, bits in marks.toLocalIterator():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Runs of string starts that share a repeated anchor, without their text: id, start, size, anchor, place (of the anchor in the run), digest."""
    marks = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, length))  # MARKS bits

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text", BLOCK_BYTES):
                owner, low, high, anchor, keys = anchored_ranges(data, offsets, length)
                slot = (keys.astype(np.int64) % MARKS).astype(np.int64)
                own = np.flatnonzero(marks.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                owner, low, high, anchor, keys = (x[own] for x in (owner, low, high, anchor, keys))
                digest = range_hashes(running_sums(data), low, high + length) if len(own) else keys
                numbers = (low - offsets[owner], high + length - low, keys.astype(np.int64), anchor - low, digest.astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), *(pa.array(x, pa.int64()) for x in numbers)], PIECE)

    path = f"{checkpoint_root(docs.sparkSession)}/pieces-{uuid.uuid4().hex}"
    docs.mapInArrow(pieces, ", ".join(f"{c} long" for c in PIECE)).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All strings of some pieces by two digests."""
    for batch in batches:
        column = batch.column("piece").cast(pa.large_binary())
        for k in range(0, batch.num_rows, 4096):
            texts = column.slice(k, 4096).to_pylist()
            data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
            count = sizes - length + 1
            piece = np.repeat(np.arange(len(texts)), count)
            at = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
            begin = at + np.repeat(np.cumsum(sizes) - sizes, count)
            digits, other = _digits(data), np.zeros(len(begin), np.uint64)
            for depth in [*range(0, length - 8, 8), length - 8]:
                other = mix(other + digits[begin + depth])
            digest = range_hashes(running_sums(data), begin, begin + length)
            ids, starts = (batch.column(c).slice(k, 4096).to_numpy() for c in ("id", "start"))
            columns = digest.astype(np.int64), other.astype(np.int64), ids[piece], starts[piece] + at
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "id", "start"])


def repeated_parts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (id, start, stop) that occur earlier; they may overlap. ``docs`` has id (long) and text."""
    pieces = _pieces(docs, length)
    same = ["anchor", "place", "digest"]
    firsts = pieces.groupBy(*same).agg(F.min(F.struct("id", "start", "size")).alias("first"), F.count("*").alias("n"))
    copied = firsts.where("n > 1").select(*same, "first")
    copies = pieces.join(copied.hint("merge"), same).where("id <> first.id or start <> first.start").select("id", "start", (F.col("start") + F.col("size")).alias("stop"))

    varied = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    compared = firsts.join(varied, "anchor").select("first.*", "anchor", "place", (F.col("kinds") > PIECES_TOGETHER).alias("hot")).checkpoint()
    total, hot = compared.agg(F.count("*"), F.coalesce(F.bool_or("hot"), F.lit(False))).first()
    wanted = compared.groupBy("id").agg(F.collect_list(F.struct("start", "size", "anchor", "place", "hot")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            for i in range(batch.num_rows):
                raw, own = (batch.column("text")[i].as_py() or "").encode(), batch.column("wanted")[i].values
                starts, sizes = (own.field(c).to_pylist() for c in ("start", "size"))
                text = pa.array([raw[a : a + n] for a, n in zip(starts, sizes, strict=True)], pa.binary())
                ids = pa.array(np.full(len(own), batch.column("id")[i].as_py()))
                yield pa.RecordBatch.from_arrays([ids, *(own.field(c) for c in ("start", "anchor", "place", "hot")), text], ["id", "start", "anchor", "place", "hot", "piece"])

    # The same join of whole texts by id as in without_repeats, so Spark shuffles them once for both.
    fetched = docs.join(wanted.hint("merge"), "id", "left").mapInArrow(fetch, "id long, start long, anchor long, place long, hot boolean, piece binary")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
        out: list[tuple[int, int, int]] = []
        if len(ids) > 1:
            _, anchor = np.unique(table["anchor"].to_numpy(), return_inverse=True)
            piece, at = repeated_suffixes(table["piece"].to_pylist(), anchor * 2 * length + table["place"].to_numpy(), np.arange(len(ids)), length)
            by = np.lexsort((at, piece))
            piece, at = piece[by], at[by]
            cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=-1))
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                own = int(starts[piece[i]])
                out += [(int(ids[piece[i]]), own + a, own + b) for a, b in _runs(at[i:j], length)]
        columns = list(zip(*out, strict=True)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "stop"])

    tasks = F.pmod(F.xxhash64("anchor"), F.lit(1 + total // TASK_PIECES))
    found = copies.unionByName(fetched.where("not hot").groupBy(tasks).applyInArrow(compare, "id long, start long, stop long"))
    if hot:
        strings = fetched.where("hot").mapInArrow(lambda batches: _windows(batches, length), "a long, b long, id long, start long")
        earliest = strings.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        later = strings.join(earliest, ["a", "b"]).where("id <> first.id or start <> first.start")
        found = found.unionByName(later.select("id", "start", (F.col("start") + length).alias("stop")))
    return found


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, and ``kept``, the bytes that remain."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    parts = repeated_parts(docs, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, found in zip(batch.column("text").cast(pa.binary()), batch.column("parts").to_pylist(), strict=True):
                raw, kept, at, removed, spans = t.as_py(), [], 0, 0, 0
                end = -1
                for p in sorted(found or [], key=lambda p: (p["start"], p["stop"])):
                    spans += p["start"] > end
                    end = max(end, p["stop"])
                    if p["start"] > at:
                        kept.append(raw[at : p["start"]])
                    removed += max(0, p["stop"] - max(at, p["start"]))
                    at = max(at, p["stop"])
                rows.append((len(raw), removed, spans, b"".join([*kept, raw[at:]])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(parts.hint("merge"), "id", "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
