"""Score texts with a probabilistic suffix tree.

The tree predicts a text's next byte from the bytes before it. A context is
kept when it is frequent enough and its next bytes differ from those of the
context one byte shorter (a divergence test), and its distribution is smoothed
with that shorter one. The longest kept context decides.

A text is read as its lower-case words with one space between them and an end
mark, so the score is the probability of the words and the end. Beside it
stands the probability by smoothed word counts alone. Counts cover all
training texts. The words that occur most, a bounded number, are looked up
where a text is read; all others are joined.

Texts that share an id are scored as one. A null or empty text is its end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text_arrays import Words, blocks

DEPTH = 5
LEAST_SHARE = 1e-6
DIVERGENCE = 6.0
COMMON_WORDS = 1 << 17
DISCOUNT = 0.5
_DEPTH_BITS = np.uint64(56)
_BYTE = np.uint64(8)


def _stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts as bytes with a space between words and a 0 at each text's end; where each text begins."""
    sizes, owner = words.ends - words.starts, words.owner()
    empty = np.append(0, np.cumsum(np.diff(words.first) == 0))
    begins = np.append(0, np.cumsum(sizes + 1))
    out = np.full(int(begins[-1] + empty[-1]), 32, np.uint8)
    shift = np.repeat(begins[:-1] + empty[owner] - words.starts, sizes)
    inside = np.repeat(words.starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(int(sizes.sum()))
    out[inside + shift] = words.data[inside]
    texts = begins[words.first] + empty
    out[texts[1:] - 1] = 0
    return out, texts


def _contexts(stream: np.ndarray, texts: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it as one number; before a text stand zeros."""
    out, before = stream.astype(np.uint64), np.zeros(len(stream), np.uint64)
    for back in range(1, depth + 1):
        before[back:] = stream[:-back] if back <= len(stream) else 0
        for j in range(back):  # bytes of the text before don't count
            at = texts[:-1] + j
            before[at[at < texts[1:]]] = 0
        out |= before << np.uint64(8 * back)
    return out


def _at_depth(codes: np.ndarray, depth: int) -> np.ndarray:
    """The same bytes with a shorter context, marked with its length."""
    return (codes & np.uint64((1 << 8 * (depth + 1)) - 1)) | (np.uint64(depth) << _DEPTH_BITS)


@dataclass
class Tree:
    """For each depth: kept contexts with their totals and numbers of different next bytes, and the counts of (context, next)."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code's last byte after the others."""
        odds = np.full(len(codes), 1 / 256)
        for depth, (contexts, totals, kinds, known, counts) in enumerate(self.levels):
            if not len(contexts):
                continue
            code = _at_depth(codes, depth)
            j = np.minimum(np.searchsorted(contexts, code >> _BYTE), len(contexts) - 1)
            at = np.flatnonzero(contexts[j] == code >> _BYTE)
            i = np.minimum(np.searchsorted(known, code[at]), len(known) - 1)
            seen = np.where(known[i] == code[at], counts[i], 0)
            odds[at] = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds[j[at]] * odds[at]) / totals[j[at]]
        return np.log10(odds)

    def scores(self, words: Words) -> np.ndarray:
        """log10 of each text's probability."""
        stream, texts = _stream(words)
        codes, back = np.unique(_contexts(stream, texts, len(self.levels) - 1), return_inverse=True)
        return np.add.reduceat(self.logs(codes)[back], texts[:-1])


def word_counts(docs: DataFrame, text: str = "text", training: str = "training") -> DataFrame:
    """Every word of all texts with its hash and how often training texts have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, text):
                words = Words(data, offsets, lower=True)
                if not len(words):
                    continue
                learn = part.column(training).fill_null(False).to_numpy(zero_copy_only=False)
                hashes, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
                counts = np.bincount(back, learn[words.owner()], minlength=len(hashes)).astype(np.int64)
                raw = words.data.tobytes()
                spelled = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
                columns = [pa.array(hashes.astype(np.int64)), pa.array(spelled, pa.binary()), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "word", "n"])

    rows = docs.select(text, training).mapInArrow(count, "hash long, word binary, n long")
    return rows.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def grow(docs: DataFrame, text: str = "text", depth: int = DEPTH, least_share: float = LEAST_SHARE, divergence: float = DIVERGENCE) -> Tree:
    """Build the tree from all texts.

    A context must hold ``least_share`` of all bytes, so that a tree has
    (depth + 1) / least_share contexts at most, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch, text):
                new, n = np.unique(_contexts(*_stream(Words(data, offsets, lower=True)), depth), return_counts=True)
                codes, back = np.unique(np.concatenate([codes, new]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n]), len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "n"])

    longest = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    shorter = F.array(*(F.col("code").bitwiseAND((1 << 8 * (k + 1)) - 1).bitwiseOR(k << 56) for k in range(depth + 1)))
    known = longest.select(F.explode(shorter).alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n")).checkpoint()
    context = F.shiftright("code", 8).alias("context")
    total = known.where(F.shiftright("code", 56) == 0).agg(F.sum("n")).first()[0] or 0
    frequent = known.groupBy(context).agg(F.sum("n").alias("total")).where(F.col("total") >= max(2.0, least_share * total))
    rows = known.select("code", "n", context).join(frequent.select("context"), "context").select("code", "n").toArrow()
    codes, counts = rows["code"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]

    levels, shorter = [], None
    for k in range(depth + 1):
        own = codes >> _DEPTH_BITS == k
        level, n = codes[own], counts[own]
        contexts, back = np.unique(level >> _BYTE, return_inverse=True)
        totals, kinds = np.bincount(back, n, len(contexts)), np.bincount(back, minlength=len(contexts))
        share = n / totals[back] if len(n) else n.astype(float)
        here = (level, share)
        if shorter is not None and len(level) and len(shorter[0]):
            parent = (level & ((np.uint64(1) << np.uint64(8 * k)) - np.uint64(1))) | (np.uint64(k - 1) << _DEPTH_BITS)
            at = np.minimum(np.searchsorted(shorter[0], parent), len(shorter[0]) - 1)
            gain = np.bincount(back, n * np.log(share / shorter[1][at]), len(contexts))
            keep = gain >= divergence
            level, n = level[keep[back]], n[keep[back]]
            contexts, totals, kinds = contexts[keep], totals[keep], kinds[keep]
        levels.append((contexts, totals, kinds, level, n))
        shorter = here
    return Tree(levels)


def scored(docs: DataFrame, key: str = "doc_id", text: str = "text", training: str = "training", common_words: int = COMMON_WORDS) -> DataFrame:
    """One row per id: n_tokens, n_known, train_tokens, base_score (smoothed word counts alone) and score, both log10.

    ``training`` is a boolean column: whether the counts and the tree learn
    from the row. If none does, no word is known and every byte is as likely.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("training"))
    counted = word_counts(docs).checkpoint()
    ends = docs.where("training").count()
    sums = counted.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first()
    n, kinds = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0)
    spark = docs.sparkSession
    tree = spark.sparkContext.broadcast(grow(docs.where("training")))

    def based(df: DataFrame) -> DataFrame:
        return df.select("hash", (F.col("n") > 0).cast("long").alias("known"), F.log10((F.col("n") + 0.1) / (n + 0.1 * (kinds + 1))).alias("word_base"))

    top = based(counted.orderBy(F.desc("n"), "hash").limit(common_words)).toArrow().sort_by("hash")
    common = spark.sparkContext.broadcast([c.to_numpy() for c in top.columns])  # common_words rows at most
    end = log10((ends + 0.1) / (n + 0.1 * (kinds + 1)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known, bases = common.value
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                words = Words(data, offsets, lower=True)
                own, texts = words.owner(), part.num_rows
                found = words.hashes().astype(np.int64)
                at = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
                hit = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
                sums = [np.bincount(own[hit], w, minlength=texts) for w in (known[at[hit]], bases[at[hit]])]
                rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(own[~hit], minlength=texts))).astype(np.int32)), pa.array(found[~hit]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(words.first) + 1), pa.array(sums[0].astype(np.int64) + (ends > 0)), pa.array(sums[1] + end), pa.array(tree.value.scores(words)), rest],
                    ["id", "n_tokens", "n_known", "base", "logp", "rest"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "text").mapInArrow(read, f"id {kind}, n_tokens long, n_known long, base double, logp double, rest array<long>")
    spread = rows.select("*", F.posexplode_outer("rest").alias("place", "hash")).drop("rest")
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    spread = spread.select("id", F.coalesce("hash", F.xxhash64("id")).alias("hash"), F.col("hash").isNotNull().alias("rare"), *(F.when(first, F.col(c)).alias(c) for c in ("n_tokens", "n_known", "base", "logp")))
    joined = spread.join(based(counted), "hash", "left")

    def total(own: str, added: str) -> F.Column:
        return F.sum(F.coalesce(own, F.lit(0)) + F.when(F.col("rare"), F.coalesce(added, F.lit(0))).otherwise(0))

    return joined.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        total("n_known", "known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        total("base", "word_base").alias("base_score"),
        F.sum("logp").alias("score"),
    )
