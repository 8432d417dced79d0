"""Draw the documents that look most like a target, by importance resampling.

Features are words and pairs of neighbouring words, put into buckets by the
CRC-32 of their text. A bucket's gain says how much more often its features
occur in the target than in the documents. A document's weight is the mean gain
of its features, and with noise of its own (the Gumbel trick) the highest
scores are a weighted draw without replacement.

Words are not hashed each time they occur. An automaton over the distinct words
that a task has met emits each one's CRC-32 and length, and the CRC-32 of a pair
is composed from those of its two words. A task takes new words into its
automaton as it goes. Beyond ``DICTIONARY_WORDS``, or if they are very long,
their CRC-32 is computed where they occur, so memory is bounded and no word is
left out.

A null or empty text has no features: its weight is 0 and it is never drawn. A
row without an id gets the noise of an empty id. Rows that repeat an id count
each time. Without any target text all features are equally unusual there, so
rare ones gain most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor, log
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.llm.term_scan import TermBlock, guarded, term_blocks

BUCKETS = 10_000
DICTIONARY_WORDS = 1 << 18
LONGEST_ENTRY = 64
LEAST_WORDS = 20
PERCENT = 25
SEED = 7


def _zero_byte_steps(powers: int = 32) -> np.ndarray:
    """Lookup tables that move a CRC-32 past 2**k zero bytes, for each k."""
    byte = np.arange(256, dtype=np.uint32)
    reduced = byte
    for _ in range(8):
        reduced = np.where(reduced & 1, (reduced >> 1) ^ np.uint32(0xEDB88320), reduced >> 1)
    tables = np.empty((powers, 4, 256), np.uint32)
    tables[0] = reduced, byte, byte << 8, byte << 16
    every = np.stack([byte << np.uint32(8 * k) for k in range(4)])
    for k in range(1, powers):
        tables[k] = _moved(_moved(every, tables[k - 1]), tables[k - 1])
    return tables


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_STEPS = _zero_byte_steps()
_SPACE = np.uint32(crc32(b" "))


def pair_crcs(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, a space and the next word, from the words' own CRC-32 and length in bytes."""
    out = _moved(crc[:-1], _STEPS[0]) ^ _SPACE
    later = length[1:]
    for k in range(int(later.max(initial=0)).bit_length()):
        far = np.flatnonzero((later >> k) & 1)
        out[far] = _moved(out[far], _STEPS[k])
    return out ^ crc[1:]


class WordDictionary:
    """Distinct words with their CRC-32 and length, found in texts by an automaton."""

    def __init__(self, limit: int = DICTIONARY_WORDS):
        self.limit = limit
        self.payloads: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()

    def _extend(self) -> None:
        """Take the words met since the last build into the automaton, once they are half as many as its own."""
        built, known = len(self.automaton), len(self.payloads)
        if 2 * known > 3 * built or known == self.limit > built:
            for word, payload in islice(self.payloads.items(), built, None):
                self.automaton.add_word(guarded(word), payload)
            self.automaton.make_automaton()

    def _payload(self, word: str) -> int:
        payload = len(word) << 32 | crc32(word.encode("latin-1"))
        if len(self.payloads) < self.limit and len(word) <= LONGEST_ENTRY:
            self.payloads[word] = payload
        return payload

    def scan(self, block: TermBlock) -> tuple[np.ndarray, np.ndarray]:
        """CRC-32 and length of every word in the block."""
        self._extend()
        out = np.zeros(len(block), np.int64)  # a payload is never 0, as no word is empty
        if len(self.automaton):
            at, emitted = block.matches(self.automaton)
            out[at] = emitted
        new = np.flatnonzero(out == 0)
        known = self.payloads.get
        out[new] = [known(word) or self._payload(word) for word in block.words(new)]
        return (out & 0xFFFFFFFF).astype(np.uint32), out >> 32


def features(block: TermBlock, words: WordDictionary) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every word and every pair of neighbouring words in a block."""
    crc, length = words.scan(block)
    owner = block.owner()
    if not len(crc):
        return owner, owner
    inside = owner[1:] == owner[:-1]
    buckets = np.concatenate([crc, pair_crcs(crc, length)[inside]]) % np.uint32(BUCKETS)
    return np.concatenate([owner, owner[1:][inside]]), buckets.astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(BUCKETS, np.int64), WordDictionary()
        for batch in batches:
            for _, block in term_blocks(batch, "text"):
                total += np.bincount(features(block, words)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long")
    sums = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one number a bucket
    out = np.zeros(BUCKETS, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one added to every count, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``resampling``, a struct of n_words, n_features and weight (the mean gain, rounded down) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number a bucket

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordDictionary()
        for column in columns:
            parts = []
            for part, block in term_blocks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
                owner, buckets = features(block, words)
                sums, n = np.zeros(part.num_rows, np.int64), np.bincount(owner, minlength=part.num_rows)
                np.add.at(sums, owner, shared.value[buckets])
                parts.append((np.diff(block.first), n, sums // np.maximum(n, 1)))
            n_words, n, weight = (np.concatenate(x) if parts else np.empty(0, np.int64) for x in (zip(*parts, strict=True) if parts else [()] * 3))
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n, pa.int64()), pa.array(weight, pa.int64())], ["n_words", "n_features", "weight"])

    return docs.withColumn("resampling", weigh(F.col(text)))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a standard Gumbel number that depends on the id and the seed alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, those with the highest scores, smaller ids first among
    equal scores. The others have no rank.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = with_weights(docs.select("doc_id", "text"), gain).select("doc_id", "resampling.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    able = F.col("n_words") >= least_words
    # Noise spreads even equal weights over thousands of scores: none holds more than one in 2,000 documents. So the
    # counts by score are a small table, and numbering the documents of one score is a small task.
    counts = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn = percent * sum(r["count"] for r in counts) // 100
    before, places = 0, []
    for r in counts:
        if before < drawn:
            places.append((r["score"], before))
        before += r["count"]
    above = scored.sparkSession.createDataFrame(places, "score long, before long")
    chosen = scored.where(able).join(F.broadcast(above), "score")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    chosen = chosen.withColumn("rank", F.col("before") + place)
    least = places[-1][0] if places else None
    rest = scored.where(~able | F.coalesce(F.col("score") < F.lit(least).cast("long"), F.lit(True)))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = chosen.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return ranked.unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))
