"""Rank documents for given items by the words they share, straight from the texts.

Every word of the items becomes a pattern of an automaton that is shared with
all tasks. Scanning a document with it gives how often each of these words
occurs there, and each word leads to the items that have it. No index of the
documents is built. They are read once for the statistics (number and length of
documents, and how many hold each word) and once for the scores. A task keeps
the best documents of every item, so little is shuffled.

Scores are BM25 in whole numbers, which makes them the same in any order of
adding up. Many items are searched for in blocks, so that what tasks share stays
below ``BLOCK_BYTES`` of item text, or one item if it is longer.

A null or empty text has no words and matches nothing. Rows without an id count
for the statistics but are not returned. Rows that repeat a doc_id are ranked
one by one; rows that repeat an item_id are one item with the words of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.llm.term_scan import TermBlock, guarded, term_blocks, terms_of

BEST = 10
BLOCK_BYTES = 4 << 20
CELLS = 1 << 21  # scores held at once: texts times items
SALTS = 64
RESULT = "item_id long, doc_id long, score long"


class Items:
    """The words of a block of items, and which items have each word."""

    def __init__(self, texts: dict[int, set[str]]):
        self.ids = np.array(sorted(texts), np.int64)
        self.words = sorted(set().union(*texts.values()))
        number = {w: i for i, w in enumerate(self.words)}
        pairs = sorted((number[w], k) for k, item in enumerate(self.ids.tolist()) for w in texts[item])
        self.holders = np.array([k for _, k in pairs], np.int64)
        self.first = np.searchsorted(np.array([w for w, _ in pairs], np.int64), np.arange(len(self.words) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(self.words):
            found.add_word(guarded(word), i)
        found.make_automaton()
        return found


def term_frequencies(block: TermBlock, automaton: ahocorasick.Automaton, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, how often) of the items' words in a block of texts."""
    at, word = block.matches(automaton)
    keys, times = np.unique(block.owner()[at] * n_words + word, return_counts=True)
    return keys // n_words, keys % n_words, times


def corpus_statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and in how many documents each word of the items occurs."""
    shared, n_words = docs.sparkSession.sparkContext.broadcast(items), len(items.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        total = np.zeros(n_words + 2, np.int64)
        for batch in batches:
            for _, block in term_blocks(batch, "text"):
                total[:n_words] += np.bincount(term_frequencies(block, automaton, n_words)[1], minlength=n_words)
                total[n_words:] += np.count_nonzero(np.diff(block.first)), len(block)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_words + 2, np.int64)
    total[sums["word"].to_numpy()] = sums["n"].to_numpy()  # one number for each word of the items
    return int(total[-2]), int(total[-1]), total[:-2]


class BestDocuments:
    """The highest scores of each item so far."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.rows = np.empty((3, 0), np.int64)  # item, document, score
        self.least = np.ones(n_items, np.int64)  # what a score must reach to be kept

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents, one row for each document."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, np.stack([item, doc_ids[doc], scores[doc, item]])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.best]
        last = rows[:, place == self.best - 1]
        self.least[last[0]] = last[2]


def _scored(docs: DataFrame, items: Items, best: int) -> DataFrame:
    """The best documents of every item in each task."""
    n_docs, n_terms, df = corpus_statistics(docs, items)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        automaton, kept = items.automaton(), BestDocuments(len(items.ids), best)
        holders = np.diff(items.first)
        step = max(1, CELLS // len(items.ids))
        for batch in batches:
            for part, block in term_blocks(batch, "text"):
                text, word, tf = term_frequencies(block, automaton, len(items.words))
                norm = np.array([10 + 90 * n * n_docs // max(1, n_terms) for n in np.diff(block.first).tolist()], np.int64)
                gain = weights[word] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[text]))
                ids = part.column("doc_id").to_numpy()
                for a in range(0, part.num_rows, step):
                    lo, hi = np.searchsorted(text, [a, a + step])
                    scores = np.zeros((min(step, part.num_rows - a), len(items.ids)), np.int64)
                    times = holders[word[lo:hi]]
                    skipped = np.cumsum(times) - times
                    entry = np.arange(times.sum()) + np.repeat(items.first[word[lo:hi]] - skipped, times)
                    np.add.at(scores, (np.repeat(text[lo:hi] - a, times), items.holders[entry]), np.repeat(gain[lo:hi], times))
                    kept.add(ids[a : a + step], scores)
        item, doc, score = kept.rows
        yield pa.RecordBatch.from_arrays([pa.array(items.ids[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)


def _ranked(scores: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores are
    ranked by id.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    found = spark.createDataFrame([], RESULT)
    for k in range(n_blocks):
        texts: dict[int, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).toLocalIterator():
            texts.setdefault(row.item_id, set()).update(terms_of(row.text))
        if any(texts.values()):
            found = found.unionByName(_scored(docs, Items(texts), best))
    # Every task returns its best documents of all items, so an item's rows are first reduced in parts.
    parts = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), best, "item_id", "part")
    return _ranked(parts, best, "item_id").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
