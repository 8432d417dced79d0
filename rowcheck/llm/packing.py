"""Pack documents into training sequences beside documents that they have words in common with.

Documents are tokenised, each ends with an end token, and whole sequences are
cut off the long ones. What remains is packed in shards of bounded size, which
hold documents with rare words in common: every token of the vocabulary has a
rank, drawn so that rare tokens tend to come first, and documents are ordered by
the first ranks among all their tokens. Neighbours in that order share a
shard; where many documents share the first token, the next ones divide them.

A shard has an inverted index of its whole documents with BM25 weights. A seed
document opens a sequence; the index gives its nearest unused neighbours, which
fill the sequence from the nearest on, whole ones first; the nearest that is
left is cut to fill the last gap, and its rest opens the next sequence. So only
a shard's last sequence needs padding.

A null or empty text is its end token alone. Rows that repeat an id are packed
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text_arrays import mix
from rowcheck.llm.tokens import tokenizer

LENGTH = 1024
SHARD_DOCUMENTS = 1024
NEIGHBOURS = 32
RANKS = 16

PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def stored(tokens: np.ndarray) -> bytes:
    """Tokens in two bytes each where that is enough, else in four; the first byte says which."""
    size = 2 if tokens.max(initial=0) < 1 << 16 else 4
    return bytes([size]) + tokens.astype(f"<u{size}").tobytes()


def loaded(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def rarity(spread: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of tokens that so many of the documents have; none for those in more than half."""
    return np.maximum(np.log((documents - spread + 0.5) / (spread + 0.5)), 0)


def token_ranks(tokens: np.ndarray, spread: np.ndarray, documents: int) -> np.ndarray:
    """Each token's rank, so that documents share their first one as often as they share rare words.

    The chance to come first grows with a token's rarity. Tokens of a single
    document or of more than half of them have no rank (the greatest number).
    """
    ranks = np.full(int(tokens.max(initial=-1)) + 1, 0xFFFFFFFF, np.uint32)
    weight = rarity(spread, documents)
    useful = (weight > 0) & (spread > 1)
    tokens, weight = tokens[useful], weight[useful]
    drawn = -np.log((mix(tokens + 1).astype(float) + 1) / 2.0**64) / weight
    ranks[tokens[np.lexsort((tokens, drawn))]] = np.arange(len(tokens))
    return ranks


class Index:
    """Postings of a shard: for each token the documents it occurs in, with their BM25 weights.

    Tokens in more than half of the documents have no weight.
    """

    def __init__(self, texts: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(t) for t in texts], float)
        owner = np.repeat(np.arange(len(texts)), sizes.astype(int))
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        token, doc = np.divmod(pairs, len(texts))
        self.n = len(texts)
        starts = np.flatnonzero(np.diff(token, prepend=-1))
        spread = np.diff(starts, append=len(token))
        rare = rarity(spread, self.n)
        weight = counts * (k1 + 1) / (counts + k1 * (1 - b + b * sizes[doc] / sizes.mean())) * np.repeat(rare, spread)
        useful = np.repeat((rare > 0) & (spread > 1), spread)
        self.doc, self.weight, token = doc[useful], weight[useful], token[useful]
        self.starts = np.searchsorted(token, np.arange(token[-1] + 2 if len(token) else 1))
        order = np.argsort(self.doc, kind="stable")
        self.terms, self.first = token[order], np.searchsorted(self.doc[order], np.arange(self.n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document answers the seed's words."""
        terms = self.terms[self.first[seed] : self.first[seed + 1]]
        begins, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        shift = np.repeat(begins - np.append(0, np.cumsum(sizes)[:-1]), sizes) if len(terms) else np.empty(0, int)
        at = np.arange(len(shift)) + shift
        return np.bincount(self.doc[at], self.weight[at], minlength=self.n)


def fill_sequences(texts: list[np.ndarray], begins: list[int], length: int, neighbours: int = NEIGHBOURS) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, size) that hold every token from ``begins`` on once; only the last may be short."""
    index = Index(texts)
    start = np.array(begins)
    left = np.array([len(t) for t in texts]) - start
    sequences, opened, seed = [], 0, None
    while True:
        while seed is None and opened < len(texts):
            if left[opened]:
                seed = opened
            opened += 1
        if seed is None:
            return sequences
        sequence, free = [], length

        def take(doc: int, most: int) -> int:
            size = int(min(left[doc], most))
            sequence.append((doc, int(start[doc]), size))
            start[doc] += size
            left[doc] -= size
            return size

        free -= take(seed, free)
        scores = index.scores(seed) if free else None
        seed = seed if left[seed] else None
        while free and left.any():
            unused = np.where(left > 0, scores, -1.0)
            best = np.argpartition(-unused, min(neighbours, len(unused) - 1))[:neighbours]
            best = [int(d) for d in best[np.argsort(-unused[best], kind="stable")] if left[d]]
            for doc in best:
                if left[doc] <= free:
                    free -= take(doc, free)
            rest = [d for d in best if left[d]]
            if free and rest:
                free -= take(rest[0], free)
                seed = rest[0]
        sequences.append(sequence)


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = 0, place: str | None = None) -> DataFrame:
    """One row per piece of a document.

    id; start (tokens before it in its document); length; doc_tokens; the
    piece's sequence_id and offset there; its tokens as little-endian unsigned
    32-bit numbers. ``vocabulary`` is a rank file that every executor can read.
    ``place`` names a column with a different whole number below 2^43 in each
    row; sequence ids then have the order of the sequences' first documents.
    """
    order = F.lit(None) if place is None else F.col(place)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"), order.cast("long").alias("place"))

    def tokenise(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tokenizer(vocabulary)
        for column in columns:
            yield pa.array([stored(np.append(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all"), end)) for t in column], pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros(0, np.int64)
        for batch in batches:
            for t in batch.column("tokens"):
                own = np.unique(loaded(t.as_py()))
                if own[-1] >= len(spread):
                    spread = np.append(spread, np.zeros(int(own[-1]) + 1 - len(spread), np.int64))
                spread[own] += 1
        found = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(spread[found])], ["token", "n"])

    rows = rows.select("id", "place", F.arrow_udf(tokenise, "binary")("text").alias("tokens")).checkpoint()
    documents = rows.count()
    counted = rows.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()  # a row per token of the vocabulary
    ranks = docs.sparkSession.sparkContext.broadcast(token_ranks(counted["token"].to_numpy(), counted["n"].to_numpy(), documents))

    def first_ranks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([np.unique(ranks.value[loaded(t.as_py())])[:RANKS].astype(">u4").tobytes() for t in column], pa.binary())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of a partition are one shard."""
        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held).sort_by([("id", "ascending"), ("tokens", "ascending"), ("place", "ascending")])
        ids, texts, places = table["id"].to_pylist(), [loaded(t.as_py()) for t in table["tokens"]], table["place"].to_pylist()
        if place is None:
            places = [(table["shard"][0].as_py() << 20) + i for i in range(len(ids))]
        whole = [len(t) // length * length for t in texts]
        sequences = [[(i, at, length)] for i, n in enumerate(whole) for at in range(0, n, length)]
        columns: list[list] = [[] for _ in range(7)]
        for sequence in sequences + fill_sequences(texts, whole, length):
            first, begin, _ = sequence[0]
            number = (places[first] << 20) + begin // length  # a document opens one sequence in each stretch of that length
            offset = 0
            for d, at, n in sequence:
                piece = (ids[d], at, n, len(texts[d]), number, offset, texts[d][at : at + n].tobytes())
                for column, value in zip(columns, piece, strict=True):
                    column.append(value)
                offset += n
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    ordered = rows.withColumn("ranks", F.arrow_udf(first_ranks, "binary")("tokens")).withColumn("draw", F.xxhash64("id", "tokens", "place"))
    shards = ordered.repartitionByRange(max(1, ceil(documents / SHARD_DOCUMENTS)), "ranks", "draw")
    return shards.select("id", "place", "tokens", F.spark_partition_id().alias("shard")).mapInArrow(fill, PIECES)
