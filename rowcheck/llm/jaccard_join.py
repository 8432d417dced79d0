"""Join documents whose sets of word n-grams are alike, and group what is linked.

Two texts link when shared * 100 >= percent * all, over their distinct n-word
shingles. Candidates come from prefix filtering: with shingles ordered from
rare to frequent, two texts that link share one within a short prefix of each.
The size of the sets (length filter), the places of the shared shingle
(positional filter) and how many shingles each set has in every part of the
hash range (suffix filter) rule pairs out before their texts are compared, once
per pair. Texts are shuffled for the pairs that are left alone.

How frequent a shingle is, is counted over all documents in a table of fixed
size, indexed by hash. Collisions there change the order only, never a result.

A group of copies must not become all of its pairs. Equal sets are one node.
Then every document in a prefix group is compared with the group's hub alone,
the member with the fewest rarer shingles, which is the one with the fewest
edits of its own. Only pairs that this left in different components are
compared after that, so no link between different components is lost.

A null or empty text, or one without words, has an empty set and links with
nothing. A text with fewer words than a shingle has its word sequence as one.
Rows without an id are left out. Rows that repeat an id are linked through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.components import components
from rowcheck.llm.text_arrays import Words, blocks, mix, shingle_sets, utf8
from rowcheck.sources.workspace import checkpoint_root

SLOTS = 1 << 18
PARTS_BITS = 6


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch, "text"):
                for found in shingle_sets(Words(data, offsets, lower=True), n):
                    np.add.at(total, (found % np.uint64(SLOTS)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])

    sums = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, np.int64)
    table[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return table


def _prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: size of its set, a key of the set, its prefix as (rank, shingle) in order, and how many shingles are in each part of the hash range."""
    table = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, n))  # SLOTS numbers, whatever the input

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = table.value
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                sizes, keys, tokens, spreads = [], [], [], []
                for found in shingle_sets(Words(data, offsets, lower=True), n):
                    size = len(found)
                    sizes.append(size)
                    keys.append(f"{size}:{found.sum():x}:{mix(found).sum():x}" if size else None)
                    rank = np.log2(1.0 + frequency[(found % np.uint64(SLOTS)).astype(np.int64)]) * 1000
                    # one number that sorts shingles from rare to frequent: 16 bits of frequency, 47 of hash
                    order = np.sort((np.minimum(rank, 65535).astype(np.uint64) << np.uint64(47)) | (found >> np.uint64(17)))
                    tokens.append(order[: size - ceil(percent * size / 100) + 1 if size else 0].astype(np.int64))
                    spreads.append(np.bincount((found >> np.uint64(64 - PARTS_BITS)).astype(np.int64), minlength=1 << PARTS_BITS).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int32()), pa.array(keys, pa.string()), pa.array(tokens, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int32()))],
                    ["id", "size", "same", "prefix", "spread"],
                )

    return docs.mapInArrow(prefix, "id long, size int, same string, prefix array<long>, spread array<int>")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can link by the number of shingles they have in each part of the hash range.

    They are written to a table, so that Spark knows how many there are when
    it plans the join with the texts.
    """
    for c in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("spread").alias(f"spread_{c}")), c)
    shared = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    possible = pairs.where((100 + percent) * shared.cast("long") >= percent * (F.col("size_a") + F.col("size_b")).cast("long"))
    path = f"{checkpoint_root(pairs.sparkSession)}/pairs-{uuid.uuid4().hex}"
    possible.select("a", "b").distinct().write.parquet(path)
    return pairs.sparkSession.read.schema("a long, b long").parquet(path)


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts link."""
    pairs = _possible(pairs, sets, percent)
    docs = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_semi")
    left = docs.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in blocks(batch, "text_a"):
                keep = []
                sets = [shingle_sets(Words(*utf8(part.column(c)), lower=True), n) for c in ("text_a", "text_b")]
                for x, y in zip(*sets, strict=True):
                    keep.append((100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y)))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def alike(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with an id: id, n_shingles, component_id (the least id reachable by links)."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    sets = _prefixes(docs, n, percent).checkpoint()
    firsts = sets.where("size > 0").groupBy("same").agg(F.min("id").alias("first"))
    copies = sets.join(firsts, "same").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    nodes = sets.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    tokens = nodes.select("id", "size", F.posexplode("prefix").alias("place", "token"))

    repeated = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    shared = tokens.join(repeated, "token").checkpoint()
    groups = shared.groupBy("token").agg(F.count("*").alias("n"), F.min_by("id", "place").alias("hub"), F.bit_xor(F.xxhash64("id")).alias("members"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("others"))
    # shingles with the same members find the same pairs: the first in order, which the filters rely on, stands for all
    groups = groups.groupBy("n", "members", "others").agg(F.min("token").alias("token"), F.min_by("hub", "token").alias("hub"))
    found = shared.join(groups.select("token", "hub"), "token").checkpoint()

    near = found.where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    links = _linked(near, sets, docs, n, percent).unionByName(copies).checkpoint()
    known = components(links)

    named = found.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hubs = known.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    named = named.join(hubs, "hub", "left").withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub"))
    x, y = named.where("apart").alias("x"), named.alias("y")
    size = F.col("x.size") + F.col("y.size")
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    missed = x.join(
        y,
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
        & ((100 + percent) * rest >= percent * size),
    ).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
    late = _linked(missed.distinct().join(near, ["a", "b"], "left_anti"), sets, docs, n, percent)  # near pairs have been judged
    stars = known.select(F.col("id").alias("a"), F.col("component").alias("b"))
    final = components(stars.unionByName(late))
    return sets.join(final, "id", "left").select("id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents less all but the least id of each component; rows without an id stay."""
    spare = alike(docs, n, percent, key, text).where("component_id <> id").select(F.col("id").alias(key)).distinct()
    return docs.join(spare, key, "left_anti").select(*docs.columns)
