"""Hashed n-gram indicators of texts, and fitting and applying linear models over them.

A model is trained on a bounded sample of labelled texts, which is gathered on
the driver as feature numbers (never as text), and scores every text in the
tasks that read it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text_arrays import Words, blocks, mix, rolling

DIMENSIONS = 1 << 18
TRAINING_FEATURES = 4_096

Extract = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]

_BYTE_SHAPE = np.full(256, 3, np.uint64)  # what is no letter, digit or mark of a sentence
_BYTE_SHAPE[[*range(97, 123), *range(128, 256)]] = 0
_BYTE_SHAPE[65:91] = 1
_BYTE_SHAPE[48:58] = 2
_BYTE_SHAPE[[44, 46]] = 4


def _distinct(codes: list[tuple[np.ndarray, np.ndarray]], n_texts: int) -> list[np.ndarray]:
    """Each text's distinct feature numbers, from (owner, hash) arrays."""
    owner = np.concatenate([o for o, _ in codes]).astype(np.int64)
    number = np.concatenate([(h % np.uint64(DIMENSIONS)).astype(np.int64) for _, h in codes])
    keys = np.unique(owner * DIMENSIONS + number)
    cuts = np.searchsorted(keys, np.arange(1, n_texts) * DIMENSIONS)
    return np.split((keys % DIMENSIONS).astype(np.int32), cuts)


def style_ngrams(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, and 1- to 3-grams of word shapes.

    A word's shape says what its first, second and last bytes are (lower case,
    capital, digit, sentence mark, other) and whether it repeats the word before.
    """
    words = Words(data, offsets)
    if not len(words):
        return [np.empty(0, np.int32)] * (len(offsets) - 1)
    owner, hashes = words.owner(), words.hashes()
    kind = _BYTE_SHAPE[data]
    last = words.ends - 1
    again = np.zeros(len(words), np.uint64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    shape = ((kind[words.starts] * np.uint64(5) + kind[np.minimum(words.starts + 1, last)]) * np.uint64(5) + kind[last]) * np.uint64(2) + again
    shape = mix(shape + np.uint64(1))
    codes = [(owner, hashes), (owner, shape)]
    for n in (2, 3):
        grams = rolling(shape, n)
        whole = owner[: len(grams)] == owner[n - 1 :]
        codes.append((owner[: len(grams)][whole], grams[whole]))
    return _distinct(codes, len(offsets) - 1)


def word_stems(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Lower-case words without marks at their end, and their first 4 to 8 bytes."""
    words = Words(data, offsets, lower=True)
    if not len(words):
        return [np.empty(0, np.int32)] * (len(offsets) - 1)
    owner, ends = words.owner(), words.ends.copy()
    mark = np.isin(data, np.frombuffer(b".,;:!?\"')", np.uint8))
    for _ in range(3):
        ends -= mark[ends - 1] & (ends - words.starts > 1)
    codes = [(owner, words.hash_of(words.starts, ends))]
    for n in range(4, 9):
        longer = ends - words.starts > n
        starts = words.starts[longer]
        codes.append((owner[longer], words.hash_of(starts, starts + n) + np.uint64(n)))
    return _distinct(codes, len(offsets) - 1)


def sample_features(texts: DataFrame, extract: Extract) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature numbers and labels of a bounded sample with columns (text, label), in a stable order.

    A very long text gives ``TRAINING_FEATURES`` of its features, drawn by hash, so the sample is bounded in bytes too."""

    def some(found: np.ndarray) -> np.ndarray:
        if len(found) <= TRAINING_FEATURES:
            return found
        return np.sort(found[np.argsort(mix(found), kind="stable")[:TRAINING_FEATURES]])

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                found = [some(x).tobytes() for x in extract(data, offsets)]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), pa.array(found, pa.binary())], ["key", "label", "features"])

    rows = texts.select(F.xxhash64("text").alias("key"), F.col("label").cast("double"), "text")
    table = rows.mapInArrow(numbers, "key long, label double, features binary").toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    return [np.frombuffer(x.as_py(), np.int32) for x in table["features"]], table["label"].to_numpy()


def with_linear_score(df: DataFrame, text: str, out: str, weights: np.ndarray, bias: float, extract: Extract, by_length: bool) -> DataFrame:
    """Add the logistic score of a linear model over the features of each text.

    With ``by_length`` the sum is divided by the root of the number of features.
    """
    model = df.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # DIMENSIONS floats, whatever the input

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = model.value
        for column in columns:
            sums = []
            for _, data, offsets in blocks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
                for x in extract(data, offsets):
                    total = float(w[x].sum(dtype=np.float64))
                    sums.append(bias + (total / max(1, len(x)) ** 0.5 if by_length else total))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))), pa.float64())

    return df.withColumn(out, score(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` texts of each label 0 and 1, chosen by a hash of the id; columns (text, label).

    ``docs`` has doc_id and text, ``labels`` doc_id and the label column. Rows
    without a label are left out, and so is an id with both labels.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most")).where("label = _most").drop("_most")
    order = [F.xxhash64(F.lit(17), "doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(per_class).unionByName(known.where("label = 0").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
