"""Tell the language of texts by averaged embeddings of hashed subwords.

A subword is a run of 2 to 4 bytes of a lower-case word, the edges of the word
included. Each is hashed to a row of an embedding table. A text is the mean of
its rows, and a linear softmax over that mean gives each language's
probability. Table and softmax are trained together by stochastic gradient
descent on a bounded sample: about ``LANGUAGE_TEXTS`` texts for each language,
fewer if there are many languages, so that there are about ``ALL_TEXTS``. Each
is learnt as ``PLACES`` places spread evenly over the whole text and as one
short stretch, so that short texts are known too. Every text is scored whole.

A fifth of the sample is kept from training. It sets the softmax's temperature,
so that scores are probabilities, and the score below which a prediction is not
accepted.

A null or empty text, or one without a letter, is ``UNKNOWN`` with score 0 and
not accepted, and so is every text if there was nothing to learn from. Rows
without an id are learnt from and scored like others, as are rows that repeat
one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.text_arrays import blocks, closed

UNKNOWN = "und"
ROW_BITS = 15
WIDTH = 16
SIZES = (2, 3, 4)
LANGUAGE_TEXTS = 2_000
ALL_TEXTS = 20_000
PLACES = 96
EPOCHS = 5
BATCH = 32
RATE = 0.5
ACCEPTED_ERRORS = 0.01

_LETTERS = np.zeros(256, np.uint32)  # 0 for what lies between words
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_NONE = 1 << ROW_BITS  # an extra row of zeros, for places without a subword


def subwords(data: np.ndarray) -> np.ndarray:
    """Table rows of the subwords that begin before each byte, one line for each size.

    ``data`` is lower-case text with a space after each text.
    """
    n, code = len(data), np.zeros(len(data), np.uint32)
    letters = np.zeros(n + max(SIZES), np.uint32)
    letters[1 : n + 1] = _LETTERS[data]
    inside = np.ones(n, bool)
    out = np.empty((len(SIZES), n), np.int32)
    for size in range(1, max(SIZES) + 1):
        last = letters[size - 1 : n + size - 1]
        code = code << np.uint32(8) | last
        if size in SIZES:
            whole = inside if size > 2 else code > 0
            row = (code * np.uint32(2654435761) + np.uint32(size << 29)) >> np.uint32(32 - ROW_BITS)
            out[SIZES.index(size)] = np.where(whole, row, _NONE)
        if size > 1:
            inside &= last > 0
    return out


def _lower(texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.utf8_lower(closed(texts))], ["text"])


def _examples(texts: pa.Array) -> Iterator[bytes]:
    """Each text as two lines of table rows: places all over it, and one short stretch."""
    for _, data, offsets in blocks(_lower(texts), "text"):
        rows = subwords(data)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            spread = np.linspace(a, b - 1, min(PLACES, b - a)).astype(np.int64)
            length = min(b - a, 4 + (b * 7919) % 40)
            start = a + (b * 104729) % (b - a - length + 1)
            lines = np.full((2, len(SIZES), PLACES), _NONE, np.int32)
            lines[0, :, : len(spread)] = rows[:, spread]
            lines[1, :, :length] = rows[:, start : start + length]
            yield lines.tobytes()


def _sample(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, and the examples of a bounded sample with the number of each one's language."""
    known = docs.where("lang IS NOT NULL").select("lang", "text")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row a language
    each = min(LANGUAGE_TEXTS, ALL_TEXTS // max(1, len(counts)))
    chosen = known.sampleBy("lang", {k: min(1.0, each / n) for k, n in counts.items()}, seed=11)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_examples(batch.column("text")), pa.binary())], ["lang", "example"])

    table = chosen.mapInArrow(extract, "lang string, example binary").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    order = np.random.default_rng(5).permutation(table.num_rows)
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()], np.int64)[order]
    rows = np.frombuffer(b"".join(table["example"].to_pylist()), np.int32).reshape(table.num_rows, 2, len(SIZES) * PLACES)[order]
    return languages, rows, labels


@dataclass
class LanguageModel:
    """``table`` has each row's part in the logit of each language; a text's logits are their mean and ``bias``."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def _fit(rows: np.ndarray, labels: np.ndarray, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and softmax by stochastic gradient descent; returns their product and the bias."""
    draw = np.random.default_rng(3)
    embedding = draw.uniform(-1, 1, (_NONE + 1, WIDTH)).astype(np.float32) / WIDTH
    embedding[_NONE] = 0
    softmax, bias = np.zeros((WIDTH, n_languages), np.float32), np.zeros(n_languages, np.float32)
    share = 1 / np.maximum(1, (rows != _NONE).sum(axis=1, keepdims=True)).astype(np.float32)
    steps, step = EPOCHS * -(-len(rows) // BATCH), 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(rows))
        for a in range(0, len(order), BATCH):
            some = order[a : a + BATCH]
            rate, step = RATE * (1 - step / steps), step + 1
            x = rows[some]
            mean = embedding[x].sum(axis=1) * share[some]
            error = _softmax(mean @ softmax + bias)
            error[np.arange(len(some)), labels[some]] -= 1
            back = (error @ softmax.T) * share[some]
            softmax -= rate * mean.T @ error
            bias -= rate * error.mean(axis=0)
            np.subtract.at(embedding, x.ravel(), np.repeat(rate * WIDTH * back, x.shape[1], axis=0))
            embedding[_NONE] = 0
    return embedding @ softmax, bias


def train(docs: DataFrame) -> LanguageModel:
    """Learn the languages of ``docs`` (text, lang); rows without a language are left out."""
    languages, rows, labels = _sample(docs)
    if not languages:
        return LanguageModel([], np.zeros((_NONE + 1, 0), np.float32), np.zeros(0, np.float32), 1.0)
    kept = max(1, len(rows) // 5) if len(rows) > 1 else 0
    table, bias = _fit(np.concatenate([rows[kept:, 0], rows[kept:, 1]]), np.tile(labels[kept:], 2), len(languages))
    # Temperature and least score, from texts that were not trained on.
    held, truth = (np.concatenate([rows[:kept, 0], rows[:kept, 1]]), np.tile(labels[:kept], 2)) if kept else (rows[:, 0], labels)
    logits = table[held].sum(axis=1) / np.maximum(1, (held != _NONE).sum(axis=1, keepdims=True)) + bias
    losses = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    warmth = min(losses, key=losses.get)
    scores = _softmax(logits / warmth)
    best = np.sort(scores.max(axis=1))[::-1]
    wrong = np.cumsum((scores.argmax(axis=1) != truth)[np.argsort(-scores.max(axis=1), kind="stable")])
    fine = np.flatnonzero(wrong <= ACCEPTED_ERRORS * np.arange(1, len(best) + 1))
    least = float(best[fine[-1]]) if len(fine) else 1.0
    return LanguageModel(languages, (table / warmth).astype(np.float32), (bias / warmth).astype(np.float32), least)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``, a struct of each text's language (lang), its probability (score) and whether that is accepted."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # one number a row and language

    @F.arrow_udf("lang string, score double, accepted boolean")
    def tell(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        tables = [np.ascontiguousarray(column) for column in model.table.T]
        names = pa.array(model.languages, pa.string())
        for column in columns:
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for part, data, offsets in blocks(_lower(column), "text"):
                rows = subwords(data)
                n = np.zeros(part.num_rows)
                logits = np.zeros((part.num_rows, len(tables)))
                for line in rows:
                    n += np.add.reduceat(line != _NONE, offsets[:-1], dtype=np.int64)  # no text is without its closing space
                    for k, weights in enumerate(tables):
                        logits[:, k] += np.add.reduceat(weights[line], offsets[:-1], dtype=np.float64)
                chance = _softmax(logits / np.maximum(n, 1)[:, None] + model.bias)
                best.append(chance.argmax(axis=1))
                score.append(chance.max(axis=1))
            best, score = np.concatenate(best), np.concatenate(score)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), pa.array(score >= model.least_score)], ["lang", "score", "accepted"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return df.withColumn(out, unknown)
    return df.withColumn(out, F.when(F.col(text).rlike(r"\p{L}"), tell(F.col(text))).otherwise(unknown))
