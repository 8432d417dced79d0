"""Score toxicity, learning from confirmed toxic texts and texts that nobody has looked at.

Unlabelled texts hold some toxic ones too. The risk of calling text toxic is
therefore estimated as the unlabelled texts' risk less the share that toxic
texts (a known part of all, the class prior) have in it, and kept from falling
below zero, where a model would only be fitting its sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.llm.features import DIMENSIONS, sample_features, with_linear_score, word_stems

TOXIC_TEXTS = 8000
UNLABELLED_TEXTS = 16000


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def telling_features(rows: list[np.ndarray], toxic: np.ndarray, least: int = 4, deviations: float = 5.0) -> np.ndarray:
    """Features in ``least`` toxic texts or more, and more frequent there than in unlabelled ones by so many standard deviations."""
    share = []
    for kind in (1, 0):
        own = [x for x, y in zip(rows, toxic, strict=True) if y == kind]
        share.append((np.bincount(np.concatenate(own), minlength=DIMENSIONS) if own else np.zeros(DIMENSIONS), max(1, len(own))))
    (a, n), (b, m) = share
    both = (a + b + 1) / (n + m + 1)
    return np.flatnonzero((a >= least) & (a / n - b / m >= deviations * np.sqrt(both * (1 - np.minimum(both, 1)) * (1 / n + 1 / m))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, prior: float, epochs: int = 400, batches: int = 1, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Minimise the non-negative risk with a logistic loss by Adam. Large batches keep the estimate from falling below zero by chance.

    ``toxic`` is 1 for confirmed texts and 0 for unlabelled ones. Without
    either kind nothing can be learnt, and every text scores near 0.
    """
    chosen = telling_features(rows, toxic)
    if not len(chosen) or toxic.all():
        return ToxicityModel(np.zeros(DIMENSIONS), -5.0)
    place = np.full(DIMENSIONS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = [p[p >= 0] for p in (place[x] for x in rows)]
    draw = np.random.default_rng(seed)
    w, mean, square, step = np.zeros(len(chosen) + 1), 0.0, 0.0, 0
    groups = [np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)]

    def slopes(ids: np.ndarray, sign: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss of calling these texts toxic (sign 1) or clean (-1), and its gradient."""
        sizes = np.array([len(kept[i]) for i in ids])
        flat = np.concatenate([kept[i] for i in ids])
        owner = np.repeat(np.arange(len(ids)), sizes)
        z = sign * (np.bincount(owner, w[flat], minlength=len(ids)) + w[-1])
        pull = -sign / (1 + np.exp(np.clip(z, -500, 500))) / len(ids)
        return float(np.logaddexp(0, -z).mean()), np.append(np.bincount(flat, pull[owner], minlength=len(chosen)), pull.sum())

    for _ in range(epochs):
        parts = [np.array_split(draw.permutation(g), min(batches, len(g))) for g in groups]
        for k in range(batches):
            known, rest = parts[0][k % len(parts[0])], parts[1][k % len(parts[1])]
            _, up = slopes(known, 1.0)
            known_clean, known_down = slopes(known, -1.0)
            rest_clean, rest_down = slopes(rest, -1.0)
            if rest_clean - prior * known_clean >= 0:
                gradient = prior * up + rest_down - prior * known_down
            else:  # the estimate fell below zero: step back from it
                gradient = prior * known_down - rest_down
            gradient = gradient + decay * np.append(w[:-1], 0)
            step += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(DIMENSIONS)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None, toxic_texts: int = TOXIC_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS) -> ToxicityModel:
    """Fit on bounded samples: confirmed toxic texts, and texts of ``docs`` taken without regard to labels.

    ``prior`` is the share of toxic texts among all; left out, it is the share
    among labelled ones.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if prior is None:
        prior = min(0.5, max(0.001, known.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0))
    order = [F.xxhash64(F.lit(17), "doc_id"), F.col("doc_id")]
    toxic = known.where(F.col(label) == 1).select("doc_id").distinct().orderBy(*order).limit(toxic_texts)
    other = docs.where("doc_id is not null").select("doc_id").orderBy(*order).limit(unlabelled_texts)
    chosen = toxic.withColumn("label", F.lit(1)).unionByName(other.withColumn("label", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows, kinds = sample_features(texts, word_stems)
    return fit(rows, kinds, prior)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher for toxic text; a null or empty text gets the score of a text without features."""
    return with_linear_score(df, text, out, model.weights, model.bias, word_stems, by_length=False)
