"""Score text quality with naive Bayes support vectors.

N-gram indicators are scaled by the log-count ratio of the two classes; a
linear model with hinge loss is fitted over them by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rowcheck.llm.features import DIMENSIONS, labelled_sample, sample_features, style_ngrams, with_linear_score

TRAINING_TEXTS_PER_CLASS = 8000


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """log of how much more often each feature occurs among texts of label 1 than of label 0."""
    ratios = np.zeros(DIMENSIONS)
    for label, sign in ((1, 1), (0, -1)):
        own = [x for x, y in zip(rows, labels, strict=True) if y == label]
        counts = smoothing + np.bincount(np.concatenate(own), minlength=DIMENSIONS) if own else np.full(DIMENSIONS, smoothing)
        ratios += sign * np.log(counts / counts.sum())
    return ratios


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Minimise |w|^2 / 2 + cost * sum of hinge losses over the scaled indicators.

    Each step solves one text's dual variable exactly and updates w at once.
    With texts of one class only, or none, every text scores 0.5.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    ratios = log_count_ratios(rows, labels)
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[x] / max(1, len(x)) ** 0.5 for x in rows]
    norms = np.array([v @ v + 1 for v in values])
    costs = cost * np.where(signs > 0, len(signs) / (2 * (signs > 0).sum()), len(signs) / (2 * (signs < 0).sum()))
    w, bias, alpha = np.zeros(DIMENSIONS), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in draw.permutation(len(rows)):
            x, v, y = rows[i], values[i], signs[i]
            slope = y * (w[x] @ v + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), costs[i])
            if change := new - alpha[i]:
                alpha[i] = new
                w[x] += change * y * v
                bias += change * y
                moved = max(moved, abs(change))
        if moved < 1e-4:
            break
    return QualityModel(w * ratios, bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = TRAINING_TEXTS_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class. ``docs`` has doc_id and text."""
    return fit(*sample_features(labelled_sample(docs, labels, label, per_class), style_ngrams))


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher for better text; a null or empty text gets the score of a text without features."""
    return with_linear_score(df, text, out, model.weights, model.bias, style_ngrams, by_length=True)
