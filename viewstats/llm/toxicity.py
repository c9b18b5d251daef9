"""Toxicity scores from a sparse linear model over hashed word features.

The features of a text are its words, pairs of neighbouring words, and pairs
with one word between them, each hashed to a number and counted once.  An
online logistic regression (FTRL-proximal) learns their weights: every
coordinate has its own learning rate, and the L1 penalty leaves all but a few
hundred weights at zero, so the model that is broadcast stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import labelled_sample, mix, tokens, word_hashes

# Letters of a word that stand for all its inflected forms.
STEM = 7


@dataclass(frozen=True)
class SparseModel:
    """Sorted feature numbers with their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: str | None) -> float:
        """The probability of label 1; a null text counts as empty."""
        total = self.bias
        if text and len(self.features):
            seen = hashed_features(text, self.bits)
            at = np.minimum(np.searchsorted(self.features, seen), len(self.features) - 1)
            hits = np.unique(at[self.features[at] == seen])
            total += float(self.weights[hits].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def hashed_features(text: str, bits: int) -> np.ndarray:
    """Feature numbers below ``2 ** bits`` of words, neighbours and skip-grams; repeats stay.

    Long words also count under their first letters, which inflected forms share.
    """
    found = tokens(text)
    words = word_hashes(found)
    stems = word_hashes([w[:STEM] for w in found if len(w) > STEM]) * np.uint64(7)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    skips = words[:-2] * np.uint64(5) + words[2:]
    return mix(np.concatenate([words, stems, pairs, skips])) >> np.uint64(64 - bits)


def train(texts: list[str], labels: list[int], bits: int = 24, epochs: int = 4, alpha: float = 3.0,
          beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> SparseModel:
    """FTRL-proximal over the texts in the given order, ``epochs`` times.

    With no texts the model scores everything 0.5.
    """
    rows = [np.unique(hashed_features(t, bits)).astype(np.int64) for t in texts]
    z, n = np.zeros(1 << bits, np.float32), np.zeros(1 << bits, np.float32)
    bias_z = bias_n = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        w = -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        w[np.abs(pull) <= l1] = 0
        return w

    def bias() -> float:
        return -bias_z * alpha / (beta + np.sqrt(bias_n))

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35))) - label
            square = error * error
            step = (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha
            z[at] += error - step * w
            n[at] += square
            step = (np.sqrt(bias_n + square) - np.sqrt(bias_n)) / alpha
            bias_z += error - step * bias()
            bias_n += square
    kept = np.flatnonzero(np.abs(z) > l1)
    return SparseModel(kept.astype(np.uint64), weights(kept).astype(np.float64), float(bias()), bits)


def fit(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic",
        max_rows: int = 12_000, max_chars: int = 20_000) -> SparseModel:
    """Train on a bounded sample of the labelled documents for which ``learn`` holds."""
    sample = labelled_sample(documents, labels, label, learn, max_rows, max_chars)
    return train(sample["text"].tolist(), sample["label"].tolist())


def toxicity_score(spark: SparkSession, model: SparseModel, text: Column) -> Column:
    """The model's score of every whole text, as a column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
