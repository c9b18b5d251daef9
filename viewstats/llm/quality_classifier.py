"""A quality classifier that only compresses.

Two zstandard dictionaries are built from texts labelled good and bad.  A text
that resembles the good ones packs tighter with their dictionary than with the
other, and the difference of the two sizes, over the text's own size, is the
signal.  A logistic curve fitted on labelled texts outside the dictionaries
turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import labelled_sample

# Texts are packed in blocks of this many bytes, so that a long text keeps
# being compared with the dictionaries and not with its own beginning.
BLOCK_BYTES = 1024
# Dictionaries are made of pieces of this many bytes.
PIECE_BYTES = 128


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    curve: np.ndarray  # weight of the signal, and the constant

    def __getstate__(self):
        return self.good, self.bad, self.curve

    def __setstate__(self, state):
        self.good, self.bad, self.curve = state

    def packers(self) -> list[zstandard.ZstdCompressor]:
        if not hasattr(self, "_packers"):
            self._packers = [packer(self.good), packer(self.bad)]
        return self._packers

    def score(self, text: str | None) -> float:
        """The probability of good quality; a null text counts as empty."""
        x = float(signals(text or "", self.packers()) @ self.curve)
        return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def packer(content: bytes) -> zstandard.ZstdCompressor:
    options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not content:
        return zstandard.ZstdCompressor(**options)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=words, **options)


def signals(text: str, packers: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """The difference of the packed sizes over the text's size, and 1."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return np.array([0.0, 1.0])
    blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    good, bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
    return np.array([(bad - good) / len(raw), 1.0])


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def train(texts: list[str], labels: list[int], dictionary_bytes: int = 1 << 19) -> CompressionModel:
    """Dictionaries from every second text of each class, the curve from the others.

    With no texts of one class, its dictionary is empty; the curve still fits.
    """
    blocks: dict[int, list[bytes]] = {0: [], 1: []}
    rest: list[tuple[str, int]] = []
    seen = {0: 0, 1: 0}
    for text, label in zip(texts, labels):
        if seen[label] % 2:
            rest.append((text, label))
        else:
            blocks[label].append(text.encode("utf-8", "replace"))
        seen[label] += 1
    good, bad = (b"\n".join(share(blocks[k], dictionary_bytes)) for k in (1, 0))
    model = CompressionModel(good, bad, np.zeros(2))
    if rest:
        x = np.array([signals(t, model.packers()) for t, _ in rest])
        model.curve = logistic_fit(x, np.array([label for _, label in rest], float))
    return model


def share(texts: list[bytes], room: int) -> list[bytes]:
    """Pieces from hashed places all over the texts, as many as ``room`` holds; all of them if they fit."""
    pieces = [text[i:i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]
    return sorted(pieces, key=xxhash.xxh3_64_intdigest)[: room // PIECE_BYTES]


def fit(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
        max_rows: int = 6_000, max_chars: int = 20_000) -> CompressionModel:
    """Train on a bounded sample of the labelled documents for which ``learn`` holds."""
    sample = labelled_sample(documents, labels, label, learn, max_rows, max_chars)
    return train(sample["text"].tolist(), sample["label"].tolist())


def quality_score(spark: SparkSession, model: CompressionModel, text: Column) -> Column:
    """The model's score of every whole text, as a column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
