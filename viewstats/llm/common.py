"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

# White space that separates words, as a character class for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_PUNCTUATION = string.punctuation + "…«»“”„‘’¿¡–—"


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of an id: CRC-32 of its text, modulo ``folds``.  A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later steps start from the files, whichever executors are lost, and Spark
    knows the size of the result.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_pieces(texts: pd.Series, room: int = 1 << 21) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``room`` characters; a longer text makes its own."""
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text or "")
        if size >= room:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def tokens(text: str) -> list[str]:
    """The lower-case words of ``text`` without punctuation around them."""
    words = [w.strip(_PUNCTUATION) for w in text.lower().split()]
    return [w for w in words if w]


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column,
                    max_rows: int, max_chars: int) -> pd.DataFrame:
    """A bounded sample of labelled texts on the driver: columns ``text`` and ``label``.

    Takes up to ``max_rows`` ids of ``labels`` for which ``learn`` (a condition
    on ``doc_id``) holds, in the order of their hash, and the texts of up to
    ``max_chars`` characters that carry them.  Ids that are null or labelled
    both ways, null labels and null texts are left out.
    """
    ids = (
        labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    return (
        documents.select("doc_id", "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(ids), "doc_id")
        .select("doc_id", "text", "label")
        .distinct()
        .limit(2 * max_rows)
        .toPandas()
        .sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]
    )
