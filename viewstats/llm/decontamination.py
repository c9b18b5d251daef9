"""Find passages of a benchmark in training documents, even if some words were changed.

Spaced seeds are fixed masks over eight neighbouring words, of which two are
ignored.  The seeds of all benchmark items are hashed into a table; a document
word run with the same hash is a hit, whatever stands at the ignored places.
Around each hit the document and the item are laid side by side and compared
word by word, and the overlap counts if it is long and mostly equal.

A bit map of fixed size tells which word runs of a document may be in the
table, so that only those, and only the documents that have any, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from .common import mix, saved, tokens, word_hashes

# 1: the word counts, 0: it is ignored.
MASKS = ("11011011", "11101101", "10111011")
SPAN = len(MASKS[0])
# Items from this length on that are too short for a mask are looked for word by word.
SHORTEST = 5

SEEDS = "array<struct<seed:bigint,place:int>>"
# Bits of one value of bitmap_construct_agg.
BITMAP = 1 << 15


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each run of words under one mask."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(total)


def item_masks(n_words: int) -> tuple[str, ...]:
    """The masks for an item: all its words if it is short, none if it is an ordinary phrase."""
    return MASKS if n_words >= SPAN else ("1" * n_words,) if n_words >= SHORTEST else ()


def best_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int, int]:
    """The longest stretch from one equal word to another in which the share of equal words is at least ``similarity``.

    Returns its start, length and equal words.
    """
    places = np.flatnonzero(equal)
    if not len(places):
        return 0, 0, 0
    # Equal words beyond the share asked for, up to the start and the end of each equal word.
    before = np.arange(len(places)) - similarity * places
    after = before + 1 - similarity
    first = np.searchsorted(-np.minimum.accumulate(before), -after - 1e-9)
    length = places + 1 - places[first]
    last = int(np.argmax(length))
    return int(places[first[last]]), int(length[last]), int(last + 1 - first[last])


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each distinct item once: ``item`` (a number), ``item_id``, ``n``, its hashed ``words`` and its ``seeds``."""

    @F.pandas_udf(f"struct<n:int,words:binary,seeds:{SEEDS}>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words in (word_hashes(tokens(text)) for text in texts):
                found = [{"seed": seed, "place": i} for m in item_masks(len(words)) for i, seed in enumerate(seeds(words, m).view(np.int64).tolist())]
                rows.append((len(words), words.tobytes(), found))
            yield pd.DataFrame(rows, columns=["n", "words", "seeds"])

    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    items = items.select("item_id", hashed("text").alias("hashed")).select(F.monotonically_increasing_id().alias("item"), "item_id", "hashed.*")
    return saved(items, "benchmark-items")


def seed_filter(table: DataFrame, bits: int) -> np.ndarray:
    """A map of ``bits`` bits, as bytes, with those set at which a seed of the table falls."""
    at = F.pmod(F.col("seed"), F.lit(bits)) + 1
    parts = table.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bitmap"))
    found = np.zeros((max(1, bits // BITMAP), BITMAP // 8), np.uint8)
    for row in parts.toLocalIterator():
        found[row.part - 1] = np.frombuffer(row.bitmap, np.uint8)
    return found.ravel()


def possible_hits(text: Column, masks: list[str], shared, bits: int) -> Column:
    """The seeds of every whole text that may be in the table, with their places."""

    @F.pandas_udf(SEEDS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value

        def of(text: str | None) -> list[dict]:
            words, found = word_hashes(tokens(text or "")), []
            for mask in masks:
                own = seeds(words, mask)
                low = own & np.uint64(bits - 1)
                at = np.flatnonzero(known[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                found += [{"seed": seed, "place": i} for seed, i in zip(own[at].view(np.int64).tolist(), at.tolist())]
            return found

        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype=object)

    return hits(text)


def cut_words(text: Column, places: Column) -> Column:
    """The hashed words of a text beside each item that may stand in it; ``places`` has ``item``, ``shift`` and ``n``."""

    @F.pandas_udf("array<struct<item:bigint,shift:int,beside:binary>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, wanted in batches:
            rows = []
            for text, at in zip(texts, wanted):
                words = word_hashes(tokens(text))
                rows.append([{"item": p["item"], "shift": p["shift"], "beside": words[max(0, p["shift"]):p["shift"] + p["n"]].tobytes()} for p in at])
            yield pd.Series(rows, dtype=object)

    return cut(text, places)


def overlaps(beside: Column, words: Column, shift: Column, min_words: int, similarity: float) -> Column:
    """The overlap of an item with the text beside it: struct(equal, before, words), where ``before`` is minus its start, as an array that is empty if it is too short."""

    @F.pandas_udf("array<struct<equal:int,before:int,words:int>>")
    def overlap(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for rows in batches:
            found = []
            for text, item, at in zip(*rows):
                text, item = np.frombuffer(text, np.uint64), np.frombuffer(item, np.uint64)
                skipped = max(0, -at)
                start, length, equal = best_overlap(text == item[skipped:skipped + len(text)], similarity)
                enough = length >= min(min_words, len(item) * similarity)
                found.append([{"equal": equal, "before": -(max(0, at) + start), "words": length}] if enough else [])
            yield pd.Series(found, dtype=object)

    return overlap(beside, words, shift)


def mark_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, min_words: int = 13,
                       similarity: float = 0.8, filter_bits: int = 1 << 27, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The documents with an array ``matches`` of struct(item_id, start, words, equal); a column of that name is replaced.

    ``start`` is the document word at which the overlap begins, ``words`` its
    length and ``equal`` the number of equal words in it.  An overlap counts
    from ``min_words`` words on, or from most of a shorter item.  Items of five
    to seven words must stand in the text as they are.  Items of
    fewer words are ordinary phrases and are not looked for; null
    and empty texts hold nothing.  Each row is judged by its own text, so
    repeated ids do not matter.

    A task holds the bit map of ``filter_bits`` bits (a power of two from 2^15 on), and
    the seeds or items only if they are at most ``broadcast_rows``; a larger
    benchmark is joined by shuffles.  The documents are written once to the
    session's work folder with their possible hits, and those without any are not moved again.
    """
    items = benchmark_items(benchmark)
    table = items.select("item", "n", F.explode("seeds").alias("at")).select("item", "n", "at.seed", F.col("at.place").alias("item_place"))
    short = [r.n for r in items.where(F.col("n").between(SHORTEST, SPAN - 1)).select("n").distinct().collect()]
    shared = spark.sparkContext.broadcast(seed_filter(table, filter_bits))
    hits = possible_hits(F.col("text"), [*MASKS, *("1" * n for n in sorted(short))], shared, filter_bits)
    rows = saved(documents.select(F.struct("*").alias("row"), hits.alias("hits"), F.monotonically_increasing_id().alias("number")), "benchmark-hits")
    hit = F.size("hits") > 0

    places = rows.where(hit).select("number", F.explode("hits").alias("at")).select("number", "at.seed", "at.place")
    places = places.join(broadcast_if_small(table, broadcast_rows), "seed").select("number", "item", "n", (F.col("place") - F.col("item_place")).alias("shift"))
    places = places.groupBy("number").agg(F.collect_set(F.struct("item", "shift", "n")).alias("places"))
    beside = rows.select("number", F.col("row.text").alias("text"), "hits").where(hit).join(places, "number")
    beside = beside.select("number", F.explode(cut_words(F.col("text"), F.col("places"))).alias("cut")).select("number", "cut.*")
    compared = beside.join(broadcast_if_small(items.select("item", "item_id", "words"), broadcast_rows // 10), "item")
    # Exploded, not filtered: Spark would compute the overlaps once more for a filter.
    found = F.explode(overlaps(F.col("beside"), F.col("words"), F.col("shift"), min_words, similarity))
    best = compared.select("number", "item", "item_id", found.alias("found")).groupBy("number", "item").agg(F.first("item_id").alias("item_id"), F.max("found").alias("found"))
    match = F.struct("item_id", (-F.col("found.before")).alias("start"), "found.words", "found.equal")
    matches = best.groupBy("number").agg(F.sort_array(F.collect_list(match)).alias("matches"))

    none = F.array().cast(matches.schema["matches"].dataType)
    marked = rows.where(hit).select("number", "row").join(matches, "number", "left").select("row", F.coalesce("matches", none).alias("matches"))
    marked = marked.unionAll(rows.where(~hit).select("row", none.alias("matches")))
    kept = [F.col("matches") if name == "matches" else F.col("row")[name].alias(name) for name in documents.columns]
    return marked.select(*kept, *([] if "matches" in documents.columns else ["matches"]))
