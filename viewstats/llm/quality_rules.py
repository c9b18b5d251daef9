"""Quality rules whose cutoffs come with a guarantee.

A document fails the base rule when it is very short or mostly repeats itself.
For the others, simple measures (symbols per word, repeated lines, ...) are
compared with cutoffs, which come in levels from lenient to strict.  Labelled documents decide which level each language
may use: an exact binomial test must show that its cutoffs together turn away at most a
small share of the good documents of that language.  The tests are corrected
for their number, so all languages keep the promise with the
stated confidence.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE, let, saved

SYMBOLS = "#*$%&|<>"

# Measures of a document, and the cutoff of each level.  A document is turned
# away if any measure exceeds its cutoff.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05),
    "repeated_words": (0.45, 0.45, 0.4, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15),
    "repeated_lines": (0.8, 0.8, 0.6, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "letters_per_word": (20.0, 20.0, 16.0, 16.0, 14.0, 14.0, 12.0, 11.0, 10.0),
}


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space.  Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that stands in the text twice or more.

    Windows are compared by a 64-bit hash: a sort brings equal ones together,
    and the places they cover are added up without counting a word twice.
    """

    def covered(windows: Column) -> Column:
        def same(at: Column) -> Column:
            return F.get(windows, at)["window"]

        twins = F.filter(windows, lambda w, i: F.coalesce(w["window"] == same(i + 1), F.lit(False))
                         | F.when(i > 0, w["window"] == same(i - 1)).otherwise(False))
        places = F.sort_array(F.transform(twins, lambda w: w["place"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def count(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(windows), covered))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(let(hashes, count))


def text_measures(text: Column) -> Column:
    """struct(n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words), all long."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    spaces = F.length(text) - F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    counts = let(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words")))
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return let(F.struct(counts.alias("w"), line_counts.alias("l")), lambda c: F.struct(
        c["w"]["n_words"].alias("n_words"),
        (F.length(text) - spaces).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        c["l"]["n_lines"].alias("n_lines"),
        c["l"]["n_dup_lines"].alias("n_dup_lines"),
        c["w"]["n_repeat_words"].alias("n_repeat_words")))


def base_failed(m: Column, min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Whether a document is too short or mostly repeats itself."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])


def ratios(m: Column) -> dict[str, Column]:
    """The measures that cutoffs apply to; 0 for a document without words."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / words,
        "repeated_words": m["n_repeat_words"] / words,
        "repeated_lines": m["n_dup_lines"] / lines,
        "letters_per_word": m["word_chars"] / words,
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` hits in ``n`` tries of chance ``p``, exactly."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", label: str = "quality",
                   max_rejected: float = 0.02, confidence: float = 0.95) -> dict[str, dict[str, float]]:
    """For each stratum the cutoffs of the strictest level that is proven safe.

    ``measured`` has ``doc_id``, the stratum, the struct ``measures`` and
    ``same_text``, which only copies of one text share; copies count once.  All
    cutoffs of a level together may turn away ``max_rejected`` of a stratum's
    good documents.  Levels are tested from lenient to strict and the first that
    fails ends the series, which needs no correction within a series; between
    the strata the error is divided evenly.
    A stratum with too few labelled documents gets no cutoffs.  Only one row of
    counts for each stratum that could pass comes to the driver.
    """
    good = (
        labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
        .agg(F.min(label).alias("label")).where("label = 1").select("doc_id")
    )
    rows = measured.join(good, "doc_id").where(~base_failed(F.col("measures"))).withColumn("stratum", F.col(stratum))
    rows = rows.groupBy("stratum", "same_text").agg(F.first("measures").alias("measures"))
    levels = list(zip(*CUTOFFS.values()))
    values = ratios(F.col("measures"))
    counts = [F.count_if(reduce(or_, [values[name] > cutoff for name, cutoff in zip(CUTOFFS, level)])).alias(f"rejected_{i}")
              for i, level in enumerate(levels)]
    least = math.log(1 - confidence) / math.log1p(-max_rejected)
    strata = rows.groupBy("stratum").agg(F.count("*").alias("n"), *counts).where(F.col("n") >= least).collect()
    error = (1 - confidence) / max(1, len(strata))
    chosen: dict[str, dict[str, float]] = {}
    for row in strata:
        for i, level in enumerate(levels):
            if binomial_tail(row[f"rejected_{i}"], row["n"], max_rejected) > error:
                break
            chosen[row["stratum"]] = dict(zip(CUTOFFS, level))
    return chosen


def over_cutoff(stratum: Column, m: Column, chosen: dict[str, dict[str, float]]) -> Column:
    """The first measure that exceeds its stratum's cutoff, or null."""
    broken = F.lit(None).cast("string")
    for key, cutoffs in chosen.items():
        for name, cutoff in reversed(cutoffs.items()):
            broken = F.when(stratum.eqNullSafe(F.lit(key)) & (ratios(m)[name] > cutoff), name).otherwise(broken)
    return broken


def apply_quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the stratum, ``measures``, ``base_failed``, ``broken_rule``, ``kept``.

    The measures are written once to the session's work folder and read
    twice, for the cutoffs and for the verdicts.  A null text has no words and
    fails the base rule.  Repeated rows each get their verdict.
    """
    measured = documents.select("doc_id", stratum, text_measures(F.col("text")).alias("measures"), F.xxhash64("text").alias("same_text"))
    measured = saved(measured, "quality-measures")
    chosen = choose_cutoffs(measured, labels, stratum, **options)
    return measured.withColumn("base_failed", base_failed(F.col("measures"))).withColumn(
        "broken_rule", F.when(~F.col("base_failed"), over_cutoff(F.col(stratum), F.col("measures"), chosen))
    ).withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull()).drop("same_text")
