"""Score texts with a language model learned from the whole collection.

The model predicts each byte of a text from the bytes before it (prediction by
partial matching).  It looks for the longest known context; a byte that never
followed it is looked for in the next shorter context, at the price of an
escape, and bytes that the longer context would have offered are excluded
there.  Beside it stands a plain model of single words.

Both models rest on all counts over all training texts, made and summed on the
executors.  What is broadcast, the common words and byte runs, has a fixed
bound of ``entries`` each.  Rarer ones are looked up by a join, so the bound
changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_pieces, saved, word_hashes

# Bytes of context.  Fewer than eight, as a context and its next byte form one 64-bit number.
ORDER = 4
# Contexts with the same last bytes, this many, are kept together; all shorter contexts are few.
SHARED = 2
# Stands before the first and after the last byte of a text; no UTF-8 text has it.
EDGE = 0xFF
END_TOKEN = word_hashes(["\n"]).view(np.int64)[0]


def text_tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case and split at ASCII white space, and of its end."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split()).view(np.int64)
    return np.append(words, END_TOKEN)


def text_grams(text: str | None) -> np.ndarray:
    """For each byte of a text, and its end, the number formed by ``ORDER`` bytes before it and itself."""
    raw = np.frombuffer(bytes([EDGE]) * ORDER + (text or "").encode("utf-8", "replace") + bytes([EDGE]), np.uint8)
    n = len(raw) - ORDER
    grams = np.zeros(n, np.uint64)
    for i in range(ORDER + 1):
        grams = (grams << np.uint64(8)) | raw[i:i + n]
    return grams


def counted(documents: DataFrame, learn: Column) -> DataFrame:
    """Counts over all texts: ``kind`` (0 words, 1 bytes in context), ``entry``, ``n`` (in training texts), ``met`` (in all).

    Words that no training text holds are left out; bytes in context are all there.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learned, texts in batch.groupby("learn")["text"]:
                for kind, numbers in ((0, text_tokens), (1, text_grams)):
                    for piece in in_pieces(texts):
                        code, entry = pd.factorize(np.concatenate([numbers(t) for t in piece]))
                        met = np.bincount(code)
                        yield pd.DataFrame({"kind": kind, "entry": entry.view(np.int64), "n": met * int(learned), "met": met})

    rows = documents.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = rows.mapInPandas(count, "kind int, entry bigint, n bigint, met bigint")
    return parts.groupBy("kind", "entry").agg(F.sum("n").alias("n"), F.sum("met").alias("met")).where("kind = 1 or n > 0")


def known_contexts(grams: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers of ``length`` bytes of context and the next byte that occur in training, and how often."""
    grams, n = grams[n > 0], n[n > 0]
    keys, of = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
    return keys, np.bincount(of, n, len(keys))


def gram_scores(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``entry``, ``met`` and ``value``, the log10 probability of the last byte, for all bytes in context of ``counts``.

    A byte escapes only to contexts that end like its own.  So each group of
    contexts with the same last ``SHARED`` bytes needs no counts but its own and
    those of the shorter contexts, of which there are at most 256 ** ``SHARED``.
    """
    ending = F.col("entry").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("entry")
    ends = counts.groupBy(ending).agg(F.sum("n").alias("n")).toPandas()
    ends = ends["entry"].to_numpy(np.int64).view(np.uint64), ends["n"].to_numpy(float)
    shorter = spark.sparkContext.broadcast([known_contexts(*ends, k) for k in range(SHARED)])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        grams, n = rows["entry"].to_numpy().view(np.uint64), rows["n"].to_numpy(float)
        model = ByteModel(shorter.value + [known_contexts(grams, n, k) for k in range(SHARED, ORDER + 1)])
        return pd.DataFrame({"entry": rows["entry"], "met": rows["met"], "value": model.log10_probability(grams)})

    groups = max(64, counts.count() >> 17)
    context = F.shiftright("entry", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return counts.groupBy(F.pmod(F.xxhash64(context), F.lit(groups))).applyInPandas(score, "entry bigint, met bigint, value double")


def is_common(scores: DataFrame, entries: int) -> Column:
    """Whether a row of ``scores`` is among the most frequent, which are at most ``entries``.

    They end where they cover 99.9 % of all occurrences, as few lookups are left then.
    """
    digits = F.length(F.bin("met"))
    sizes = scores.groupBy(digits.alias("digits")).agg(F.count("*").alias("rows"), F.sum("met").alias("met")).orderBy(F.desc("digits")).collect()
    least, rows, left = 65, 0, sum(r.met for r in sizes)
    enough = left / 1000
    for r in sizes:
        rows += r.rows
        if rows > entries or left <= enough:
            break
        least, left = r.digits, left - r.met
    return digits >= least


class ByteModel:
    """Tables of known contexts, from none to the longest."""

    def __init__(self, known: list[tuple[np.ndarray, np.ndarray]]):
        """``known``: sorted numbers and their counts, for each length of context."""
        self.levels = []
        for k, (keys, n) in enumerate(known):
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(of, n, len(contexts)), np.bincount(of, minlength=len(contexts)).astype(float)
            gone = np.zeros((2, len(contexts)))
            if k and len(keys):
                low = self.levels[-1]
                i = np.searchsorted(low["keys"], keys & np.uint64((1 << 8 * k) - 1))
                gone = np.array([np.bincount(of, low["n"][i], len(contexts)), kinds])
            self.levels.append({"keys": keys, "n": n, "of": of, "contexts": contexts, "total": total, "kinds": kinds, "gone": gone})

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each number, given the bytes before it."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone = np.zeros((2, len(grams)))
        for k in range(ORDER, -1, -1):
            level = self.levels[k]
            keys = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            if not len(level["keys"]) or not len(left):
                continue
            at = np.minimum(np.searchsorted(level["keys"], keys), len(level["keys"]) - 1)
            hit = level["keys"][at] == keys
            of = level["of"][at[hit]]
            room = level["total"][of] + level["kinds"][of] - gone[:, hit].sum(axis=0)
            result[left[hit]] += np.log10(level["n"][at[hit]] / room)
            left, gone, keys = left[~hit], gone[:, ~hit], keys[~hit] >> np.uint64(8)
            of = np.minimum(np.searchsorted(level["contexts"], keys), len(level["contexts"]) - 1)
            known = level["contexts"][of] == keys
            total, kinds = level["total"][of] - gone[0], level["kinds"][of] - gone[1]
            escaped = known & (kinds > 0)
            result[left[escaped]] += np.log10(kinds[escaped] / (total + kinds)[escaped])
            gone = np.where(known, level["gone"][:, of], 0.0)
        result[left] -= np.log10(max(1, 256 - len(self.levels[0]["keys"])))
        return result


def look_up(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``known``, and where."""
    at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
    return known[at] == wanted if len(known) else np.zeros(len(wanted), bool), at


def score_texts(spark: SparkSession, documents: DataFrame, learn: Column, entries: int = 1 << 21) -> DataFrame:
    """Scores of every whole text under models learned from the rows for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability of the
    tokens, each count raised by one) and ``score`` (log10 probability of the
    bytes).  A null text counts as empty.  Repeated rows each get their score.
    With no training rows every token and byte is unseen.
    """
    counts = saved(counted(documents, learn), "language-counts")
    sums = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("size")).collect()}
    tokens, words = (sums[0].n, sums[0].size) if 0 in sums else (0, 0)
    base = float(np.log10(tokens + words + 1))

    common = counts.where((F.col("kind") == 0) & (F.col("n") * entries >= tokens)).select("entry", "n").toPandas().sort_values("entry")
    grams = saved(gram_scores(spark, counts.where("kind = 1")), "language-contexts")
    usual = is_common(grams, entries)
    near = grams.where(usual).select("entry", "value").toPandas().sort_values("entry")
    shared = spark.sparkContext.broadcast(
        (common["entry"].to_numpy(), common["n"].to_numpy(), near["entry"].to_numpy(np.int64).view(np.uint64), near["value"].to_numpy(float)))

    @F.pandas_udf("n_tokens bigint, n_known bigint, logs double, score double, words array<bigint>, grams array<bigint>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, n, runs, values = shared.value
        for texts in batches:
            rows = []
            for piece in in_pieces(texts):
                of_texts = [text_grams(t) for t in piece]
                code, distinct = pd.factorize(np.concatenate(of_texts))
                found, at = look_up(runs, distinct)
                value = np.zeros(len(distinct))
                value[found] = values[at[found]]
                ends = np.cumsum([len(g) for g in of_texts])
                for text, own_grams, codes in zip(piece, of_texts, np.split(code, ends[:-1])):
                    own = text_tokens(text)
                    hit, at = look_up(known, own)
                    rows.append((len(own), int(hit.sum()), float(np.log10(n[at[hit]] + 1.0).sum()), float(value[codes].sum()),
                                 own[~hit], own_grams[~found[codes]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "score", "words", "grams"])

    # A row of its own for each document (kind 2), and one for each of its rare words and byte runs.
    row = F.monotonically_increasing_id().alias("row")
    scored = documents.select(row, "doc_id", score(F.col("text")).alias("s"))

    def part(kind: int, entry: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), entry.alias("entry"))

    each = F.explode(F.concat(F.array(part(2, F.col("row"))), F.transform("s.words", lambda w: part(0, w)), F.transform("s.grams", lambda g: part(1, g))))
    parts = scored.select("row", "doc_id", "s.n_tokens", "s.n_known", "s.logs", "s.score", each.alias("part")).select(
        "row", "doc_id", "part.*", *[F.when(F.col("part.kind") == 2, F.col(c)).alias(c) for c in ("n_tokens", "n_known", "logs", "score")])
    rare = counts.where((F.col("kind") == 0) & (F.col("n") * entries < tokens)).select("kind", "entry", F.log10(F.col("n") + 1).alias("value"))
    rare = rare.unionAll(grams.where(~usual).select(F.lit(1).alias("kind"), "entry", "value"))

    def added(kind: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0))

    joined = parts.join(rare, ["kind", "entry"], "left").groupBy("row", "doc_id").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.count_if((F.col("kind") == 0) & F.col("value").isNotNull())).alias("n_known"),
        (F.max("logs") + added(0)).alias("logs"),
        (F.max("score") + added(1)).alias("score"))
    return joined.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), "score")
