"""Near-duplicate documents: DartMinHash signatures, banded joins, exact checks.

A text is the multiset of its five-word shingles.  Darts are thrown at the
region of every shingle, whose area is the number of its occurrences; when a
dart lands depends on hashes only, so equal shingles receive equal darts in
every text.  For each coordinate of the signature the earliest dart
stays.  Two texts agree in a coordinate with a probability equal to their
weighted Jaccard similarity.  Texts that agree in a whole band of coordinates
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from .common import in_pieces, mix, saved, word_hashes
from .components import connected_components

SHINGLE = 5
BANDS, ROWS = 25, 5
# Coordinates of the signatures that tell which texts of a bucket are worth comparing, and the
# standard errors by which those of similar texts may agree less than expected.
LONG = 1024
MARGIN = 4.5
# Texts, and shingles of texts, that a task holds of one bucket at once, twice.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21
# Shingles of compared texts that a Python worker keeps, 8 bytes each.
KNOWN_SHINGLES = 1 << 22


def shingles(text: str) -> np.ndarray:
    """A hash for each run of five words in lower case; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    n = max(1, len(words) - SHINGLE + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return np.sort(mix(total))


def regions(elements: np.ndarray) -> np.ndarray:
    """One hash per unit of weight: the k-th occurrence of an element is a region of its own."""
    if not len(elements):
        return elements
    starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    nth = np.arange(len(elements)) - np.repeat(starts, np.diff(np.append(starts, len(elements))))
    return mix(elements + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def dart_minhash(regions: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, as hashes.

    In every unit of time each region is hit by one dart; when, and for which
    coordinate, follows from the hash of region and time.  Throwing ends when
    all coordinates are hit.  Several units are thrown at once for short texts.
    """
    signature = np.zeros(size, np.uint64)
    missing = np.ones(size, bool)
    at_once = max(1, 6 * size // len(regions))
    begin = 0
    while missing.any():
        units = np.arange(begin, begin + at_once, dtype=np.uint64)[:, None]
        darts = mix(regions + units * np.uint64(0xA0761D6478BD642F))
        times = darts * 2.0 ** -64 + (units - np.uint64(begin))
        if len(regions) > 12 * size:
            early = times < 12 * size / len(regions)
            if begin == 0 and len(np.unique(coordinates(darts[early], size))) == size:
                darts, times = darts[early], times[early]
        darts = darts.ravel()[np.argsort(-times.ravel())]
        at = coordinates(darts, size)
        earliest = np.zeros(size, np.uint64)
        earliest[at] = darts
        hit = np.zeros(size, bool)
        hit[at] = True
        new = hit & missing
        signature[new] = earliest[new]
        missing &= ~hit
        begin += at_once
    return signature


def coordinates(darts: np.ndarray, size: int) -> np.ndarray:
    return (mix(darts) % np.uint64(size)).astype(np.int64)


def band_keys(text: str | None) -> np.ndarray:
    """One hash per band of the signature; none for a text without words."""
    found = shingles(text or "")
    if not len(found):
        return np.empty(0, np.int64)
    rows = dart_minhash(regions(found), BANDS * ROWS).reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return total.view(np.int64)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all units of weight of two texts, as sorted ``regions``."""
    at = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    shared = int((b[at] == a).sum()) if len(b) else 0
    return shared / max(1, len(a) + len(b) - shared)


def text_bands(text: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([band_keys(t) for t in texts], dtype=object)

    return bands(text)


def text_details(text: Column) -> Column:
    """What texts with words are compared by inside a bucket, as bytes: the last byte of each
    coordinate of a long signature, the bands, and the sorted regions."""

    @F.pandas_udf("coordinates binary, bands binary, units binary")
    def details(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for some in in_pieces(texts):
                units = [regions(shingles(t)) for t in some]
                yield pd.DataFrame({
                    "coordinates": [dart_minhash(u, LONG).astype(np.uint8).tobytes() for u in units],
                    "bands": [band_keys(t).tobytes() for t in some],
                    "units": [np.sort(u).tobytes() for u in units]})

    return details(text)


def text_similarity(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, np.ndarray] = {}
        held = 0

        def seen(text: str) -> np.ndarray:
            nonlocal held
            if text not in known:
                found = regions(shingles(text))
                held += len(found)
                if held > KNOWN_SHINGLES:
                    known.clear()
                    held = len(found)
                known[text] = np.sort(found)
            return known[text]

        for left, right in batches:
            yield pd.Series([jaccard(seen(x), seen(y)) for x, y in zip(left, right)], dtype="float64")

    return similarity(a, b)


def spread_join(rows: DataFrame, table: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` joined with the one row that ``table`` has for their ``key``.

    A key of very many rows has its row of ``table`` copied, and its rows are
    dealt over many tasks by their column ``by``."""
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    parts = broadcast_if_small(saved(parts, "frequent-keys"))
    part = F.coalesce(F.pmod(F.xxhash64(by), "parts").cast("int"), F.lit(0)).alias("part")
    dealt = rows.join(parts, key, "left").select(*rows.columns, part)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    copied = table.join(parts, key, "left").select(*table.columns, copies)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, key, "part").join(copied, [key, "part"]).drop("part")


def text_node(text: Column) -> Column:
    """The identity of a text: 16 bytes that only equal texts share."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def least_agreement(size: int, similarity: float) -> float:
    """In how many of ``size`` coordinates similar texts agree at least."""
    return size * similarity - MARGIN * np.sqrt(size * similarity * (1 - similarity))


def links_between(rows: pa.Table, similarity: float) -> pa.Table:
    """Links ``a``, ``b`` between similar texts of one bucket, as few as connect all components that have any.

    ``rows`` are two blocks of the bucket, or one block with itself.  Texts of
    different components are compared if their signatures agree as often as
    those of similar texts do; a short part of the signatures is looked at
    first.  Two texts that share several bands are compared in the first."""
    own = rows["own"].to_numpy()
    component = pd.factorize(rows["component"].to_pandas())[0]
    whole = np.frombuffer(b"".join(rows["coordinates"].to_pylist()), np.uint8).reshape(len(rows), LONG)
    short = np.ascontiguousarray(whole[:, :LONG // 8])
    bands = np.frombuffer(b"".join(rows["bands"].to_pylist()), np.int64).reshape(len(rows), BANDS)
    earlier = bands[:, :int(np.argmax(bands[0] == rows["band"][0].as_py()))]
    units = [np.frombuffer(u.as_buffer(), np.uint64) for u in rows["units"]]
    one_block = rows["low"][0] == rows["high"][0]
    # The largest component is only looked at from outside.
    outside = component != np.bincount(component).argmax()
    later = np.arange(len(rows))
    links = []
    for i in np.flatnonzero(outside):
        likely = np.flatnonzero((component != component[i]) & (one_block | (own != own[i])) & (~outside | (later > i)))
        for part in (short, whole):
            likely = likely[(part[likely] == part[i]).sum(axis=1) >= least_agreement(part.shape[1], similarity)]
        for j in likely[~(earlier[likely] == earlier[i]).any(axis=1)]:
            if component[j] != component[i] and jaccard(units[i], units[j]) >= similarity:
                component[component == component[j]] = component[i]
                links.append((i, j))
    ends = np.array(links, int).reshape(-1, 2)
    return pa.table({end: rows["node"].take(pa.array(ends[:, k])) for k, end in enumerate("ab")})


def linked_texts(texts: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every text that is similar to a different one.

    ``texts`` has ``node`` and ``text``; repeated rows are welcome.  Texts that
    share a band of their signatures form a bucket.  Its texts are first
    compared with two leaders: the one that meets most others in all its
    buckets, which is the likely original of a group, and one drawn by lot.
    That connects most groups.  In buckets whose texts are not yet all
    connected, every text is then held against all those of other components.
    That happens within tasks, which return only the links that connect these.
    """
    bands = texts.select("node", F.explode(text_bands(F.col("text"))).alias("band")).distinct()
    bands = saved(bands, "duplicate-bands")
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(bands.join(sizes, "band"), "duplicate-buckets")
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    buckets = saved(shared.join(met, "node"), "duplicate-buckets")
    compared = texts.join(met.select("node"), "node", "left_semi").dropDuplicates(["node"])
    compared = saved(compared, "duplicate-texts")

    def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
        """The labels after the texts ``a`` and ``b`` of each link are connected."""
        for end in "ab":
            links = links.join(labels.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}")), end)
        joined = connected_components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("new"))
        return saved(labels.join(joined, "component", "left").select("node", F.coalesce("new", "component").alias("component")), "duplicate-labels")

    # The lot is the same in all buckets, so that a group has few leaders.
    central, drawn = (F.min(F.struct(order.alias("order"), "node"))["node"] for order in (-F.col("met"), F.xxhash64("node")))
    leaders = buckets.groupBy("band").agg(F.array(central, drawn).alias("leaders")).select("band", F.explode("leaders").alias("y"))
    alone = met.select("node", F.col("node").alias("component"))
    pairs = buckets.select("band", F.col("node").alias("x")).join(leaders, "band").where("x != y")
    pairs = saved(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "duplicate-pairs")
    for end, other in ("ab", "ba"):
        pairs = spread_join(pairs, compared.withColumnsRenamed({"node": end, "text": f"text_{end}"}), end, other)
    labels = connect(alone, pairs.where(text_similarity(F.col("text_a"), F.col("text_b")) >= similarity))

    members = buckets.join(labels, "node")
    open_buckets = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = members.where("size > 2").join(open_buckets.select("band"), "band")
    details = compared.join(left.select("node").distinct(), "node", "left_semi").select("node", text_details(F.col("text")).alias("d"))
    details = saved(details.select("node", "d.*"), "duplicate-details")
    weights = left.join(details.select("node", (F.length("units") / 8).alias("shingles")), "node").groupBy("band").agg(F.sum("shingles").alias("weight"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("weight") / BLOCK_SHINGLES)).cast("int")
    left = left.join(weights, "band").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(details, "node").select(
        "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "component", "coordinates", "bands", "units")
    links = left.groupBy("band", "low", "high").applyInArrow(lambda rows: links_between(rows, similarity), "a binary, b binary")
    return connect(labels, saved(links, "duplicate-links"))


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of every document: ``doc_id``, ``node`` (the identity of its text), ``class_id``, ``class_node``.

    Documents are in one class if a chain of texts connects them in which each
    is equal to the next or has a weighted Jaccard similarity of at least ``similarity``.
    ``class_id`` is the least document id of the class and ``class_node`` the
    text of that document.  Texts without words, null included, count as equal
    only to the very same text.  Repeated rows share a class.
    """
    rows = documents.select("doc_id", text_node(F.col("text")).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    labels = linked_texts(rows.select("node", "text"), similarity)
    ids = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    ids = ids.join(labels, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    ids = saved(ids, "duplicate-ids")
    first = F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "node"))
    classes = ids.groupBy("component").agg(first.alias("first")).select("component", F.col("first.first_id").alias("class_id"), F.col("first.node").alias("class_node"))
    found = ids.join(classes, "component").select("node", "class_id", "class_node")
    return spread_join(rows.select("doc_id", "node"), found, "node", "doc_id").select("doc_id", "node", "class_id", "class_node")


def keep_one_per_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class, with its own columns: the one with the least id.

    Of several rows with that id and text, one stays.
    """
    # Looked up by id and text: a text may have very many copies, but not under one id.
    kept = near_duplicate_classes(documents, similarity).select("class_id", "class_node").distinct().alias("kept")
    is_kept = F.col("d.doc_id").eqNullSafe(F.col("kept.class_id")) & (text_node(F.col("d.text")) == F.col("kept.class_node"))
    rows = documents.alias("d").join(kept, is_kept, "left_semi")
    order = Window.partitionBy("doc_id", text_node(F.col("text"))).orderBy(F.lit(1))
    name = "row_in_class" + "_" * max(map(len, documents.columns))
    return rows.withColumn(name, F.row_number().over(order)).where(F.col(name) == 1).drop(name)
