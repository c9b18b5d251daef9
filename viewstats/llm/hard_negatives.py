"""Hard negatives: vectors of another label that an anchor takes for one of its own.

Vectors are sorted by length and cut into buckets.  A bucket holds, for each
coordinate, its vectors sorted by their value there.  For an anchor and a
least score, the lengths and the anchor's value in a coordinate leave only a
range of values in which a vector can still reach that score.  The ranges of
the anchor's largest coordinates are looked up in the sorted lists, and only
vectors inside all of them are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

BUCKET_ROWS = 1 << 13
ANCHOR_ROWS = 1 << 14
FOCUS = 3
WARM_UP = 256


class Bucket:
    """Vectors of similar length with their sorted coordinate lists."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = matrix(table)
        self.length = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of one coordinate, ascending, and whose they are."""
        if coordinate not in self.lists:
            values = self.vectors[:, coordinate]
            order = np.argsort(values)
            self.lists[coordinate] = values[order], order
        return self.lists[coordinate]

    def within_reach(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The vectors that may score ``least`` or more with the anchor."""
        length = np.sqrt((anchor.astype(float) ** 2).sum())
        if not length * self.length:
            return np.arange(len(self.ids)) if least <= 0 else np.empty(0, int)
        cosine = least / (length * self.length)
        if cosine > 1 + 1e-9:
            return np.empty(0, int)
        # An angle to the anchor of at most ``apart`` bounds the angle to each axis.
        apart = np.arccos(np.clip(cosine, -1, 1))
        inside = np.zeros(len(self.ids), np.uint8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for coordinate in focus:
            angle = np.arccos(np.clip(anchor[coordinate] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + apart)), np.cos(max(0.0, angle - apart))
            values, order = self.sorted_list(coordinate)
            room = 1e-6 * self.length
            inside[order[np.searchsorted(values, low * self.length - room):np.searchsorted(values, high * self.length + room, "right")]] += 1
        return np.flatnonzero(inside == len(focus))

    def scored(self, rows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows from the highest score down, ties by id, and their scores."""
        scores = self.vectors[rows] @ anchor
        order = np.lexsort((self.ids[rows], -scores))
        return rows[order], scores[order]


def matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1) if len(table) else np.zeros((0, 0), np.int64)


def nearest_of_label(vectors: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    """The ``count`` best of each anchor's label in one bucket: anchor_id, positive_id, positive_score."""
    bucket, found = Bucket(vectors), []
    of_label = {label: np.flatnonzero(bucket.labels == label) for label in np.unique(bucket.labels)}
    for anchor_id, label, anchor in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors)):
        own = of_label.get(label, np.empty(0, int))
        own = own[bucket.ids[own] != anchor_id]
        rows, scores = bucket.scored(own[:WARM_UP], anchor)
        if len(own) > WARM_UP:
            rows = bucket.within_reach(anchor, scores[count - 1] if len(scores) >= count else -np.inf)
            rows, scores = bucket.scored(rows[(bucket.labels[rows] == label) & (bucket.ids[rows] != anchor_id)], anchor)
        found += zip([anchor_id] * count, bucket.ids[rows[:count]].tolist(), scores[:count].tolist())
    return as_table(found, ["anchor_id", "positive_id", "positive_score"])


def nearest_below(vectors: pa.Table, anchors: pa.Table, count: int, least_percent: int) -> pa.Table:
    """For each anchor and positive, the ``count`` best of other labels in one bucket that score between
    ``least_percent`` of the positive's score and all of it."""
    bucket, found = Bucket(vectors), []
    for anchor_id, label, positives, anchor in zip(*[anchors[c].to_pylist() for c in ("vec_id", "label", "positives")], matrix(anchors)):
        rows = bucket.within_reach(anchor, least_percent * min(p["score"] for p in positives) / 100)
        rows, scores = bucket.scored(rows[bucket.labels[rows] != label], anchor)
        for positive in positives:
            # Scores fall, so those in range stand together.
            begin = np.searchsorted(-scores, -positive["score"])
            end = min(begin + count, np.searchsorted(-100 * scores, -least_percent * positive["score"], "right"))
            found += [(anchor_id, positive["id"], positive["score"], int(bucket.ids[r]), int(s)) for r, s in zip(rows[begin:end], scores[begin:end])]
    return as_table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def whole_vectors(vectors: DataFrame, vector: Column, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with whole components, ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, are left out.  Shorter vectors are filled up with zeros."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & usable).select("vec_id", "label", whole.alias("vector"))
    size = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector"))))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (as from ``whole_vectors``); a score is the inner
    product with the anchor, and ties go to the lesser id.  An anchor's positives are the best others of its
    label.  For each, the best vectors of other labels follow that score at most as much as the positive and
    at least ``least_percent`` of it.  Repeated rows count once.

    Anchors meet all rows in blocks: each bucket of rows goes with each block of anchors to one task.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector").distinct()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    rows = saved(rows.withColumn("length", length), "vectors")
    buckets, blocks = (max(1, -(-n // size)) for n, size in ((rows.count(), BUCKET_ROWS), (rows.where(is_anchor).count(), ANCHOR_ROWS)))
    rows = rows.repartitionByRange(buckets, F.col("length").desc(), "vec_id").select("vec_id", "label", "vector", F.spark_partition_id().alias("bucket"))
    rows = saved(rows, "vector-buckets")
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def against_all(anchors: DataFrame, search, schema: str) -> DataFrame:
        dealt_rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        dealt_anchors = anchors.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        return dealt_rows.groupBy("bucket", "block").cogroup(dealt_anchors.groupBy("bucket", "block")).applyInArrow(search, schema)

    def best(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= count)

    near = against_all(anchors, lambda v, a: nearest_of_label(v, a, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    # No vector lies between parts of a negative score.
    near = best(near, ["anchor_id"], "positive", positives).where("positive_score >= 0")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asking = saved(anchors.join(near, "vec_id"), "vector-anchors")
    found = against_all(asking, lambda v, a: nearest_below(v, a, negatives, least_percent),
                        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
