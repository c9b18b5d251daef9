"""Hard negatives against a comparison of all vectors.  All vectors are made up."""

import random

import pytest
from pyspark.sql import functions as F

from viewstats.llm import hard_negatives, jobs

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank string"


def mined_by_hand(vectors, anchors, positives, negatives, percent):
    """``vectors``: id to (label, components)."""
    found = set()
    for anchor in anchors:
        label, own = vectors[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i, same == label) for i, (same, v) in vectors.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:positives]:
            inside = [(-s, i) for s, i, same in ranked if not same and percent * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return found


@pytest.mark.parametrize("bucket_rows, anchor_rows", [(10_000, 10_000), (100, 7)])
def test_negatives_equal_a_comparison_of_all(spark, monkeypatch, bucket_rows, anchor_rows):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(hard_negatives, "WARM_UP", 6)
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.gauss(0, 1) * (1 + i % 5) for _ in range(6)], "clash") for i in range(600)]
    rows += [(700 + i, i % 2, rows[20][2], "copy") for i in range(60)] + [(800, 1, [0.0] * 6, "zero"), (801, 0, [1.0], "short")]
    odd = [(900, None, [1.0] * 6, None), (901, 1, None, None), (902, 1, [float("nan")] * 6, None), (903, 1, [None] * 6, None), (904, 1, [float("inf")] * 6, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    whole = {i: (label, [int(x * 16 // 1) for x in v] + [0] * (6 - len(v))) for i, label, v, _ in rows}
    vectors = hard_negatives.whole_vectors(table.unionAll(table.limit(50)), F.col("embedding"), scale=16)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0, positives=4, negatives=3, least_percent=70)
    expected = mined_by_hand(whole, [i for i in whole if i % 20 == 0], 4, 3, 70)
    assert {tuple(r) for r in found.collect()} == expected


def test_odd_and_empty_tables(spark, odd_tables):
    assert jobs.mine_hard_negatives(spark, odd_tables).columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    nothing = hard_negatives.whole_vectors(spark.createDataFrame([], SCHEMA), F.col("embedding"), scale=16)
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") % 20 == 0).count() == 0
