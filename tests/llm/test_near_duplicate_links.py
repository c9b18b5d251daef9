"""Near-duplicate classes of a hot group against a comparison of all pairs.  All texts are made up."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from viewstats.llm import near_duplicates


def units(text):
    """The five-word shingles of a text, each with its occurrence number."""
    words, seen, found = text.lower().split(), {}, set()
    for i in range(len(words) - 4):
        shingle = tuple(words[i:i + 5])
        seen[shingle] = seen.get(shingle, 0) + 1
        found.add((shingle, seen[shingle]))
    return found


def test_texts_of_one_template_keep_every_link(spark):
    # Changes are chosen so that most pairs lie just below the threshold and some just above.
    rng = random.Random(1)
    template = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = []
    for _ in range(150):
        words = list(template)
        for _ in range(rng.choice([4, 8, 9])):
            words[rng.randrange(400)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [units(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared >= 0.8 * (len(sets[i]) + len(sets[j]) - shared):
            low, high = sorted((top(i), top(j)))
            parent[high] = low
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1000 + i, texts[0]) for i in range(50)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i: found[i] for i in range(len(texts))} == {i: top(i) for i in range(len(texts))}
    assert {found[1000 + i] for i in range(50)} == {0}


def test_a_bucket_returns_only_links_that_connect_it():
    rng = random.Random(2)
    template = [f"w{i}" for i in range(400)]
    texts = []
    for changed in [1] * 30 + [200] * 2:
        words = list(template)
        for i in rng.sample(range(400), changed):
            words[i] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    bands = [near_duplicates.band_keys(t) for t in texts]
    for keys in bands:
        keys[0] = 7  # the band that makes them a bucket
    units = [near_duplicates.regions(near_duplicates.shingles(t)) for t in texts]
    n = len(texts)
    rows = pa.table({
        "band": [7] * n, "low": [0] * n, "high": [0] * n, "own": [0] * n,
        "node": [bytes([i]) for i in range(n)], "component": [bytes([i]) for i in range(n)],
        "coordinates": [near_duplicates.dart_minhash(u, near_duplicates.LONG).astype(np.uint8).tobytes() for u in units],
        "bands": [keys.tobytes() for keys in bands], "units": [np.sort(u).tobytes() for u in units]})
    links = near_duplicates.links_between(rows, 0.8)
    assert len(links) == 29
    assert {x[0] for end in "ab" for x in links[end].to_pylist()} == set(range(30))
