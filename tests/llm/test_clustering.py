"""Clusters against plain distances to every centroid."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from clinicshift.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, k, rounds, dimensions, steps):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    usable = [(i, v) for i, v, _ in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [(i, [math.floor(np.float32(x).astype(float) * steps) for x in v]) for i, v in usable]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (r[0] is None, sha(f"1:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in vectors]
    inertia = Counter()
    for _, distance, number in found:
        inertia[number] += distance
    names = [sha(",".join(map(str, c))) for c in centroids]
    return Counter((i, c, d, inertia[c], sum(inertia.values()), names[c]) for i, d, c in found)


@pytest.mark.parametrize("k,rounds", [(5, 3), (1, 1), (200, 2)])
def test_clusters_equal_brute_force(spark, k, rounds):
    draw = random.Random(3)
    # Made-up vectors on a coarse grid, so that ties and repeats are common, with unusable ones among them.
    rows = [(i, [draw.randint(-2, 2) / 4 for _ in range(3)], "x") for i in range(120)]
    rows += [(3, rows[3][1], "x"), (None, [0.5, 0.5, 0.5], None), (500, None, "x"), (501, [], "x"), (502, [0.1, 0.2], "x")]
    rows += [(503, [0.1, None, 0.2], "x"), (504, [0.1, float("nan"), 0.2], "x"), (505, [0.1, float("-inf"), 0.2], "x")]
    found = clustering.cluster(spark.createDataFrame(rows, SCHEMA), k, rounds, dimensions=3, steps=8).collect()
    assert Counter(map(tuple, found)) == expected(rows, k, rounds, 3, 8)


def test_no_usable_vectors(spark):
    assert clustering.cluster(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0


def test_a_tie_goes_to_the_smaller_number():
    centroids = np.array([[2, 0], [0, 0], [4, 0], [2, 0]])
    best, distance = clustering.nearest_centroids(np.array([[1, 0], [3, 5], [2, 0], [-1, 0]]), centroids)
    assert best.tolist() == [0, 0, 0, 1] and distance.tolist() == [1, 26, 0, 1]
