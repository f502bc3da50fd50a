"""Clusters against plain k-means in Python integers, on vectors made up for the test."""

import hashlib
import math
import random
from collections import Counter

from seamline.llm.centroids import clusters_of

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance double"


def brute(rows, clusters, rounds, dimensions, scale=256, seed=""):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, d, n in found:
        inertia[n] += d
    return Counter((i, n, d, inertia[n], sum(inertia.values()), tuple(centroids[n])) for i, d, n in found)


def test_clusters_equal_brute_force(spark):
    pick = random.Random(8)
    rows = [(i, [pick.choice((-0.5, 0.0, 0.25, pick.gauss(0, 1))) for _ in range(5)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(90)] + rows[:20]  # one common vector, and repeated rows
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0] * 4 + [None]), (504, [math.nan] * 5), (505, [math.inf] * 5), (None, [3.0] * 5)]
    rows = [(i, None if v is None else [None if x is None else x if not math.isfinite(x) else round(x * 64) / 64 for x in v]) for i, v in rows]
    vectors = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(5)
    for clusters, rounds in ((7, 4), (1, 0)):
        found = clusters_of(vectors, clusters, rounds, dimensions=5, seed="2").collect()
        assert Counter((*r[:5], tuple(r[5])) for r in found) == brute(rows, clusters, rounds, 5, seed="2")


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5], "x", 0.5), (2, [0.5], "x", 0.5)], SCHEMA)
    assert {r["cluster"] for r in clusters_of(few, 40, 2, dimensions=1).collect()} == {0}
    assert clusters_of(few.limit(0), 40, 2, dimensions=1).count() == 0
