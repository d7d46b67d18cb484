"""Clusters against plain k-means in whole numbers, on vectors made up here."""

import hashlib
import math
import random

from ledgerstar.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string, whole int, n int"


def plain(vectors, k, rounds):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(middles))

    for _ in range(rounds):
        groups = [[v for _, v in whole if near(v)[1] == i] for i in range(len(middles))]
        middles = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, middles, strict=True)]
    found = [(i, *reversed(near(v))) for i, v in whole]
    total = [sum(d for _, c, d in found if c == i) for i in range(len(middles))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles]
    return sorted((i, c, d, total[c], sum(total), sha[c]) for i, c, d in found)


def test_clusters_equal_plain_ones(spark):
    draw = random.Random(2)
    vectors = [(i, [draw.gauss(i % 3, 0.4) for _ in range(3)]) for i in range(300)]
    vectors = [(i, [float(f) for f in map(lambda x: round(x * 256) / 256, v)]) for i, v in vectors]
    vectors += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [1.0, math.nan, 2.0]), (304, [math.inf] * 3), (305, [1.0] * 4)]
    vectors += [vectors[0], vectors[0], *[(400 + i, [5.0, -5.0, 0.5]) for i in range(100)]]
    rows = [(i, v, "c", 1, 2) for i, v in vectors]
    for k, rounds in ((8, 10), (2, 1), (3, 0)):
        found = centroids.clustered(spark.createDataFrame(rows, VECTORS).repartition(5), k=k, rounds=rounds, components=3)
        assert sorted(tuple(r) for r in found.drop("centroid").collect()) == plain(vectors, k, rounds)


def test_few_vectors_and_none(spark):
    one = centroids.clustered(spark.createDataFrame([(7, [0.5, 1.5], "", 0, 0)], VECTORS), components=2)
    assert [tuple(r)[:5] for r in one.collect()] == [(7, 0, 0, 0, 0)]
    assert one.first()["centroid"] == [512, 1536]
    assert centroids.clustered(spark.createDataFrame([], VECTORS)).count() == 0
