"""Vector clusters against a plain version in exact whole numbers."""

import hashlib
import math
import random

import pytest

from genowatch.llm.vector_clusters import cluster_vectors


def brute_force(rows, size, count, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:count]]
    for step in range(rounds + 1):
        nearest = [min(range(len(centroids)), key=lambda k, v=v: (distance(v, centroids[k]), k)) for _, v in kept]
        if step < rounds:
            for k in set(nearest):
                own = [v for (_, v), c in zip(kept, nearest, strict=True) if c == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, c, distance(v, centroids[c])) for (i, v), c in zip(kept, nearest, strict=True)]
    sums = {c: sum(d for _, k, d in found if k == c) for _, c, _ in found}
    return sorted((i, c, d, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


@pytest.mark.parametrize("size", [4, 7])
def test_clusters_equal_brute_force(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(size)]) for i in range(300)]
    rows += [(300 + i, list(rows[0][1])) for i in range(150)] + [(500, [1e6] * size), (501, [-3.0] * size)]
    odd = [(900, None), (901, []), (902, [1.0] * (size + 1)), (903, [None] + [1.0] * (size - 1)), (904, [math.nan] * size), (905, [math.inf] * size)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assert sorted(map(tuple, cluster_vectors(table, size=size, centroids=6).collect())) == brute_force(rows + odd, size, 6)


def test_few_or_no_vectors(spark):
    def clusters(rows):
        return sorted(map(tuple, cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), size=2).collect()))

    assert clusters([]) == clusters([(1, None)]) == []
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-1.0, 0.0])]
    assert clusters(rows) == brute_force(rows, 2, 16)
    assert [r[3:5] for r in clusters([(k, [1e30 * (-1) ** k, 0.0]) for k in range(40)])] == [(0, 0)] * 40
