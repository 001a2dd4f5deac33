"""Clusters and nearest vectors against full searches in plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from candlewatch.llm import centroid_clusters, nearest_vectors


def _vectors(spark, rows: list, first_id: int = 0):
    listed = [(i, None if v is None else [None if x is None else float(x) for x in v], 7)
              for i, v in enumerate(rows, first_id)]
    return spark.createDataFrame(listed, "vec_id long, embedding array<double>, cluster int")


def _clusters(rows: dict[int, np.ndarray]) -> dict[int, tuple]:
    """The same clustering by a full search."""
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    x = np.floor(64 * np.array(list(rows.values()))).astype(np.int64)
    centroids = x[[list(rows).index(i) for i in ids]]
    for turn in range(4):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        best = distance.argmin(1)
        if turn < 3:
            centroids = np.array([x[best == k].sum(0) // (best == k).sum() if (best == k).any() else c
                                  for k, c in enumerate(centroids)])
    least = distance.min(1)
    return {i: (int(k), int(d), int(least[best == k].sum()), int(least.sum()),
                hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for i, k, d in zip(rows, best, least, strict=True)}


def test_clusters_equal_a_full_search(spark):
    draw = np.random.default_rng(4)
    rows = [*draw.standard_normal((300, 64)), *np.repeat(draw.standard_normal((2, 64)), 40, axis=0),
            *draw.integers(-2, 2, (60, 64)) / 64, np.full(64, 1e6), np.zeros(64)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] * 64, [*[0.5] * 63, float("nan")], [*[0.5] * 63, float("inf")]]
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256)
           for r in centroid_clusters.cluster_vectors(_vectors(spark, [*rows, *odd])).collect()}
    assert got == _clusters(dict(enumerate(rows)))


def test_few_or_no_vectors_have_few_or_no_clusters(spark):
    few = centroid_clusters.cluster_vectors(_vectors(spark, [[0.5] * 64, [0.5] * 64, [-1.0] * 64])).collect()
    assert [r.distance for r in few] == [0, 0, 0] and len({r.cluster for r in few}) == 2
    assert centroid_clusters.cluster_vectors(_vectors(spark, [None])).isEmpty()


def test_coefficients_keep_distances():
    x = np.random.default_rng(1).integers(-99, 99, (20, 64))
    turned = centroid_clusters.walsh_hadamard(x)
    assert ((turned**2).sum(1) == 64 * (x**2).sum(1)).all()
    assert (turned[:, 0] == x.sum(1)).all()
    assert (turned[:, 1] == x[:, :32].sum(1) - x[:, 32:].sum(1)).all()


def test_nearest_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERIES", 20)
    monkeypatch.setattr(nearest_vectors, "STEP", (8, 16))
    draw = np.random.default_rng(2)
    rows = [*draw.standard_normal((400, 24)), *np.repeat(draw.standard_normal((3, 24)), 30, axis=0),
            *1e6 * draw.standard_normal((20, 24)), *(1000 + 1e-6 * draw.standard_normal((40, 24)))]
    odd = [None, [], [0.0] * 24, [None] * 24, [*[1.0] * 23, float("nan")], [1.0] * 5, [2.0] * 5]
    found = nearest_vectors.nearest_vectors(_vectors(spark, [*rows, *odd]), F.col("vec_id") % 5 == 0, 10)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r["rank"], r.score))
    x, short = np.array(rows), len(rows) + 5
    assert set(got) == {*range(0, len(rows), 5), *(i for i in (short, short + 1) if i % 5 == 0)}
    for query in range(0, len(rows), 5):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(x)), distance)).tolist() if i != query][:10]
        assert got[query] == [(i, n, distance[i]) for n, i in enumerate(order, 1)]


def test_nearest_vectors_of_small_tables(spark):
    everyone = F.lit(True)
    pair = nearest_vectors.nearest_vectors(_vectors(spark, [[1.0, 2.0], [1.0, 4.0]]), everyone).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in pair) == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    assert nearest_vectors.nearest_vectors(_vectors(spark, [[1.0, 2.0]]), everyone).isEmpty()
    assert nearest_vectors.nearest_vectors(_vectors(spark, [None]), everyone).isEmpty()
