"""Integer k-means with a progressive search in Walsh-Hadamard coefficients.

Vectors and centroids are integers. Their Walsh-Hadamard transform is exact and keeps
distances up to a factor, so squared coefficient differences add up to the squared
distance. They are added from coarse to fine coefficients. The centroid that leads after
the coarsest ones is measured in full, and a centroid whose sum is already larger than
that can't win any more. The others go on to the last coefficient, so distances and ties
come out as in a full search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import keep

SIZE = 64
CLUSTERS = 16
ROUNDS = 3
#: What components are multiplied by before they are rounded down.
SCALE = 64
#: Components below this size have distances that fit in 64 bits.
LIMIT = 2.0**21
#: Coefficients after which centroids are eliminated, coarse to fine.
STEPS = (8, 16, 32, 64)
#: Vectors that are searched at a time.
ROWS = 4096


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """Coefficients of each row (a power of two long), those with few sign changes first."""
    n = x.shape[1]
    out, width = x, 1
    while width < n:
        pairs = out.reshape(len(x), -1, 2, width)
        out = np.concatenate([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        width *= 2
        out = out.reshape(len(x), n)
    # Row k of the transform matrix has a sign (-1)^(bits that k and the column share).
    shared = np.arange(n)[:, None] & np.arange(n)
    signs = sum((shared >> b) & 1 for b in range(max(1, n.bit_length() - 1))) % 2
    return out[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1), kind="stable")]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row and the squared distance; ties go to the smaller number."""
    # Products of larger numbers need more than 64 bits.
    kind = object if max(abs(x).max(initial=0), abs(centroids).max(initial=0)) >= 1 << 24 else np.int64
    x, of = walsh_hadamard(x.astype(kind)), walsh_hadamard(centroids.astype(kind))
    sums = ((x[:, None, :STEPS[0]] - of[:, :STEPS[0]]) ** 2).sum(2)
    leader = sums.argmin(1)
    least = ((x - of[leader]) ** 2).sum(1)
    alive = (sums <= least[:, None]).astype(bool)
    for begin, end in zip(STEPS, STEPS[1:], strict=False):
        row, k = np.nonzero(alive)
        sums[row, k] += ((x[row, begin:end] - of[k, begin:end]) ** 2).sum(1)
        alive &= (sums <= least[:, None]).astype(bool)
    # Only finished sums are left; the eliminated ones must not win.
    sums[~alive] = sums.max(initial=0) + 1
    best = sums.argmin(1)
    return best, sums[np.arange(len(x)), best] // x.shape[1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in whole numbers, of the vectors that take part."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == SIZE) & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(LIMIT)), F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * SCALE)).alias("x"))


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down, or as before without any.

    Each task adds up its own vectors, so at most a row per centroid leaves it.
    """
    def run(batches):
        sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = _matrix(batch.column("x").slice(start, ROWS))
                cluster, _ = nearest(x, centroids)
                for k in np.unique(cluster).tolist():
                    own = x[cluster == k]
                    sums[k] += own.sum(0)
                    counts[k] += len(own)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some, SIZE)), pa.array(np.tile(np.arange(SIZE), len(some))),
             pa.array(sums[some].ravel().tolist(), pa.int64()), pa.array(np.repeat(counts[some], SIZE))],
            ["cluster", "place", "total", "n"])

    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in (table.select("x").mapInArrow(run, "cluster long, place long, total long, n long")
                .groupBy("cluster", "place").agg(exact, F.sum("n").alias("n")).collect()):
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
                    ) -> DataFrame:
    """Group ``vectors`` (``vec_id, embedding``) around ``clusters`` centroids.

    Vectors of another size than ``SIZE``, and those with a null, non-finite or huge
    component (``LIMIT``), are left out; other columns are ignored. The first centroids are
    vectors drawn by a hash of seed and id; equal ones may be drawn, and a table of fewer
    vectors has fewer centroids. Returns ``vec_id, cluster, distance`` (squared, in scaled
    components), ``cluster_inertia, inertia`` (distances summed over the cluster and over
    all), ``centroid`` and ``centroid_sha256``; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    table = keep(scaled_vectors(vectors), "scaled-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.orderBy(drawn, "x").limit(clusters).select("x").collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(table, centroids)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                cluster, distance = nearest(_matrix(part.column("x")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance.tolist(), pa.int64())],
                    ["vec_id", "cluster", "distance"])

    assigned = keep(table.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    found = [(k, sums.get(k, 0), sum(sums.values()), row,
              hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for k, row in enumerate(centroids.tolist())]
    about = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, "
                                         "centroid array<long>, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
