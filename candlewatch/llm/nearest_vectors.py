"""Nearest vectors by a block matrix join.

Queries are dealt into blocks and candidates into parts, and each block meets each part
in one tile, a group of bounded size. Inside a tile vectors are rounded to 8-bit codes.
Their products give every distance up to the rounding errors of the two vectors, which
are known, so most candidates are ruled out by bounds. Only the pairs left are measured
on the original vectors, in double precision. Each tile keeps a query's nearest ones, and
a heap per query merges what its tiles found. No neighbour can be missed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import keep

#: Most queries and candidates of a tile.
QUERIES = 16_384
CANDIDATES = 131_072
#: Queries and candidates whose products are in memory at a time.
STEP = (256, 4096)
#: Parts for each core, where the candidates would make fewer.
PARTS_PER_CORE = 3


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row, the size of their unit, and how far the row is from its codes."""
    unit = abs(x).max(1) / 127
    codes = np.rint(x / unit[:, None]).astype(np.int8)
    return codes, unit, np.sqrt(((x - codes * unit[:, None]) ** 2).sum(1))


def distance_bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible distance between all rows of two quantised sets."""
    # Sums of up to 1040 products of 8-bit numbers are exact as 32-bit floats.
    kind = np.float32 if a[0].shape[1] <= 1040 else np.float64
    left, right = a[0].astype(kind), b[0].astype(kind)
    products = (left @ right.T).astype(np.float64)
    a_norm, b_norm = (np.sqrt((codes.astype(np.float64) ** 2).sum(1)) * unit for codes, unit, _ in (a, b))
    products *= a[1][:, None]
    products *= -2 * b[1]
    products += a_norm[:, None] ** 2
    products += b_norm**2
    middle = np.sqrt(np.maximum(products, 0, out=products), out=products)
    # The second part covers the rounding of these very steps.
    error = (a[2] + 1e-7 * a_norm)[:, None] + (b[2] + 1e-7 * b_norm)
    return middle - error, middle + error


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
                    ) -> list[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query, as (query, candidate, distance)."""
    found = []
    with np.errstate(all="ignore"):
        coded = quantise(vectors)
        for first in range(0, len(queries), STEP[0]):
            own, own_ids = queries[first: first + STEP[0]], query_ids[first: first + STEP[0]]
            own_coded = quantise(own)
            heaps: list[list] = [[] for _ in own]
            reach = np.full(len(own), np.inf)
            for start in range(0, len(vectors), STEP[1]):
                part = slice(start, start + STEP[1])
                low, high = distance_bounds(own_coded, [x[part] for x in coded])
                other = own_ids[:, None] != ids[part]
                high[~other] = np.inf
                if high.shape[1] >= k:
                    reach = np.fmin(reach, np.partition(high, k - 1, axis=1)[:, k - 1])
                # Written so that pairs without a bound (a distance that overflows) stay.
                row, col = np.nonzero(other & ~(low > reach[:, None]))
                exact = np.sqrt(((own[row] - vectors[start + col]) ** 2).sum(1))
                ends = np.searchsorted(row, np.arange(len(own) + 1))
                for i in np.flatnonzero(np.diff(ends)).tolist():
                    mine = slice(ends[i], ends[i + 1])
                    new = zip(exact[mine].tolist(), ids[start + col[mine]].tolist(), strict=True)
                    heaps[i] = heapq.nsmallest(k, [*heaps[i], *new])
                    if len(heaps[i]) == k:
                        reach[i] = min(reach[i], heaps[i][-1][0])
            found += [(query, candidate, score) for query, heap in zip(own_ids.tolist(), heaps, strict=True)
                      for score, candidate in heap]
    return found


def _merge(k: int):
    """Merge the rows of each query, which stand next to each other, to its ``k`` nearest."""
    def run(batches):
        query, heap = None, []  # largest first, as negated (distance, candidate)

        def ranked():
            best = sorted((-score, -candidate) for score, candidate in heap)
            return pa.RecordBatch.from_arrays(
                [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
                 pa.array([c for _, c in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
                ["query_id", "rank", "vec_id", "score"])

        done: list[pa.RecordBatch] = []
        for batch in batches:
            for row_query, candidate, score in zip(*(batch.column(c).to_pylist() for c in
                                                     ("query_id", "vec_id", "score")), strict=True):
                if row_query != query:
                    if heap:
                        done.append(ranked())
                    query, heap = row_query, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -candidate))
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if heap:
            yield ranked()

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. All rows but
    those with the query's own id are candidates. Vectors that are null, zero or hold null
    or non-finite components take no part, and only vectors of equal size are compared.
    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (the distance), ties by the smaller
    id; fewer rows where there are fewer candidates, and none for an empty table.
    """
    spark = vectors.sparkSession
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False)))
    usable = vectors.where(F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False)))
    table = keep(usable.select("vec_id", F.size("embedding").alias("size"), "embedding",
                               F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    rows, asking = table.agg(F.count("*"), F.count_if("asks")).head()
    blocks = max(1, -(-asking // QUERIES))
    parts = max(PARTS_PER_CORE * spark.sparkContext.defaultParallelism, -(-rows // CANDIDATES))

    def dealt(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    columns = ["size", "vec_id", "embedding"]
    candidates = table.select(*columns, F.lit(False).alias("asks"), every(blocks).alias("block"),
                              dealt(parts, 1).alias("part"))
    queries = table.where("asks").select(*columns, "asks", dealt(blocks, 2).alias("block"),
                                         every(parts).alias("part"))

    def tile(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, size = group.column("vec_id").to_numpy(), group.column("size")[0].as_py()
        flat = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        all_vectors = flat.astype(np.float64).reshape(-1, size)
        found = nearest_in_tile(ids[asks], all_vectors[asks], ids[~asks], all_vectors[~asks], k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    tiles = candidates.unionByName(queries).groupBy("size", "block", "part").applyInArrow(
        tile, "query_id long, vec_id long, score double")
    return tiles.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _merge(k), "query_id long, rank int, vec_id long, score double")
