"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors on two times eight random directions and
decodes both scaled projections to the nearest points of the E8 lattice; the
two points name a cell. Vectors meet where one lies in a cell that the other
one probes: its own cell or one of the cells next to it. Pairs that meet are compared by cosine in double
precision.

Cells of a few vectors are paired by an equi-join. Vectors of a crowded cell
are cut into blocks, and each pair of blocks is one bounded group. Links leave
such a group as counts and as one edge per vector, never as pairs, so a large
group of near copies costs no more rows than it has vectors. Equal vectors are
compared once.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .words import mix
from .work import keep

TABLES = 14
#: Lattice points next to its own, in each lattice, whose cells a vector probes.
NEIGHBOURS = 4
#: Width of a lattice cell against the spread of the projections.
CELL = 1.8
#: Cells of more vectors than this are compared block by block.
CROWD = 64
BLOCK = 1500
#: Cells of a group that its rows are compared in at a time, which bounds its memory.
CELLS_AT_ONCE = 2048
SEED = 8


def e8_roots() -> np.ndarray:
    """The 240 shortest vectors of the lattice: from a point to the points next to it."""
    pairs = [[(i, a), (j, b)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, signs in enumerate(pairs):
        for place, sign in signs:
            whole[row, place] = sign
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0])
    return np.concatenate([whole, half])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def _point_ids(points: np.ndarray, lattice: int) -> np.ndarray:
    """64-bit ids of lattice points (doubled coordinates are integers)."""
    doubled = np.rint(points * 2).astype(np.int64).view(np.uint64)
    ids = np.full(points.shape[:-1], lattice + 1, np.uint64)
    for axis in range(8):
        ids = mix(ids * np.uint64(31) + doubled[..., axis])
    return ids


def lattice_cells(unit: np.ndarray, tables: int = TABLES, neighbours: int = NEIGHBOURS,
                  cell: float = CELL) -> np.ndarray:
    """Cells of each unit vector, as (vector, table, own cell and then the probed ones).

    A cell is a pair of lattice points, from two times eight projections. It
    probes the cells where one of the two is a point next to its own.
    """
    rng, roots = np.random.default_rng(SEED), e8_roots()
    out = np.empty((len(unit), tables, 1 + 2 * neighbours), np.int64)
    for table in range(tables):
        own, near = [], []
        for half in range(2):
            spread = unit @ rng.standard_normal((unit.shape[1], 8)) / cell + rng.random(8)
            point = nearest_e8(spread)
            # |x - point - root|^2 differs between roots by the inner product only.
            nearest = np.argpartition(-(spread - point) @ roots.T, neighbours, axis=1)[:, :neighbours]
            own.append(_point_ids(point, 2 * table + half)[:, None])
            near.append(_point_ids(point[:, None] + roots[nearest], 2 * table + half))
        cells = np.concatenate([own[0] + own[1], near[0] + own[1], own[0] + near[1]], axis=1)
        out[:, table] = mix(cells).view(np.int64)
    return out


def _component_of(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that each of n rows reaches over the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, left, low[right])
        np.minimum.at(new, right, low[left])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _holds(lists: pd.Series, cells: np.ndarray) -> np.ndarray:
    """1 where a row's list holds one of the sorted ``cells``, as a table of rows and cells."""
    values = np.concatenate(lists.to_numpy())
    row = np.repeat(np.arange(len(lists)), lists.str.len().to_numpy())
    place = np.minimum(np.searchsorted(cells, values), len(cells) - 1)
    held = cells[place] == values
    out = np.zeros((len(lists), len(cells)), np.float32)
    out[row[held], place[held]] = 1
    return out


def _links_in_group(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between (or, with one part, within) the parts of one crowded cell.

    A pair that meets in several crowded cells counts in the one with the smallest id.
    """
    here, rows = rows["cell"].iloc[0], rows.sort_values(["part", "vec_id"])
    part = rows["part"].to_numpy()
    cut = int((part == part[0]).sum())
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    vectors = np.stack(rows["unit"].to_numpy())
    split = cut < len(rows)
    a, b = (slice(0, cut), slice(cut, None)) if split else (slice(None), slice(None))
    linked = vectors[a] @ vectors[b].T >= cosine
    if not split:
        linked = np.triu(linked, 1)
    owns = _holds(rows["crowded_own"], np.array([here]))[:, 0]
    linked &= owns[a][:, None] + owns[b] > 0
    # A cell that only one row probes can't be where two have met.
    cells, seen = np.unique(np.concatenate(rows["crowded"].to_numpy()), return_counts=True)
    cells = cells[(cells < here) & (seen > 1)]
    for start in range(0, len(cells), CELLS_AT_ONCE):
        own, probed = (_holds(rows[name], cells[start: start + CELLS_AT_ONCE])
                       for name in ("crowded_own", "crowded"))
        linked &= own[a] @ probed[b].T + probed[a] @ own[b].T == 0
    left, right = np.nonzero(linked)
    right = right + (cut if split else 0)
    links = np.zeros(len(rows), np.int64)
    links[a] += linked @ copies[b]
    links[b] += linked.T @ copies[a]
    root = _component_of(left, right, len(rows))
    some = links > 0
    low = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(low, root, ids)
    return pd.DataFrame({"vec_id": ids[some], "links": links[some], "low": low[root[some]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (unique integers) and ``embedding`` (array of
    numbers, all of one length); other columns are ignored. Returns ``vec_id,
    n_links, component_id, kept``: the other vectors linked directly, the
    smallest id reachable over links, and whether that is the vector itself.
    Vectors that are null, empty or all zero, or hold null or non-finite
    components, have no links. Links are found with a recall of about 0.99 at
    the threshold and more above it; none is false.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = (F.coalesce(F.size("embedding"), F.lit(0)) > 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        numbers, lambda x: x != 0)
    every = vectors.select("vec_id", F.when(sound, F.transform(numbers, lambda x: x + 0.0))
                           .alias("vector"))
    classes = (every.where("vector is not null").groupBy("vector")
               .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    members = keep(every.join(classes, "vector", "left").select(
        "vec_id", "class_id", "copies", F.when(F.col("vec_id") == F.col("class_id"), F.col("vector"))
        .alias("vector")), "vectors")

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
            rows = rows / np.abs(rows).max(1, keepdims=True)
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            cells = lattice_cells(unit).reshape(len(unit), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("copies"), pa.array(list(unit)),
                 pa.array(list(cells))], ["vec_id", "copies", "unit", "cells"])

    placed = keep(members.where("vector is not null").select("vec_id", "copies", "vector")
                  .mapInArrow(place, "vec_id long, copies long, unit array<double>, cells array<long>"),
                  "cells")
    met = placed.select("vec_id", "copies", F.posexplode("cells")).select(
        "vec_id", "copies", F.col("col").alias("cell"),
        (F.col("pos") % (1 + 2 * NEIGHBOURS) == 0).alias("own"))
    crowds = met.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("owned"))
    met = keep(met.join(crowds.where("n > 1 and owned"), "cell"), "shared-cells")

    crowded = met.where(F.col("n") > CROWD)
    of_crowds = crowded.groupBy("vec_id").agg(
        F.collect_set("cell").alias("crowded"),
        F.collect_set(F.when(F.col("own"), F.col("cell"))).alias("crowded_own"))
    # Each vector of a part meets every part of its cell: part p goes to (p, q) and (q, p).
    blocks = (crowded.withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("vec_id", "copies", "cell", "part", F.least("part", "other").alias("p"),
                      F.greatest("part", "other").alias("q"))
              .join(of_crowds, "vec_id").join(placed.select("vec_id", "unit"), "vec_id"))
    in_crowds = blocks.groupBy("cell", "p", "q").applyInPandas(
        lambda group: _links_in_group(group, cosine), "vec_id long, links long, low long")

    def side(name: str) -> DataFrame:
        return met.where(F.col("n") <= CROWD).select(
            "cell", F.col("vec_id").alias(name), F.col("own").alias(f"own_{name}"))

    def told(name: str) -> DataFrame:
        return placed.select("vec_id", "copies", "unit").join(of_crowds, "vec_id", "left").toDF(
            name, *[f"{name}_{c}" for c in ("copies", "unit", "crowded", "crowded_own")])

    def linked(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).values.to_numpy().reshape(batch.num_rows, -1)
                        for c in ("a_unit", "b_unit"))
                close = pa.array(np.einsum("ij,ij->i", x, y) >= cosine)
                yield batch.select(["a", "b", "a_copies", "b_copies"]).filter(close)

    apart = ~F.coalesce(F.arrays_overlap("a_crowded", "b_crowded_own")
                        | F.arrays_overlap("a_crowded_own", "b_crowded"), F.lit(False))
    pairs = (side("a").join(side("b"), "cell").where("a < b and (own_a or own_b)")
             .select("a", "b").distinct().join(told("a"), "a").join(told("b"), "b").where(apart)
             .select("a", "b", "a_copies", "b_copies", "a_unit", "b_unit")
             .mapInArrow(linked, "a long, b long, a_copies long, b_copies long"))
    in_pairs = keep(pairs, "close-pairs")
    found = keep(in_crowds.unionByName(
        in_pairs.select(F.col("a").alias("vec_id"), F.col("b_copies").alias("links"),
                        F.col("a").alias("low"))).unionByName(
        in_pairs.select(F.col("b").alias("vec_id"), F.col("a_copies").alias("links"),
                        F.col("a").alias("low"))), "links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (links.join(components, F.col("vec_id") == F.col("node"), "left")
               .select(F.col("vec_id").alias("class_id"), "links",
                       F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "class_id", "vec_id")
    return members.drop("vector").join(classes, "class_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
