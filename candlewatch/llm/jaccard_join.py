"""Near-duplicate documents by Jaccard similarity of word shingles.

Prefix filtering under several global token orders: in any fixed order of all
shingles, two sets of similarity t share one of their first
``size - ceil(t * size) + 1`` shingles, and differ in few of them. A pair is a
candidate only if that holds under every order used; candidates are then compared
in full, so the result is exact.

* Documents with equal sets are one class; only its smallest id is compared.
* The first order puts shingles that very many documents share last, the rest
  by hash. It drives an equi-join on shingles; the other orders are hash
  orders that filter the joined pairs.
* Where the first shared shingle stands in either set bounds how many can still
  be shared; pairs that it keeps below the threshold are never made.
* Of the documents that share a shingle, each is first paired with the smallest
  one only. What that leaves unconnected is then paired across the components
  found so far. So a large group of near copies costs rows in proportion to its
  size, and no link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .words import LOWER, as_lists, reorder, sequence_hash, split_words, table_slices
from .work import keep, small_batches

#: Orders besides the first, as seeds of hash orders.
MORE_ORDERS = (1, 2)
#: Shingles found in this many documents go last in the first order, the most frequent
#: ones if there are more than ``MOST_COMMON``.
LEAST_COMMON = 25
MOST_COMMON = 1_000_000
#: Shingles that a task counts at a time.
COUNTED = 2_000_000
#: Up to this many document ids go to every executor; more are joined by a shuffle.
MOST_SENT = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words
    than ``width`` is one shingle, a text without words has none."""
    words = split_words(texts, LOWER)
    grams, whole = words.ngrams(width)
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(grams[start:end][whole[start:end]])
        elif end > start:
            yield sequence_hash(words.hashes[start:end])
        else:
            yield grams[:0]


def prefix_length(size: int, percent: int) -> int:
    """How many leading shingles must hold one that a similar set shares."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _common_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """Shingles that many documents hold.

    Tasks report the shingles that repeat within some thousand documents. One that many
    documents share does so again and again, wherever they lie. The list only decides the
    order of shingles, so a miss costs time and never a link.
    """
    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, seen = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_pydict({
            "shingle": shingles[seen > 1].view(np.int64), "seen": seen[seen > 1]})

    def count(batches):
        sets, size = [], 0
        for batch in table_slices(batches):
            for found in shingle_sets(batch.column("text"), width):
                sets.append(found)
                size += len(found)
            if size >= COUNTED:
                yield repeated(sets)
                sets, size = [], 0
        if sets:
            yield repeated(sets)

    common = (documents.select("text").transform(small_batches).mapInArrow(count, "shingle long, seen long")
              .groupBy("shingle").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= LEAST_COMMON)
              .orderBy(F.desc("seen")).limit(MOST_COMMON).select("shingle"))
    return np.sort(common.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _prefixes(documents: DataFrame, common: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, set fingerprint and its prefix under each order."""
    schema = ("doc_id long, n_shingles long, mark long, mark2 long, first array<long>, "
              + ", ".join(f"order{k} array<int>" for k in MORE_ORDERS))

    def run(batches):
        late = common.value
        for batch in table_slices(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(s) for s in sets])
            ends = [prefix_length(len(s), percent) for s in sets]
            marks = [(reorder(s, 9).sum(dtype=np.uint64), reorder(s, 10).sum(dtype=np.uint64))
                     for s in sets]
            marks = np.array(marks, np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(marks[:, 0]),
                       pa.array(marks[:, 1])]
            first = []
            for shingles, end in zip(sets, ends, strict=True):
                if len(late) and len(shingles):
                    at = np.minimum(np.searchsorted(late, shingles), len(late) - 1)
                    is_late = late[at] == shingles
                    shingles = np.concatenate([shingles[~is_late], shingles[is_late]])
                first.append(shingles[:end])
            columns.append(as_lists(np.concatenate(first).view(np.int64), ends, pa.int64()))
            for k in MORE_ORDERS:
                # 31 bits of each are enough: where two shingles agree, sets differ by less, never more.
                parts = [np.unique(np.partition(reorder(s, k), end - 1)[:end] >> np.uint64(33)) if end else s
                         for s, end in zip(sets, ends, strict=True)]
                columns.append(as_lists(np.concatenate(parts).astype(np.int32), [len(p) for p in parts],
                                        pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [part.split()[0] for part in schema.split(", ")]
    return documents.select("doc_id", "text").transform(small_batches).mapInArrow(run, schema)


def _filtered(table: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``table`` by whether ``ids`` has their document (``left_semi`` or ``left_anti``)."""
    ids = keep(ids, "chosen")
    return table.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, "doc_id", how)


def _paired(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _close_in(order: str, percent: int):
    """Sets ``a`` and ``b`` can be similar enough by their first shingles in an order.

    Up to where the shorter prefix ends both sets are known in full. The shingles that
    only one of them has there must not be more than similar sets may differ in.
    """
    a, b = F.col(f"a_{order}"), F.col(f"b_{order}")
    end = F.least(F.element_at(a, -1), F.element_at(b, -1))
    known = F.size(F.filter(a, lambda x: x <= end)) + F.size(F.filter(b, lambda x: x <= end))
    differ = known - 2 * F.size(F.array_intersect(a, b))
    return (100 + percent) * differ <= (100 - percent) * (F.col("a_size") + F.col("b_size"))


def _verified(pairs: DataFrame, prefixes: DataFrame, documents: DataFrame, width: int,
              percent: int) -> DataFrame:
    """The candidate pairs ``a, b`` that pass every further order and are similar."""
    orders = [f"order{k}" for k in MORE_ORDERS]
    prefixes = _filtered(prefixes.select("doc_id", "n_shingles", *orders), _paired(pairs), "left_semi")
    sides = [prefixes.toDF(side, f"{side}_size", *[f"{side}_{o}" for o in orders]) for side in "ab"]
    passed = pairs.join(sides[0], "a").join(sides[1], "b")
    for order in orders:
        passed = passed.where(_close_in(order, percent))
    passed = keep(passed.select("a", "b"), "candidates")

    def sets(batches):
        for batch in table_slices(batches):
            found = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 as_lists(np.concatenate(found).view(np.int64), [len(s) for s in found],
                          pa.int64())], ["doc_id", "shingles"])

    def similar(batches):
        for batch in batches:
            left, right = batch.column("a_set"), batch.column("b_set")
            good = []
            for x, y in zip(left, right, strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    compared = _filtered(documents.select("doc_id", "text"), _paired(passed), "left_semi")
    shingled = compared.transform(small_batches).mapInArrow(sets, "doc_id long, shingles array<long>")
    return (passed.join(shingled.toDF("b", "b_set"), "b").join(shingled.toDF("a", "a_set"), "a")
            .select("a", "b", "a_set", "b_set").transform(small_batches).mapInArrow(similar, "a long, b long"))


def _in_reach(percent: int):
    """Sets ``a`` and ``b`` can be similar enough if the shingle that they share at
    ``a_place`` and ``b_place`` is the first one: only what follows can be shared."""
    most_shared = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    return (100 + percent) * most_shared >= percent * (F.col("a_size") + F.col("b_size"))


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` (unique integers) and ``text``; other columns
    are ignored. Words are runs of bytes other than white space, A-Z in lower
    case. Returns ``doc_id, n_shingles, component_id`` with one row per
    document; ``component_id`` is the smallest id reachable over links, the
    document's own if it has none. Null and empty texts have no shingles and
    no links; a text of fewer than ``width`` words is a single shingle.
    """
    spark = documents.sparkSession
    common = spark.sparkContext.broadcast(_common_shingles(documents, width))
    table = keep(_prefixes(documents, common, width, percent), "prefixes")
    classes = (table.where("n_shingles > 0").groupBy("n_shingles", "mark", "mark2")
               .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")))
    members = table.select("doc_id", "n_shingles", "mark", "mark2").join(
        classes, ["n_shingles", "mark", "mark2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    members = keep(members, "classes")
    copies = members.where("doc_id <> class_id").select("doc_id")
    prefixes = _filtered(table.where("n_shingles > 0"), copies, "left_anti")

    listed = prefixes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_size"),
                             F.posexplode("first").alias("b_place", "shingle"))
    lists = listed.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min(F.struct("b", "b_size", "b_place")).alias("low")).where("n > 1")
    listed = keep(listed.join(lists.select(
        "shingle", F.col("low.b").alias("a"), F.col("low.b_size").alias("a_size"),
        F.col("low.b_place").alias("a_place")), "shingle"), "shingle-lists")
    tried = keep(listed.where("a < b").where(_in_reach(percent)).select("a", "b").distinct(), "pairs")
    links = keep(_verified(tried, prefixes, documents, width, percent), "similar")
    found = connected_components(links)
    placed = listed.select("shingle", "b", "b_size", "b_place").join(
        found.toDF("b", "b_component"), "b", "left").withColumn(
        "b_component", F.coalesce("b_component", "b"))
    parts = placed.groupBy("shingle", "b_component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("shingle").agg(
        F.max_by("b_component", F.struct("n", "b_component")).alias("largest"),
        F.count("*").alias("parts")).where("parts > 1")
    split = keep(placed.join(largest, "shingle"), "split-lists")
    outside = split.where("b_component <> largest").drop("largest", "parts")
    across = (split.select("shingle", *[F.col(f"b{c}").alias(f"a{c}")
                                        for c in ("", "_size", "_place", "_component")])
              .join(outside, "shingle").where("a_component <> b_component").where(_in_reach(percent))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    across = keep(across.join(tried, ["a", "b"], "left_anti"), "pairs-across")
    if not across.isEmpty():
        more = keep(_verified(across, prefixes, documents, width, percent), "similar-across")
        if not more.isEmpty():
            found = connected_components(links.unionByName(more))

    return members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
