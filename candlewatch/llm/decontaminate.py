"""Benchmark items inside documents, by size-partitioned MinHash search.

Items are partitioned by their number of word shingles, in powers of two. For
each partition the documents are cut into windows of twice that size that
overlap by half, so an item lies whole in one window and makes up a good part
of it, however long the document is. Windows and items that agree in one of
their MinHash values are candidates; the item's share of shingles found in the
whole document then decides.

The items are the query set: they are sent to all tasks in blocks of bounded
size, and every block goes over all documents once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import byte_table, split_words, table_slices
from .work import small_batches

#: MinHash values of each window and item. An item that is whole in its window
#: has a similarity of at least 1/4 to it, so 48 values miss one in a million.
HASHES = 48
#: Items sent to the tasks at a time.
BLOCK_ITEMS = 10_000

#: ASCII letters and digits make words, as do all bytes of other scripts.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
_FACTORS = np.random.default_rng(48).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts in order, and how many each text has."""
    words = split_words(pc.utf8_lower(texts), _LETTERS)
    grams, whole = words.ngrams(width)
    return grams[whole], np.maximum(np.diff(words.offsets) - width + 1, 0)


@dataclass
class _Items:
    ids: list[int]
    shingles: list[np.ndarray]
    #: By size class: MinHash values in order, and the item of each.
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]]


def _index(ids: list[int], texts: list[str], width: int) -> _Items:
    shingles, sizes = _shingles(pa.array(texts, pa.string()), width)
    sets = [np.unique(part) for part in np.split(shingles, np.cumsum(sizes)[:-1])]
    by_size: dict[int, list[int]] = {}
    for item, size in enumerate(sizes.tolist()):
        if size:
            by_size.setdefault(int(size - 1).bit_length(), []).append(item)
    tables = {}
    for size, items in by_size.items():
        tables[size] = []
        for factor in _FACTORS:
            low = np.array([(sets[i] * factor).min() for i in items])
            order = np.argsort(low)
            tables[size].append((low[order], np.array(items)[order]))
    return _Items(ids, sets, tables)


def _candidates(shingles: np.ndarray, sizes: np.ndarray, items: _Items) -> set[tuple[int, int]]:
    """Pairs (document, item) that agree in a MinHash value of some window."""
    found: set[tuple[int, int]] = set()
    begins = np.cumsum(sizes) - sizes
    plans = []
    for size, tables in items.tables.items():
        counts = -(-sizes // (1 << size))
        document = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
        plans.append((tables, document, begins[document] + (place << size),
                      np.flatnonzero(document[1:] == document[:-1])))
    for k, factor in enumerate(_FACTORS):
        hashed = shingles * factor
        for tables, document, starts, followed in plans:
            low = np.minimum.reduceat(hashed, starts)
            window = low.copy()
            window[followed] = np.minimum(low[followed], low[followed + 1])
            values, of = tables[k]
            at = np.searchsorted(values, window)
            hit = np.flatnonzero(values[np.minimum(at, len(values) - 1)] == window)
            for row, first in zip(hit.tolist(), at[hit].tolist(), strict=True):
                while first < len(values) and values[first] == window[row]:
                    found.add((int(document[row]), int(of[first])))
                    first += 1
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are compared in lower case and
    without punctuation. Returns ``doc_id, item_id, containment``, one row per
    document and item where at least that share of the item's distinct
    ``width``-word shingles is in the document. Null texts and items of fewer than
    ``width`` words match nothing; equal items match alike.
    """
    schema = "doc_id long, item_id long, containment double"
    spark = documents.sparkSession
    asked = benchmark.where("text is not null").select("item_id", "text")
    blocks = -(-asked.count() // BLOCK_ITEMS)

    def search(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        items = spark.sparkContext.broadcast(
            _index(part["item_id"].tolist(), part["text"].tolist(), width))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = items.value
            for batch in table_slices(batches):
                shingles, sizes = _shingles(batch.column("text"), width)
                if not len(shingles):
                    continue
                begins, ids = np.cumsum(sizes) - sizes, batch.column("doc_id").to_pylist()
                rows = []
                for document, item in sorted(_candidates(shingles, sizes, known)):
                    asked_for = known.shingles[item]
                    start = begins[document]
                    within = shingles[start: start + sizes[document]]
                    share = float(np.isin(asked_for, within).mean())
                    if share >= containment:
                        rows.append((ids[document], known.ids[item], share))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows, strict=True)],
                        ["doc_id", "item_id", "containment"])

        return documents.select("doc_id", "text").transform(small_batches).mapInArrow(run, schema)

    if not blocks:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
