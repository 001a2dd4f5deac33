"""Language-model scores of documents, with stupid backoff over corpus counts.

A word scores ``count(gram) / count(context)`` for the longest n-gram that ends
with it and that the count table holds, times 0.4 for each word it had to drop.

The count tables are partitioned by n-gram hash. Documents join them in slices
of a few MB: a slice asks each shard once for each of its distinct n-grams, the
shard adds up what all slices hold and answers in the same order, and the
answers meet the slice again, where they are summed per document. So a frequent
n-gram is one entry per slice, not one row per document or occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, Words, as_lists, split_words, table_slices
from .work import keep, small_batches

ORDER = 5
BACKOFF = 0.4
#: N-grams of two or more words seen less often are not in the table.
LEAST_COUNT = 2
#: Words of a slice, and n-grams of a shard of the count table.
SLICE_WORDS = 1_000_000
SHARD_GRAMS = 3_000_000

_SLICES = "slice string, doc_ids array<long>, sizes array<int>, vocabulary binary, words binary"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: all lowest bytes, then the next ones and so on, as
    far as any is set. The width comes first. High bytes hardly vary, so they
    take little room in memory, tables and shuffles."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    width = int(max(np.flatnonzero(planes.any(axis=1)), default=0)) + 1
    return bytes([width]) + planes[:width].tobytes()


def _unpack(raw: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8, offset=1).reshape(raw[0], -1)
    values = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    values[:, :len(planes)] = planes.T
    return values.view(dtype).ravel()


def _offsets(row: dict) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(row["sizes"])])


@dataclass
class _Grams:
    """Distinct n-grams of a slice in order, how often it has each, and the one
    that starts at each word; ``whole`` tells those that end in the same text."""

    distinct: np.ndarray
    counts: np.ndarray
    at: np.ndarray
    whole: np.ndarray


def _grams(row: dict, order: int) -> Iterator[_Grams]:
    """The n-grams of a slice, one order after the other: all at once take much memory."""
    offsets = _offsets(row)
    hashes = _unpack(row["vocabulary"], np.uint64)[_unpack(row["words"], np.int32)]
    words = Words(hashes, offsets, offsets, offsets, offsets)
    for n in range(1, order + 1):
        grams, whole = words.ngrams(n)
        distinct, at, counts = np.unique(grams[whole], return_inverse=True, return_counts=True)
        place = np.zeros(len(grams), np.int64)
        place[whole] = at
        yield _Grams(distinct, counts, place, whole)


def _rows(batches):
    """Rows of the slice table, lists of numbers as numpy arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: (column[i].values.to_numpy(zero_copy_only=False)
                          if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)
                          else column[i].as_py())
                   for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _cut_slices(batches):
    import uuid

    def close(ids, hashes, sizes):
        vocabulary, words, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        # Frequent words get the small numbers.
        frequent = np.argsort(-counts, kind="stable")
        number = np.empty(len(vocabulary), np.int32)
        number[frequent] = np.arange(len(vocabulary))
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), as_lists(np.array(ids, np.int64), [len(ids)], pa.int64()),
             as_lists(np.concatenate(sizes).astype(np.int32), [len(ids)], pa.int32()),
             pa.array([_pack(vocabulary[frequent])]), pa.array([_pack(number[words])])],
            ["slice", "doc_ids", "sizes", "vocabulary", "words"])

    ids, hashes, sizes = [], [], []
    for batch in table_slices(batches):
        words = split_words(batch.column("text"), LOWER)
        ids += batch.column("doc_id").to_pylist()
        hashes.append(words.hashes)
        sizes.append(np.diff(words.offsets))
        if sum(map(len, hashes)) >= SLICE_WORDS:
            yield close(ids, hashes, sizes)
            ids, hashes, sizes = [], [], []
    if ids:
        yield close(ids, hashes, sizes)


def score_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every document against the n-gram counts of all of them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of bytes other than white space, A-Z in lower case. Returns
    ``doc_id, n_words, log_score, mean_log_score``: the natural logarithms of its
    words' scores, summed and per word. Null and empty texts have no words, a
    sum of 0 and no mean.
    """
    slices = keep(documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        _cut_slices, _SLICES), "slices")
    total = slices.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
                          .alias("n")).agg(F.sum("n")).head()[0] or 0
    shards = max(1, -(-total * order // SHARD_GRAMS))

    def ask(batches):
        for row in _rows(batches):
            for n, grams in enumerate(_grams(row, order), 1):
                # Shards are ranges of the hash, so the order within a slice stays.
                shard = ((grams.distinct >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
                used, starts = np.unique(shard, return_index=True)
                cuts = np.append(starts, len(shard))
                counts = grams.counts.astype(np.int32)
                for begin in range(0, len(used), 64):
                    some = used[begin:begin + 64].astype(np.int64)
                    parts = [slice(*cuts[i:i + 2]) for i in range(begin, begin + len(some))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some), pa.array([row["slice"]] * len(some)),
                         pa.array([n] * len(some), pa.int32()),
                         pa.array([_pack(grams.distinct[part]) for part in parts]),
                         pa.array([_pack(counts[part]) for part in parts])],
                        ["shard", "slice", "n", "grams", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        parts = [_unpack(part.as_py(), np.uint64) for part in table.column("grams")]
        lengths = [len(part) for part in parts]
        grams = np.concatenate(parts)
        counts = np.concatenate([_unpack(part.as_py(), np.int32) for part in table.column("counts")])
        # The hash of an n-gram doesn't tell its order, so orders count apart.
        order_of = np.repeat(table.column("n").to_numpy(), lengths)
        totals = np.zeros(len(grams), np.int64)
        for n in range(1, order + 1):
            mine = np.flatnonzero(order_of == n)
            _, at = np.unique(grams[mine], return_inverse=True)
            totals[mine] = np.bincount(at, counts[mine])[at] if len(mine) else 0
        return pa.table({"shard": table.column("shard"), "slice": table.column("slice"),
                         "n": table.column("n"),
                         "totals": pa.array([_pack(part) for part in np.split(totals, np.cumsum(lengths)[:-1])])})

    answers = slices.transform(small_batches).mapInArrow(
        ask, "shard long, slice string, n int, grams binary, counts binary").groupBy(
        "shard").applyInArrow(answer, "shard long, slice string, n int, totals binary")
    answers = answers.groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("n", "shard", "totals"))).alias("parts")).select(
        "slice", F.col("parts.totals").alias("totals"))

    def score(batches):
        for row in _rows(batches):
            offsets = _offsets(row)
            totals = np.concatenate([np.zeros(0, np.int64), *(
                _unpack(part, np.int64) for part in row["totals"] or [])])
            scores = shorter = np.zeros(0)
            for n, grams in enumerate(_grams(row, order), 1):
                part, totals = np.split(totals, [len(grams.distinct)])
                # counts[i] belongs to the n-gram that starts at word i.
                counts = part[grams.at] if len(part) else np.zeros(len(grams.at), np.int64)
                if n == 1:
                    scores = np.log(np.maximum(counts, 1) / max(total, 1))
                else:
                    scores += np.log(BACKOFF) * _has_before(offsets, n - 1)
                    known = np.flatnonzero(grams.whole & (counts >= LEAST_COUNT))
                    scores[known + n - 1] = np.log(counts[known] / shorter[known])
                shorter = counts
            sums = np.concatenate([[0.0], np.cumsum(scores)])
            sums = sums[offsets[1:]] - sums[offsets[:-1]]
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"]), pa.array(sizes.astype(np.int64)), pa.array(sums),
                 pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)],
                ["doc_id", "n_words", "log_score", "mean_log_score"])

    return slices.join(answers, "slice", "left").transform(small_batches).mapInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")


def _has_before(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` words of the same text come before each word."""
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    return place >= n
