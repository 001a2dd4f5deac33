"""Remove word spans that repeat earlier text, over the whole corpus.

Windows of 20 words are the edges of a de Bruijn graph. Consecutive windows
that share their anchor, the five-word gram with the smallest hash, form a path.
Equal windows have equal anchors, so only paths whose anchor occurs again can
repeat anything, and the rest leave after one narrow shuffle. Equal paths are
compacted to one: its first occurrence stands for all, and every later one is
repeated throughout. Where an anchor has different paths the graph branches, and
the windows of the compacted paths are compared one by one. Spans keep their
source coordinates (document and word number), which decide what came first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PLAIN, Words, mix, split_words, table_slices
from .work import keep, small_batches

WINDOW = 20
ANCHOR = 5


def _first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of the ``width`` values from each one on; of equals, the first."""
    at, length = np.arange(len(values)), 1
    while length < width:
        step = min(length, width - length)
        later = np.concatenate([at[step:], at[len(at) - step:]])
        at = np.where(values[later] < values[at], later, at)
        length += step
    return at


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Windows and their paths: hash of each window, first window of each path,
    number of windows and anchor of each path."""
    hashes, whole = words.ngrams(window)
    starts = np.flatnonzero(whole)
    grams, _ = words.ngrams(ANCHOR)
    if not len(starts):
        return hashes, starts, starts, grams[:0]
    anchor = _first_lowest(grams, window - ANCHOR + 1)[starts]
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    first = np.flatnonzero(new)
    return hashes, starts[first], np.diff(np.append(first, len(starts))), grams[anchor[first]]


def _document_of(words: Words, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, starts, side="right") - 1


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word that lies in a window of ``window`` words seen earlier.

    ``documents`` has ``doc_id`` (unique integers) and ``text``; other columns are
    ignored. Words are runs of bytes other than white space, compared as they
    are. Earlier means a smaller ``doc_id``, or an earlier start in the same
    document. Returns ``doc_id, kept_text, n_words, n_removed`` with one row per
    document; kept words are joined by single spaces. Null and empty texts have
    no words, and texts shorter than a window lose none.
    """
    def paths(batches):
        for batch in table_slices(batches):
            words = split_words(batch.column("text"), PLAIN)
            hashes, starts, counts, anchors = _paths(words, window)
            if not len(starts):
                continue
            # A path is its first and last window and its length: they cover all its words.
            path = mix(hashes[starts] * np.uint64(31) + hashes[starts + counts - 1] + counts.astype(np.uint64))
            document = _document_of(words, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(path.view(np.int64)),
                 batch.column("doc_id").take(pa.array(document)),
                 pa.array((starts - words.offsets[document]).astype(np.int32)),
                 pa.array(counts.astype(np.int32))], ["anchor", "path", "doc_id", "start", "n"])

    every = keep(documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        paths, "anchor long, path long, doc_id long, start int, n int"), "paths")
    again = every.groupBy("anchor").agg(
        F.count("*").alias("seen"), (F.min("path") != F.max("path")).alias("branches")
    ).where("seen > 1").select("anchor", "branches")
    shared = keep(every.join(again, "anchor").drop("anchor"), "shared-paths")
    first = shared.groupBy("path").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    placed = keep(shared.join(first, "path").select(
        "doc_id", "start", "n", "branches",
        (F.struct("doc_id", "start") == F.col("first")).alias("is_first")), "placed-paths")

    def spans(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def windows(batches):
        for batch in table_slices(batches):
            words = split_words(batch.column("text"), PLAIN)
            hashes, _ = words.ngrams(window)
            lists = batch.column("spans")
            starts = lists.flatten().field("start").to_numpy().astype(np.int64)
            counts = lists.flatten().field("n").to_numpy().astype(np.int64)
            document = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            document = np.repeat(document, counts)
            place = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[words.offsets[document] + place].view(np.int64)),
                 batch.column("doc_id").take(pa.array(document)), pa.array(place.astype(np.int32))],
                ["window", "doc_id", "start"])

    branching = spans(placed.where("branches and is_first"))
    compared = keep(documents.select("doc_id", "text").join(branching, "doc_id").transform(small_batches).mapInArrow(
        windows, "window long, doc_id long, start int"), "branch-windows")
    earliest = compared.groupBy("window").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("seen")).where("seen > 1")
    later = compared.join(earliest, "window").where(F.struct("doc_id", "start") > F.col("first"))
    repeated = spans(placed.where("not is_first").select("doc_id", "start", "n").unionByName(
        later.select("doc_id", "start", F.lit(1).alias("n"))))

    def cut(batches):
        for batch in table_slices(batches):
            words = split_words(batch.column("text"), PLAIN)
            raw, texts, removed = words.data.tobytes(), [], []
            for i, found in enumerate(batch.column("spans")):
                begin, end = words.offsets[i], words.offsets[i + 1]
                kept = np.arange(begin, end)
                if found.is_valid:
                    edges = np.zeros(end - begin + 1, np.int64)
                    starts = found.values.field("start").to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + found.values.field("n").to_numpy() + window - 1, -1)
                    kept = kept[np.cumsum(edges)[:-1] == 0]
                removed.append(end - begin - len(kept))
                texts.append(" ".join(raw[a:b].decode() for a, b in zip(
                    words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()),
                 pa.array(np.diff(words.offsets)), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"])

    return documents.select("doc_id", "text").join(repeated, "doc_id", "left").transform(small_batches).mapInArrow(
        cut, "doc_id long, kept_text string, n_words long, n_removed long")
