"""Pack tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: a fixed number of sequences is open, found by a
bitset keyed by free space. A piece goes to the fullest open sequence that has
room for it; with none, a new one opens, and if all are open the fullest closes.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PLAIN, split_words, table_slices
from .work import keep, small_batches

LENGTH = 2048
OPEN_SEQUENCES = 256
#: Pieces that one task packs; more pieces make more tasks.
GROUP = 50_000
#: Words whose token ids a Python worker remembers.
MOST_WORDS = 1_500_000

class WordTokenizer:
    """Token ids of texts, word by word.

    For tokenizers that drop white space and never join what it separates, the
    ids of a text are those of its words in turn, so each distinct word is
    encoded once. Known words are held as flat arrays, sorted by hash.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, ids = [], [self.ids]
        for start in range(0, len(words), 5000):
            found = [encoding.ids for encoding in self.tokenizer.encode_batch(
                words[start: start + 5000], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes = np.array(sizes, np.int64)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        words = split_words(texts, PLAIN)
        if not len(words.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, ~distinct[-1:])[at] != distinct)
        if len(new):
            raw = words.data.tobytes()
            self._learn(distinct[new], [raw[words.starts[i]: words.ends[i]].decode()
                                        for i in first[new].tolist()])
        at = np.searchsorted(self.hashes, distinct)[of]
        lengths = self.sizes[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[at] - (ends - lengths), lengths)]
        return ids, np.diff(np.concatenate([[0], ends])[words.offsets])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return WordTokenizer(path)


def pack(lengths: np.ndarray, length: int = LENGTH, most_open: int = OPEN_SEQUENCES
         ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, in the order given."""
    by_free: list[list[int]] = [[] for _ in range(length + 1)]
    free_sizes = opened = count = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
        else:
            if opened == most_open:
                fullest = (free_sizes & -free_sizes).bit_length() - 1
                by_free[fullest].pop()
                opened -= 1
                if not by_free[fullest]:
                    free_sizes &= ~(1 << fullest)
            by_free[length].append(count)
            free_sizes |= 1 << length
            free, count, opened = length, count + 1, opened + 1
        into = by_free[free].pop()
        if not by_free[free]:
            free_sizes &= ~(1 << free)
        sequence[i], offset[i] = into, length - free
        if free > size:
            by_free[free - size].append(into)
            free_sizes |= 1 << (free - size)
        else:
            opened -= 1
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   length: int = LENGTH) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Longer documents are cut into pieces of ``length``, of
    which the last may be shorter. ``tokenizer`` is the file of a tokenizer that
    drops white space, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Pieces fill their sequence without gaps. Each task
    packs a random share of about ``GROUP`` pieces in a random order.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches):
        words = _tokenizer(path)
        for batch in table_slices(batches):
            ids, sizes = words.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            rows = []
            for doc_id, end, size in zip(batch.column("doc_id").to_pylist(), ends.tolist(),
                                         sizes.tolist(), strict=True):
                own = np.append(ids[end - size: end], np.uint32(end_id)).astype("<u4")
                for start in range(0, size + 1, length):
                    part = own[start: start + length]
                    rows.append((doc_id, start // length, start, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = keep(documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        # Mixed sizes leave small pieces for the gaps that large ones make.
        group = group.sort_values(["ids_crc32", "doc_id", "piece"])
        sequence, offset = pack(group["length"].to_numpy(), length)
        return group.assign(sequence_id=sequence * groups + group["part"], offset=offset).drop(
            columns="part")

    return pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy(
        "part").applyInPandas(fill, "doc_id long, piece int, start long, length long, "
                              "ids_crc32 long, sequence_id long, offset long")
