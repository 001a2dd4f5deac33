"""Words and word n-grams of whole batches of texts, as 64-bit hashes.

A batch of texts is one Arrow string array. Its UTF-8 bytes are handled as one
numpy array, so the cost is a few vector passes over the bytes and no Python
object is made per word. Batches are cut into slices of half a MB (a longer
single text is a slice of its own), which bounds the memory of a task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 19

_STEP = np.uint64(0xD1342543DE82EF95)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def reorder(x: np.ndarray, order: int) -> np.ndarray:
    """Keys that sort the same hashes in another pseudo-random order."""
    return mix(x + np.uint64(order * int(_STEP) % 2**64))


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of words, as an array of one."""
    places = reorder(np.arange(len(hashes), dtype=np.uint64), 3)
    return mix((hashes * (places | np.uint64(1))).sum(keepdims=True) + np.uint64(len(hashes)))


def byte_table(separators: bytes = WHITE_SPACE, lower: bool = False) -> np.ndarray:
    """What each byte counts as: 0 for separators, itself otherwise;
    ``lower`` folds A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


PLAIN = byte_table()
LOWER = byte_table(lower=True)


@dataclass
class Words:
    """The words of consecutive texts: ``hashes`` in order, those of text i at
    ``offsets[i]:offsets[i + 1]``; ``starts`` and ``ends`` index ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams that start at each word, and whether the
        n-gram ends within the same text."""
        count = len(self.hashes)
        grams, done = np.zeros(count, np.uint64), 0
        # Join runs of 1, 2, 4 ... words as the bits of n ask for.
        run, length = self.hashes, 1
        while length <= n:
            if n & length:
                later = np.zeros(count, np.uint64)
                later[: max(count - done, 0)] = run[done:]
                grams = grams * _power(length) + later
                done += length
            run = run * _power(length) + np.concatenate([run[length:], np.zeros(min(length, count), np.uint64)])
            length *= 2
        text_end = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return mix(grams), np.arange(count) + n <= text_end


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), n, 2**64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """Words of each text (null counts as empty)."""
    data, bounds = text_bytes(texts)
    coded = table[data]
    inside = coded != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets, starts, ends, data)
    return Words(_hash_words(coded, starts, ends - starts), offsets, starts, ends, data)


def _hash_words(coded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word eight bytes at a time; only longer words take part in the next turn."""
    padded = np.concatenate([coded, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(coded) + 1, "<u8", padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) ^ (eights[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) * _STEP)
    long, done = np.flatnonzero(lengths > 8), 8
    while len(long):
        part = eights[starts[long] + done] & _FIRST_BYTES[np.minimum(lengths[long] - done, 8)]
        hashes[long] = mix(hashes[long] * _STEP + part)
        done += 8
        long = long[lengths[long] > done]
    return hashes


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) of about ``limit`` bytes of text each."""
    if not len(texts):
        return
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def table_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                 limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds little text at a time."""
    for batch in batches:
        for start, end in slices(batch.column(column), limit):
            yield batch.slice(start, end - start)
    batch = None
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system.

    Spark reuses its Python workers. What their allocators hold on to after a task
    would stand beside the memory of the next stage.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def as_lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose rows take ``lengths`` of ``values`` in turn."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
