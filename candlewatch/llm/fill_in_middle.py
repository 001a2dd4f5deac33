"""Fill-in-the-middle training texts, rearranged as seekable compressed frames.

Each text is stored as independent Zstandard frames of whole units, with the number of
units and code points before each frame. A cut after so many units is found by these
counts, so only the frame that holds it is decompressed. Prefix, middle and suffix are
then put in their new order: frames between the cuts move as they are, and only cut ones
are compressed anew. The frames of a result in a row are one valid Zstandard stream.

A unit is a run of white space with the word after it, or white space at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .words import PLAIN, as_lists, table_slices, text_bytes
from .work import keep, small_batches

#: Bytes of text in a frame; the unit that passes this size ends it.
FRAME_BYTES = 64 << 10
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts (0 prefix, 1 middle, 2 suffix) in each form, each after its marker.
FORMS = {"psm": [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], "spm": [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)]}

_STORED = ("doc_id long, n long, marked boolean, units array<long>, chars array<long>, "
           "frames array<binary>")
_RESULT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
           "frames array<binary>")


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the units of consecutive texts end in their bytes."""
    word = PLAIN[data] != 0
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def code_points(data: np.ndarray) -> int:
    """Number of code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def store_frames(documents: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``text`` of each document as frames and return the written table.

    Null and empty texts have no frames. Columns: ``doc_id``, number of units ``n``,
    whether the text holds one of the markers (``marked``), and per frame the units and
    code points before it (``units``, ``chars``) and its bytes (``frames``). Other
    columns of ``documents`` are ignored.
    """
    def run(batches):
        import zstandard

        packer = zstandard.ZstdCompressor(level=LEVEL)
        for batch in table_slices(batches):
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            data, bounds = text_bytes(texts)
            ends = unit_ends(data, bounds)
            offsets = np.searchsorted(ends, bounds, side="right")
            units, chars, frames, counts = [], [], [], []
            for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                own = ends[offsets[i]: offsets[i + 1]]
                # Number of units up to the end of each frame.
                full = np.searchsorted(own, np.arange(start + frame_bytes, end, frame_bytes)) + 1
                upto = np.unique(np.append(full, len(own))) if end > start else full[:0]
                done = points = 0
                for k in upto.tolist():
                    part = data[start: own[k - 1]]
                    units.append(done)
                    chars.append(points)
                    frames.append(packer.compress(part))
                    done, start = k, int(own[k - 1])
                    points += code_points(part) if k < len(own) else 0
                counts.append(len(upto))
            marked = np.logical_or.reduce([
                pc.match_substring(texts, m.decode()).to_numpy(zero_copy_only=False)
                for m in (PREFIX, SUFFIX, MIDDLE)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(marked),
                 as_lists(np.array(units, np.int64), counts, pa.int64()),
                 as_lists(np.array(chars, np.int64), counts, pa.int64()),
                 as_lists(frames, counts, pa.binary())],
                ["doc_id", "n", "marked", "units", "chars", "frames"])

    return keep(documents.select("doc_id", "text").transform(small_batches).mapInArrow(run, _STORED), "frames")


def draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id and the seed only."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4], "big") for i in range(0, 16, 4)]


class _Text:
    """A stored text whose cut frames are decompressed on demand."""

    def __init__(self, units: list[int], chars: list[int], frames: list[bytes], reader, packer):
        self.units, self.chars, self.frames = units, chars, frames
        self.reader, self.packer, self.read = reader, packer, {}

    def _frame(self, i: int) -> bytes:
        if i not in self.read:
            self.read[i] = self.reader.decompress(self.frames[i])
        return self.read[i]

    def cut(self, after: int) -> tuple[int, int, int]:
        """Frame, byte in it and code points of the text before the end of unit ``after``."""
        if not after:
            return 0, 0, 0
        i = int(np.searchsorted(self.units, after)) - 1
        data = np.frombuffer(self._frame(i), np.uint8)
        end = int(unit_ends(data, np.array([0, len(data)]))[after - self.units[i] - 1])
        return i, end, self.chars[i] + code_points(data[:end])

    def part(self, start: tuple, end: tuple | None) -> Iterator[bytes]:
        """Frames of the text between two cuts; ``None`` is the end of the text."""
        last = len(self.frames) if end is None else end[0]
        for i in range(start[0], min(last + 1, len(self.frames))):
            begin = start[1] if i == start[0] else 0
            stop = end[1] if end is not None and i == last else None
            if not begin and stop is None:
                yield self.frames[i]
            elif piece := self._frame(i)[begin:stop]:
                yield self.packer.compress(piece)


def fill_in_middle(stored: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80
                   ) -> DataFrame:
    """Rearrange texts of ``store_frames`` so that a model learns to fill in their middle.

    Of the documents ``percent`` are cut after two random numbers of units. Of these
    ``percent_spm`` become suffix, prefix, middle (``spm``), the others prefix, suffix,
    middle (``psm``), each part after its marker. The rest, empty texts and texts that hold
    a marker stay as they are (``plain``). The draws depend on seed and ``doc_id`` only.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, frames``; the two lengths are in
    code points and null for plain texts. ``output_texts`` gives the texts.
    """
    def run(batches):
        import zstandard

        packer, reader = zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()
        markers = {m: packer.compress(m) for m in (PREFIX, SUFFIX, MIDDLE)}

        def one(row: dict) -> tuple:
            first, second, rearrange, spm = draws(row["doc_id"], seed)
            n = row["n"]
            if not n or row["marked"] or rearrange % 100 >= percent:
                return row["doc_id"], n, "plain", None, None, row["frames"]
            form = "spm" if spm % 100 < percent_spm else "psm"
            text = _Text(row["units"], row["chars"], row["frames"], reader, packer)
            a, b = (text.cut(k) for k in sorted((first % (n + 1), second % (n + 1))))
            bounds = [((0, 0), a), (a, b), (b, None)]
            frames = [x for marker, part in FORMS[form] for x in (markers[marker], *text.part(*bounds[part]))]
            return row["doc_id"], n, form, a[2], b[2] - a[2], frames

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [one(row) for row in batch.slice(start, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
    return stored.transform(small_batches).mapInArrow(run, _RESULT)


def original_order(frames: list[bytes], form: str, contents) -> Iterator[bytes]:
    """The text before it was rearranged, frame by frame.

    ``contents`` decompresses a frame. The markers are frames of their own, and no other
    frame of a rearranged text reads the same.
    """
    if form == "plain":
        yield from map(contents, frames)
        return
    parts, part = {}, None
    of = dict(FORMS[form])
    for i, frame in enumerate(frames):
        # Frames of three bytes take a few more; longer ones need not be looked into.
        marker = contents(frame) if len(frame) < 32 else None
        if marker in of:
            part = parts.setdefault(of[marker], [])
        else:
            part.append(i)
    for k in range(3):
        yield from (contents(frames[i]) for i in parts[k])


def output_texts(rearranged: DataFrame) -> DataFrame:
    """``doc_id, form, text`` of the results of ``fill_in_middle``."""
    def run(batches):
        import zstandard

        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [b"".join(map(reader.decompress, frames)).decode()
                         for frames in rows.column("frames").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("form"), pa.array(texts, pa.string())],
                    ["doc_id", "form", "text"])

    return rearranged.select("doc_id", "form", "frames").transform(small_batches).mapInArrow(
        run, "doc_id long, form string, text string")


def digests(rearranged: DataFrame) -> DataFrame:
    """SHA-256 of each result of ``fill_in_middle`` and of the text rebuilt from it.

    Frames are streamed in order, one decompressed at a time. Returns the columns of
    ``rearranged`` without ``frames``, then ``output_sha256`` and ``restored_sha256``.
    """
    def run(batches):
        import zstandard

        reader = zstandard.ZstdDecompressor()

        def digest(parts: Iterator[bytes]) -> str:
            found = hashlib.sha256()
            for part in parts:
                found.update(part)
            return found.hexdigest()

        for batch in batches:
            output, restored = [], []
            for frames, form in zip(batch.column("frames"), batch.column("form").to_pylist(), strict=True):
                frames = frames.as_py()
                output.append(digest(map(reader.decompress, frames)))
                restored.append(digest(original_order(frames, form, reader.decompress)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(output, pa.string()),
                                              pa.array(restored, pa.string())],
                                             [*kept, "output_sha256", "restored_sha256"])

    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    return rearranged.select(*kept, "frames").transform(small_batches).mapInArrow(
        run, _RESULT.replace("frames array<binary>", "output_sha256 string, restored_sha256 string"))
