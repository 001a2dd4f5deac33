"""Web archives of Zstandard-compressed WARC records (``.warc.zst``).

An archive opens with a skippable frame that holds a compression dictionary;
each record is a frame of its own. Pages with equal payloads are stored once,
as a ``response``, and the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import keep, shared_folder, small_batches

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTANDARD_FRAME = b"\x28\xb5\x2f\xfd"
#: Payload bytes after which a task begins another archive.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20
LEVEL = 3
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = re.compile(r"<urn:x-page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One uncompressed record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: list[bytes]) -> bytes:
    """An archive of the records; its dictionary is trained on the first ones."""
    import zstandard

    samples, size = [], 0
    for one in records:
        if size > TRAINING_BYTES:
            break
        samples.append(one[: 64 << 10])
        size += len(samples[-1])
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
        head, options = trained.as_bytes(), {"dict_data": trained}
    except zstandard.ZstdError:  # too few records to learn from
        head, options = b"", {}
    packer = zstandard.ZstdCompressor(level=LEVEL, **options)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(head)), head, *map(packer.compress, records)])


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame, decoded with the archive's dictionary."""
    import zstandard

    at, options = 0, {}
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", archive, 4)[0]
        at, head = 8 + size, archive[8: 8 + size]
        if len(head) < size:
            raise ValueError("dictionary frame is cut off")
        if head.startswith(ZSTANDARD_FRAME):
            head = zstandard.ZstdDecompressor().decompressobj().decompress(head)
        if head:
            options["dict_data"] = zstandard.ZstdCompressionDict(head)
    reader = zstandard.ZstdDecompressor(**options)
    while at < len(archive):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("last frame is cut off")
            parts.append(frame.decompress(archive[at: at + 8192]))
            at += min(8192, len(archive) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def parse_record(raw: bytes) -> dict:
    """Fields of a record; raises ``ValueError`` where it breaks its own headers."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not gap:
        raise ValueError("not a WARC record")
    headers = _headers(head)
    size = headers.get("content-length", "")
    if not size.isdigit() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("Content-Length does not match the record")
    page, kind = _PAGE.fullmatch(headers.get("warc-record-id", "")), headers.get("warc-type")
    if not page or kind not in ("response", "revisit"):
        raise ValueError("unknown record id or type")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _headers(http).get("content-length", "")
    if not length.isdigit():
        raise ValueError("HTTP header without Content-Length")
    digest, refers_to = headers.get("warc-payload-digest", "").removeprefix("sha1:"), None
    if kind == "response" and (len(payload) != int(length) or payload_digest(payload) != digest):
        raise ValueError("payload does not match its length or digest")
    if kind == "revisit":
        refers_to = _PAGE.fullmatch(headers.get("warc-refers-to", ""))
        if payload or not refers_to:
            raise ValueError("revisit with a payload or without a reference")
    return {"page_id": int(page[1]), "url": headers.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": int(length), "payload_digest": digest,
            "refers_to": int(refers_to[1]) if refers_to else None,
            "payload": payload if kind == "response" else None}


def address(folder: str) -> str:
    """A folder of Hadoop's file systems as Arrow's name it: ``s3a`` is ``s3`` there, and
    what has no scheme, or ``file:`` with one slash, is a mounted folder."""
    scheme, colon, path = folder.partition(":")
    if not colon or scheme == "file":
        return "file:///" + (path if colon else folder).lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{path}"


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives; returns them as files.

    Of equal payloads of at least ``least_bytes``, the page with the smallest
    id is the response. A null html is an empty payload. ``folder`` is a new folder
    that driver and executors share, by default under the checkpoint folder. Object
    stores are written with the credentials that Arrow finds on the executors.
    The result has the columns of Spark's ``binaryFile`` source and holds only
    archives of tasks that ended well, so a repeated task leaves nothing double.
    """
    spark = pages.sparkSession
    folder = folder or shared_folder(spark, "archives")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    first = sized.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    told = sized.join(first, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first"))
        .alias("refers_to"))
    if least_bytes:
        told = told.withColumn("refers_to", F.when(F.length("payload") >= least_bytes, F.col("refers_to")))

    def write(batches):
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(address(folder))
        store.create_dir(root, recursive=True)

        def close(records: list[bytes]) -> pa.RecordBatch:
            name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(compress(records))
            return pa.RecordBatch.from_pydict({"name": [name], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                payload = row["payload"]
                records.append(record(row["page_id"], row["url"], payload, payload_digest(payload),
                                      row["refers_to"], date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    written = keep(told.transform(small_batches).mapInArrow(write, "name string, records long"), "archive-names")
    if written.isEmpty():
        return spark.createDataFrame(
            [], "path string, modificationTime timestamp, length long, content binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.join(written.select("name"), F.element_at(F.split("path", "/"), -1) == F.col("name"),
                      "left_semi")


def read_archives(files: DataFrame) -> DataFrame:
    """Records of archives given as ``path, content`` (Spark's ``binaryFile`` source).

    Returns ``path, page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload, error``. A record that breaks its headers or lengths is a row
    with its ``error``; so is what follows a damaged frame, as the next one can't be found.
    """
    fields = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema([("path", pa.string()), *zip(fields, kinds, strict=True), ("error", pa.string())])

    def parsed(path: str, content: bytes) -> Iterator[dict]:
        import zstandard

        try:
            for raw in frames(content):
                try:
                    yield parse_record(raw) | {"path": path}
                except ValueError as broken:
                    yield {"path": path, "error": str(broken)}
        except (ValueError, zstandard.ZstdError) as broken:
            yield {"path": path, "error": f"damaged archive: {broken}"}

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for row in parsed(path.as_py(), content.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").transform(small_batches).mapInArrow(
        read, "path string, page_id long, url string, record_type string, payload_bytes long, "
        "payload_digest string, refers_to long, payload binary, error string")
