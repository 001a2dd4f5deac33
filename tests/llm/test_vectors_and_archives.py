"""Vector links against all pairs, and web archives against what was written."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candlewatch.llm import lattice, warc
from candlewatch.llm.work import BATCH_BYTES, small_batches


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 32))
    near = base[0] + 0.15 * rng.standard_normal((90, 32))  # more than a cell pairs by join
    rows = [*base, *near, base[1], 2 * base[1]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x")
                                   for i, v in enumerate([*rows, *odd])],
                                  "vec_id long, embedding array<double>, links string")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[row].min() for row in linked])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in lattice.near_duplicate_vectors(table).collect()}
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(rows))}
    assert got == expected | {i: (0, i, True) for i in range(len(rows), len(rows) + len(odd))}
    assert lattice.near_duplicate_vectors(table.limit(0)).isEmpty()


@pytest.mark.parametrize("at_once", [1, 3, 2048])
@pytest.mark.parametrize("cut", [0, 25])
def test_pairs_count_in_the_first_crowded_cell_where_they_meet(monkeypatch, at_once, cut):
    """One cell's group against a loop over all its pairs, with one part and with two."""
    monkeypatch.setattr(lattice, "CELLS_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    unit = rng.standard_normal((60, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    probed = [sorted({7, *rng.choice(12, 3).tolist()}) for _ in unit]
    own = [[c for c in cells if rng.random() < 0.5] for cells in probed]
    copies = rng.integers(1, 4, len(unit))
    group = pd.DataFrame({"vec_id": np.arange(60), "copies": copies, "cell": 7, "part": (np.arange(60) < cut) * -1,
                          "unit": list(unit), "crowded": probed, "crowded_own": own})
    links = np.zeros(60, int)
    for i, j in combinations(range(60), 2):
        met = [c for c in set(probed[i]) & set(probed[j]) if c in own[i] or c in own[j]]
        if min(met, default=99) == 7 and unit[i] @ unit[j] >= 0.5 and (not cut or i < cut <= j):
            links[i] += copies[j]
            links[j] += copies[i]
    found = lattice._links_in_group(group, 0.5)
    assert dict(zip(found["vec_id"], found["links"], strict=True)) == {i: n for i, n in enumerate(links) if n}


def test_archives_give_back_all_pages(spark):
    pages = [(i, None if i == 3 else f"http://example.com/{i}\r\nx", None if i in (5, 6) else f"<p>{i // 2}</p>" * 50)
             for i in range(40)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, sha1 string")
    files = warc.write_archives(table)
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    first: dict[str, int] = {}
    for i, _, html in pages:
        payload = (html or "").encode()
        earlier = first.setdefault(payload, i)
        assert got[i].error is None and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == warc.payload_digest(payload)
        assert got[i].refers_to == (None if earlier == i else earlier)
        assert got[i].payload == (bytearray(payload) if earlier == i else None)
    assert warc.read_archives(warc.write_archives(table.limit(0))).isEmpty()


def test_damaged_records_are_reported(spark):
    """The damage is made up: a wrong length, a wrong digest and a cut-off frame."""
    good = warc.record(1, None, b"abc", warc.payload_digest(b"abc"), None, "2025-01-01T00:00:00Z")
    records = [good, good.replace(b"abc", b"abcd"), good.replace(b"abc", b"abd")]
    archive = warc.compress(records)
    table = spark.createDataFrame([("a", bytearray(archive)), ("b", bytearray(archive[:-3])), ("c", bytearray())],
                                  "path string, content binary")
    got = {path: [r.error for r in warc.read_archives(table).where(f"path = '{path}'").collect()] for path in "abc"}
    assert got["a"][0] is None and all(got["a"][1:]) and len(got["a"]) == 3
    assert got["b"][-1].startswith("damaged archive") and got["c"] == []


def test_archive_folders_of_hadoop_are_named_as_arrow_does():
    assert warc.address("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert warc.address("hdfs://name:8020/a") == "hdfs://name:8020/a"
    assert warc.address("file:/mnt/a") == warc.address("file:///mnt/a") == warc.address("/mnt/a") == "file:///mnt/a"


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 10000) as text")
    found = texts.transform(small_batches).mapInArrow(sizes, "rows long, size long").toPandas()
    assert found["rows"].sum() == 3000
    assert found["size"].max() < 2 * BATCH_BYTES
