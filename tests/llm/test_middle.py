"""Texts cut for filling in the middle, against plain Python on small invented texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from candlewatch.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", " été  日本語 \U0001f600 ", "a<P>b", "<S", "x" * 300, "a b " * 400 + "\n\n", "   x"]
TEXTS = {i: text for i, text in enumerate(ODD * 12 + [f"word{i} é" * i for i in range(1, 80)])}


def _rearranged(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 50, 1 << 16])
def test_texts_are_cut_and_rebuilt(spark, frame_bytes):
    rows = [(i, text, "x", 0) for i, text in TEXTS.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    result = fill_in_middle.fill_in_middle(fill_in_middle.store_frames(documents, frame_bytes))
    texts = {r.doc_id: r.text for r in fill_in_middle.output_texts(result).collect()}
    got = {r.doc_id: r for r in fill_in_middle.digests(result).collect()}
    expected = {i: _rearranged(i, text) for i, text in TEXTS.items()}
    assert {i: (r.n, r.form, r.prefix_chars, r.middle_chars, texts[i]) for i, r in got.items()} == expected
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}
    for i, text in TEXTS.items():
        assert got[i].output_sha256 == hashlib.sha256(expected[i][-1].encode()).hexdigest()
        assert got[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents_give_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    result = fill_in_middle.fill_in_middle(fill_in_middle.store_frames(nothing))
    assert fill_in_middle.digests(result).isEmpty() and fill_in_middle.output_texts(result).isEmpty()
