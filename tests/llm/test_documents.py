"""Document operators against plain Python on small invented texts: nulls, empty
and very long texts, ties, repeated rows and extra columns with clashing names."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewatch.llm import (
    backoff_scores,
    decontaminate,
    jaccard_join,
    language,
    packing,
    quality,
    queries,
    repeated_spans,
    secret_scan,
)

RANDOM = random.Random(5)
VOCABULARY = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ing", "or", "ul")]


def _text(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def _texts() -> dict[int, str | None]:
    base, passage = _text(120).split(), _text(40)
    texts: dict[int, str | None] = {
        0: None, 1: "", 2: " \n\t", 3: "Two words", 4: "two WORDS", 5: "a " * 60, 6: _text(5000),
        7: "été  x " + passage, 8: _text(30) + "\n" + passage}
    for i in range(10, 40):  # copies and near copies of one text
        words = list(base)
        for _ in range(i % 4):
            words[RANDOM.randrange(120)] = RANDOM.choice(VOCABULARY)
        texts[i] = " ".join(words)
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    return rows.withColumns({c: F.lit("x") for c in ("component", "start", "n", "score", "label", "a")})


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def _words(text: str | None, lower: bool = True) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def _jaccard_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component of each text, from a comparison of all pairs."""
    sets = {}
    for i, text in texts.items():
        w = _words(text)
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label, before = {i: i for i in sets}, None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def _jaccard(documents) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id)
            for r in jaccard_join.jaccard_components(documents).collect()}


def test_jaccard_components_equal_all_pairs(documents, nothing):
    assert _jaccard(documents) == _jaccard_by_all_pairs(TEXTS)
    assert jaccard_join.jaccard_components(nothing).isEmpty()


def test_jaccard_components_of_cut_and_changed_copies(spark):
    """Copies of several lengths, many of them just above or below the threshold."""
    draw, texts = random.Random(11), {}
    bases = [_text(n).split() for n in (25, 60, 150)]
    for i in range(240):
        words = list(bases[i % 3])
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
        cut = draw.randrange(len(words) // 4)
        texts[i] = " ".join(words[cut:] if i % 2 else words[: len(words) - cut])
    expected = _jaccard_by_all_pairs(texts)
    assert 10 < len({component for _, component in expected.values()}) < 230
    assert _jaccard(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_repeats_equal_a_scan_in_order(documents, nothing):
    seen, expected = set(), {}
    for i, text in sorted(TEXTS.items()):
        w = _words(text, lower=False)
        drop = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            if window in seen:
                drop[k: k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(drop), b" ".join(x for x, d in zip(w, drop, strict=True) if not d).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in repeated_spans.remove_repeats(documents).collect()}
    assert got == expected
    assert repeated_spans.remove_repeats(nothing).isEmpty()


def test_backoff_scores_equal_counts(documents, nothing):
    """Five-word n-grams, with every number of words dropped on the way to a known one."""
    words = {i: _words(t) for i, t in TEXTS.items()}
    counts = Counter(tuple(w[k: k + n]) for w in words.values() for n in range(1, 6)
                     for k in range(len(w) - n + 1))
    total, dropped_words = sum(map(len, words.values())), set()

    def score(w: list[bytes]) -> float:
        out = 0.0
        for end in range(1, len(w) + 1):
            longest = min(5, end)
            n = next((n for n in range(longest, 1, -1) if counts[tuple(w[end - n: end])] >= 2), 1)
            gram = tuple(w[end - n: end])
            out += math.log(counts[gram] / (counts[gram[:-1]] if n > 1 else total)) + (longest - n) * math.log(0.4)
            dropped_words.add(longest - n)
        return out

    for r in backoff_scores.score_documents(documents).collect():
        assert r.log_score == pytest.approx(score(words[r.doc_id]))
        assert (r.mean_log_score is None) == (r.n_words == 0)
    assert dropped_words == {0, 1, 2, 3, 4}
    assert backoff_scores.score_documents(nothing).isEmpty()


def test_packing_is_gapless_and_complete(documents, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(documents).toPandas()
    for i, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [ids[k: k + 2048] for k in range(0, len(ids), 2048)]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(p) for p in parts]
        assert pieces["length"].tolist() == [len(p) for p in parts]
    assert set(rows["doc_id"]) == set(TEXTS)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all() and ends.max() <= 2048
    assert packing.pack_documents(nothing).isEmpty()


def test_packing_takes_the_fullest_sequence_with_room():
    """Against a search through all open sequences, for each piece."""
    draw = random.Random(8)
    for most_open in (1, 3, 40):
        lengths = [draw.choice((draw.randint(1, 100), draw.randint(1, 12), 100)) for _ in range(600)]
        free: dict[int, int] = {}  # room in each open sequence, the last one filled at the end
        for size, into, at in zip(lengths, *(x.tolist() for x in packing.pack(np.array(lengths), 100, most_open)),
                                  strict=True):
            fitting = [room for room in free.values() if room >= size]
            if fitting:
                assert free[into] == min(fitting)
            else:
                if len(free) == most_open:
                    fullest = min(free.values())
                    del free[[s for s, room in free.items() if room == fullest][-1]]
                assert into not in free
                free[into] = 100
            room = free.pop(into)
            assert at == 100 - room
            if room > size:
                free[into] = room - size


def test_pipeline_stages_handle_odd_and_empty_tables(spark):
    """Nulls, a repeated text and one document; then no documents at all."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = _text(40)
    docs = spark.createDataFrame([(1, text, None, None, None), (2, text, "aa", "x", 3), (3, None, "aa", None, None),
                                  (4, "", None, "x", 0), (5, "one", "aa", "x", 3)], schema)
    for table, kept in ((docs, [1, 3, 4, 5]), (docs.limit(0), [])):
        for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets):
            table = stage(spark, table, "")
            assert table.columns == docs.columns
            assert sorted(r.doc_id for r in table.collect()) == kept
        assert sorted(r.doc_id for r in corpus_pipeline.pack(spark, table, "").collect()) == kept


def test_benchmark_items_are_found_in_long_texts(spark, documents, nothing):
    inside = " ".join(TEXTS[6].split()[2000:2025])
    items = spark.createDataFrame([(1, inside.upper() + "!"), (2, _text(30)), (3, None), (4, "two words")],
                                  "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(documents, items).collect()] == [(6, 1)]
    assert decontaminate.contaminated(nothing, items).isEmpty()
    assert decontaminate.contaminated(documents, items.limit(0)).isEmpty()


def test_languages_learn_from_labels_only(spark, documents):
    invented = {"aa": "bado kimu rela ", "bb": "schtro gnurf plix ", "cc": "oueille auxoi étion "}
    rows = [(i, invented[lang] * (1 + i % 7), lang) for i in range(30) for lang in invented]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "kimu bado", "bb"), (2, "plix", None), (3, None, "aa"), (4, "12 !", "aa"),
                                   (5, "\U0001f600" * 50, "aa"), (6, "12,50 € " * 9, None), (7, "€ " * 50 + "plix", None)],
                                  "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()}
    assert found.pop(7) != "und"
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und", 6: "und"}
    unlearned = language.fit_languages(asked.limit(0))
    assert {r.lang_pred for r in language.identify(documents, unlearned).collect()} == {"und"}


def _invented_language(seed: int, syllables: str) -> list[str]:
    """Texts of 300 words from 400 invented ones."""
    draw, parts = random.Random(seed), syllables.split()
    words = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(400)]
    return [" ".join(draw.choices(words, k=300)) for _ in range(40)]


def test_long_texts_of_unlearned_languages_are_dropped(spark):
    learned = {"aa": _invented_language(1, "ba do ki mu re la so"), "bb": _invented_language(2, "schtr gnu pli xen orf")}
    other = [*_invented_language(3, "jy vqu hwe zzi fao"), *_invented_language(4, "жы ще бло гри")]
    learned["bb"][-1] = learned["bb"][-1].replace(" ", " \U0001f600\U0001f680\U0001f389 ")
    rows = [(text, lang) for lang, texts in learned.items() for text in texts] + [(text, None) for text in other]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))
    found = language.identify(docs, language.fit_languages(docs)).collect()
    assert {r.lang_pred for r in found} == {"aa", "bb"}
    assert sorted(r.doc_id for r in found if r.unlearned) == list(range(80, len(rows)))


def test_documents_without_labels_keep_all_texts_with_letters(spark):
    rows = [(1, "clean text", None), (2, None, None), (3, "12,50 €", None), (4, "été", None), (5, "日本語\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 4, 5]


def test_quality_tells_noise_from_text(spark):
    rows = [(i, _text(50) if i % 4 else " ".join(w + "###" for w in _text(50).split())) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    model = quality.fit_quality(documents.where("doc_id < 200 and doc_id % 4 > 0"), documents, 0.75)
    got = {r.doc_id: r.predicted for r in quality.score_quality(documents, model).collect()}
    assert np.mean([got[i] == (i % 4 > 0) for i in range(200, 400)]) > 0.97
    assert got[1000] == got[1001]


def test_secrets_are_redacted_and_other_text_stays(spark, documents):
    """The credentials are made up for the test."""
    made_up = "".join(RANDOM.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f"{_text(8)} token = \"{RANDOM.getrandbits(160):040x}\" {_text(4)} {''.join(_text(5).split())}")
            for i in range(60)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    model = secret_scan.fit_secrets(secret_scan.label_by_assignment(secret_scan.candidates(training)))
    text = f"été {''.join(_text(6).split())} token = \"{made_up}\" end"
    asked = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(99, text)], "doc_id long, text string"))
    got = {r.doc_id: r.text for r in secret_scan.redact(asked, secret_scan.find_secrets(asked, model)).collect()}
    assert got == TEXTS | {99: text.replace(made_up, "[SECRET]")}
    clashing = asked.where("doc_id = 99").selectExpr("doc_id", "'x' _spans", "'y' spans", "text", "0 n_chars")
    found = secret_scan.find_secrets(clashing, model)
    assert [tuple(r) for r in secret_scan.redact(clashing, found).collect()] == [
        (99, "x", "y", got[99], len(got[99]))]


def test_rare_secrets_train_the_forest(spark):
    """Six secrets among 60,000 documents. The credentials are made up for the test."""
    harmless = F.concat(F.lit("read docs/guide/chapter_"), F.col("doc_id"), F.lit("/index_page"))
    secret = F.concat(F.lit("token = "), F.sha1(F.col("doc_id").cast("string")))
    rare = F.col("doc_id") % 10_000 == 77
    documents = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.when(rare, secret).otherwise(harmless))
    found = secret_scan.find_secrets(documents, queries.secret_model(documents))
    assert sorted(r.doc_id for r in found.collect()) == [77 + 10_000 * i for i in range(6)]


def test_frequent_labels_are_thinned_out_and_rare_ones_are_not(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "MOST_FINDINGS", 1000)
    labelled = spark.range(20_000).withColumn("label", (F.col("id") % 1000 == 0).cast("int"))
    sizes = {r["label"]: r["count"] for r in secret_scan._draw(labelled).groupBy("label").count().collect()}
    assert sizes[1] == 20 and 800 < sizes[0] < 1200
