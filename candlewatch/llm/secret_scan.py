"""Secrets in documents: long tokens that a random forest tells from harmless ones.

Candidates are runs of 16 or more letters, digits and ``+ / _ -``. What the
forest sees of each: its length, how its characters follow each other, how much
of it dictionary words cover, whether it is part of a path, and which words
come before it. It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PLAIN, split_words, table_slices, text_bytes
from .work import small_batches

LEAST_LENGTH = 16
#: About how many findings of each label a fit looks at.
MOST_FINDINGS = 40_000
TREES, DEPTH = 24, 8
REPLACEMENT = "[SECRET]"

_RUN = re.compile(rb"[A-Za-z0-9+/_\-]{%d,}" % LEAST_LENGTH)
_NAME = re.compile(r"[a-z]+")
#: Names that say that what is assigned to them is secret.
SECRET_NAMES = ("token", "secret", "password", "passwd", "apikey", "api_key", "access_key",
                "private_key", "credential", "auth")
_ASSIGNED = r"(?i)(" + "|".join(SECRET_NAMES) + r")[\w-]*[\"']?\s*[:=]\s*[\"']?$"


@dataclass
class SecretModel:
    forest: RandomForestClassificationModel | None
    #: Log likelihood of each character after another, in ordinary words.
    follows: np.ndarray
    #: Four-letter parts of dictionary words.
    parts: frozenset
    #: How much more often a word stands before a secret than before another finding.
    neighbours: dict


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate in every text: ``doc_id``, ``start`` and ``stop`` (bytes in
    UTF-8), ``value``, ``word`` (what white space delimits around it) and
    ``before`` (up to 40 bytes in front of it). Null texts have none."""
    def find(batches):
        for batch in table_slices(batches):
            words = split_words(batch.column("text"), PLAIN)
            raw = words.data.tobytes()
            _, begins = text_bytes(batch.column("text"))
            document = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            ids, rows = batch.column("doc_id").to_pylist(), []
            for i in np.flatnonzero(words.ends - words.starts >= LEAST_LENGTH).tolist():
                word, at = raw[words.starts[i]: words.ends[i]], int(words.starts[i])
                begin = int(begins[document[i]])
                for run in _RUN.finditer(word):
                    start = at + run.start()
                    before = raw[max(begin, start - 40): start].decode("utf-8", "ignore")
                    rows.append((ids[document[i]], start - begin, at + run.end() - begin,
                                 run.group().decode(), word[:200].decode("utf-8", "ignore"), before))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "stop", "value", "word", "before"])

    return documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        find, "doc_id long, start long, stop long, value string, word string, before string")


def label_by_assignment(found: DataFrame) -> DataFrame:
    """Label findings by a reviewer's rule of thumb: secret (1) if assigned to a
    name that says so and neither a number nor all letters, else harmless (0)."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return found.withColumn("label", (F.col("before").rlike(_ASSIGNED) & mixed).cast("int"))


def _words_before(before: str) -> list[str]:
    return _NAME.findall(before.lower())[-3:]


def _describe(value: str, word: str, before: str, model: SecretModel) -> list[float]:
    codes = np.frombuffer(value.lower().encode(), np.uint8)
    kinds = np.where(codes < 65, 0, 1)
    parts = [value[i: i + 4].lower() for i in range(len(value) - 3)]
    near = [model.neighbours.get(w, 0.0) for w in _words_before(before)]
    return [float(len(value)), float(model.follows[codes[:-1], codes[1:]].mean()),
            float((kinds[1:] != kinds[:-1]).mean()), float(kinds.mean()),
            sum(p in model.parts for p in parts) / len(parts),
            float(word.count("/") + word.count("\\")), float("://" in word or word[:1] in "/.~"),
            max(near, default=0.0), min(near, default=0.0)]


def _described(found: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``features`` to findings."""
    spark = found.sparkSession
    shared = spark.sparkContext.broadcast(
        SecretModel(None, model.follows, model.parts, model.neighbours))
    names = found.columns

    def run(batches):
        for batch in batches:
            texts = [batch.column(c).to_pylist() for c in ("value", "word", "before")]
            rows = [_describe(*x, shared.value) for x in zip(*texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*names, "features"])

    schema = ", ".join(f"`{n}` {t}" for n, t in found.dtypes)
    return found.transform(small_batches).mapInArrow(run, f"{schema}, features array<double>")


def _draw(labelled: DataFrame) -> DataFrame:
    """All findings of a rare label, and about ``MOST_FINDINGS`` of a frequent one."""
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30))
    kept = F.lit(False)
    for label, size in sizes.items():
        share = min(1.0, MOST_FINDINGS / size)
        kept |= (F.col("label") == label) & (draw < int(share * (1 << 30)))
    return labelled.where(kept)


def fit_secrets(labelled: DataFrame) -> SecretModel:
    """Learn from findings ``value, word, before`` with a ``label`` of 0 or 1.

    Secrets are rare, so each label is thinned out by itself, and only beyond
    ``MOST_FINDINGS`` rows. Rows that are equal in all columns are drawn together.
    With labels of one kind only there is nothing to tell apart, and
    ``find_secrets`` will report nothing.
    """
    spark = labelled.sparkSession
    rows = _draw(labelled.where("label is not null")).select("value", "word", "before", "label").collect()
    harmless = [r for r in rows if r["label"] == 0]
    counts = np.ones((256, 256))
    dictionary: Counter = Counter()
    for row in harmless:
        for name in _NAME.findall(f"{row['before']} {row['value']}".lower()):
            codes = np.frombuffer(name.encode(), np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
            dictionary.update(name[i: i + 4] for i in range(len(name) - 3))
    follows = np.log(counts / counts.sum(1, keepdims=True))
    near = [Counter(w for r in rows if r["label"] == label for w in set(_words_before(r["before"])))
            for label in (0, 1)]
    secrets = len(rows) - len(harmless)
    neighbours = {w: float(np.log((near[1][w] + 0.5) / (secrets + 1) * (len(harmless) + 1)
                                  / (near[0][w] + 0.5))) for w in near[0] | near[1]}
    # Rare words say nothing about secrets in general.
    neighbours = {w: v for w, v in neighbours.items() if near[0][w] + near[1][w] >= 5}
    model = SecretModel(None, follows, frozenset(p for p, n in dictionary.items() if n > 1), neighbours)
    if not harmless or not secrets:
        return model
    # Each finding also trains without its neighbours: a secret may stand anywhere.
    table = [(_describe(r["value"], r["word"], before, model), float(r["label"]),
              0.5 / (secrets if r["label"] else len(harmless)) * len(rows))
             for r in rows for before in (r["before"], "")]
    training = spark.createDataFrame(table, "features array<double>, label double, weight double")
    model.forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(
        training.withColumn("features", array_to_vector("features")))
    return model


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """The candidates that the forest calls secret, with its ``score`` (0.5 to 1).

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id, start, stop,
    value, score``; positions are bytes of the text in UTF-8.
    """
    found = candidates(documents)
    if model.forest is None:
        return found.select("doc_id", "start", "stop", "value", F.lit(0.0).alias("score")).where("false")
    scored = model.forest.transform(
        _described(found, model).withColumn("features", array_to_vector("features")))
    return scored.withColumn("score", vector_to_array("probability")[1]).where("score > 0.5").select(
        "doc_id", "start", "stop", "value", "score")


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with each found secret replaced by ``[SECRET]``.

    Columns and their order stay as they are, whatever they are called; ``n_chars``, if
    there is one, follows the new text. Null texts stay null, and no findings change nothing.
    """
    names = documents.columns
    added = "_".join(["spans", *names])  # longer than any column, so like none of them
    spans = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(added))

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column(added).to_pylist()):
                if spans and texts[i] is not None:
                    raw, parts, end = texts[i].encode(), [], 0
                    for span in spans:
                        parts += [raw[end: span["start"]].decode(), REPLACEMENT]
                        end = span["stop"]
                    texts[i] = "".join([*parts, raw[end:].decode()])
            columns = {n: batch.column(n) for n in names}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    out = documents.join(spans, "doc_id", "left").select(*names, added).transform(small_batches).mapInArrow(
        cut, documents.schema)
    if "n_chars" in names:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return out.select(*names)
