"""Text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a logistic model minimises the non-negative
unbiased risk. With a share ``p`` of good texts, the risk on bad ones is the
unlabelled texts' minus ``p`` times the good texts' risk of being called bad; where
that difference falls below zero the model overfits, and the step is taken
against it instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PLAIN, split_words, table_slices, text_bytes
from .work import small_batches

#: Largest numbers of good and of unlabelled texts that a fit looks at.
MOST_GOOD = 10_000
MOST_UNLABELLED = 20_000
STEPS = 400
RATE = 0.03


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    mean: np.ndarray
    spread: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """Numbers that describe each text's form, a row per text."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    size = np.diff(bounds)
    # Letters of all alphabets weigh the same, so a language is not a quality.
    kinds = np.arange(256)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 97, 65, 48, 128
    seen = np.bincount(np.repeat(np.arange(n), size) * 256 + kinds[data], minlength=n * 256)
    shares = seen.reshape(n, 256)[:, :129] / np.maximum(size, 1)[:, None]
    words = split_words(texts, PLAIN)
    count = np.diff(words.offsets)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in
                         zip(words.offsets[:-1], words.offsets[1:], strict=True)])
    long = np.maximum(count, 1)
    more = [np.log1p(count), count / np.maximum(size, 1), distinct / long,
            distinct / np.sqrt(long), size == 0]
    return np.column_stack([np.sqrt(shares), *more])


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows, drawn by hash of their id."""
    share = most / max(rows.count(), 1)
    drawn = rows if share >= 1 else rows.where(
        F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return drawn.limit(most)


def _described(documents: DataFrame) -> np.ndarray:
    """Features of a bounded number of documents, on the driver."""
    def run(batches):
        for batch in table_slices(batches):
            found = features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found])], ["row"])

    rows = documents.select("text").transform(small_batches).mapInArrow(run, "row binary").toPandas()["row"]
    width = features(pa.array([""])).shape[1]
    return np.array([np.frombuffer(row, np.float32) for row in rows], float).reshape(-1, width)


def fit_quality(good: DataFrame, unlabelled: DataFrame, share_good: float) -> QualityModel:
    """Fit on up to ``MOST_GOOD`` and ``MOST_UNLABELLED`` rows with ``doc_id, text``.

    ``share_good`` is the class prior: the estimated share of good texts among
    the unlabelled ones. Without good or unlabelled rows every score is the prior.
    """
    positive = _described(_sample(good, MOST_GOOD))
    mixed = _described(_sample(unlabelled, MOST_UNLABELLED))
    prior = min(max(share_good, 0.01), 0.99)
    start = float(np.log(prior / (1 - prior)))
    width = positive.shape[1]
    if not len(positive) or not len(mixed):
        return QualityModel(np.zeros(width), start, np.zeros(width), np.ones(width))
    mean, spread = mixed.mean(0), mixed.std(0) + 1e-3
    positive, mixed = (positive - mean) / spread, (mixed - mean) / spread
    weights, bias = np.zeros(width), start
    moment, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        on_good, on_mixed = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
                             for x in (positive, mixed))
        # Logistic losses: -log(s) for calling a text good, -log(1 - s) for bad.
        bad_risk = (-np.log1p(-on_mixed + 1e-12).mean() + prior * np.log1p(-on_good + 1e-12).mean())
        pull_good, pull_mixed = -(1 - on_good) / len(positive), on_mixed / len(mixed)
        as_bad = on_good / len(positive)
        if bad_risk >= 0:
            of_good, of_mixed = prior * (pull_good - as_bad), pull_mixed
        else:
            of_good, of_mixed = prior * as_bad, -pull_mixed
        slope = np.append(of_good @ positive + of_mixed @ mixed + 1e-3 * weights,
                          of_good.sum() + of_mixed.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        move = RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(weights, float(bias), mean, spread)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better) and ``predicted`` (1 from 0.5).

    Only ``text`` is looked at; a null text scores like an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in table_slices(batches):
            fit = shared.value
            rows = (features(batch.column("text")) - fit.mean) / fit.spread
            score = 1 / (1 + np.exp(-np.clip(rows @ fit.weights + fit.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        run, "doc_id long, score double, predicted int")
