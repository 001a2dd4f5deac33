"""Language identification with error-correcting output codes.

Each language has a binary codeword. For each bit a binary classifier on
hashed byte trigrams tells the languages with a 1 from those with a 0; its
weights are log ratios of trigram counts, which all training texts contribute
to. The codeword with the smallest weighted loss over the bits names the
language, and a text whose best two codewords are close is flagged as ambiguous.
The nearest codeword may still be far: a long text whose trigrams are much rarer in
the named language than in that language's own texts is in none that was learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_bytes, byte_table, table_slices
from .work import small_batches

BUCKETS = 1 << 15
#: Up to this many languages each split of them is a bit; beyond, random splits.
EXHAUSTIVE = 5
MOST_LANGUAGES = 500
UNKNOWN = "und"
#: Mean margins are about 1; this turns them into losses that tell codewords apart.
SHARPNESS = 4.0
AMBIGUOUS = 0.6
#: Texts of so many trigrams or more can be in no learned language.
LONG = 200
#: How much rarer their trigrams are then, as a mean logarithm. Most texts of a language
#: stay within 1 of its mean, and other languages in the same script are 4 to 6 away.
FAR = 3.3

_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)
_SYMBOLS = r"[^\p{L}\p{M}\x00-\x7F]+"


@dataclass
class LanguageModel:
    languages: list[str]
    #: Codewords of -1 and 1, a row per language.
    code: np.ndarray
    #: Trigram weights, a column per bit.
    weights: np.ndarray
    #: What a wrong bit costs: how well its two sides differ.
    reliability: np.ndarray
    #: Log share of each trigram, a row per language, and its mean over texts of the language.
    shares: np.ndarray
    usual: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte trigram with a letter, and the text it is in."""
    data, bounds = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = _LETTERS[data].astype(np.uint32)
    codes = coded[:-2] << np.uint32(16) | coded[1:-1] << np.uint32(8) | coded[2:]
    inside = codes != 0
    for cut in (1, 2):
        ends = bounds[1:-1] - cut
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    at = np.flatnonzero(inside)
    buckets = (codes[at] * np.uint32(2654435761)) >> np.uint32(32 - 15)
    return buckets.astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, bounds)))


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per class: all splits in two for a few classes, else
    random splits, about ten times log2(n)."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= EXHAUSTIVE:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, float).T.reshape(n, -1)
    rng, bits = np.random.default_rng(n), int(np.ceil(10 * np.log2(n)))
    draws = [rng.choice([-1.0, 1.0], (n, bits)) for _ in range(50)]

    def apart(code: np.ndarray) -> float:
        same = code @ code.T
        np.fill_diagonal(same, -bits)
        return -same.max() - bits * (np.abs(code.sum(0)) == n).any()

    return max(draws, key=apart)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of every row; rows where either is null are skipped."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in table_slices(batches):
            langs = batch.column("lang").dictionary_encode()
            names, of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            buckets, text = _trigrams(batch.column("text"))
            seen = np.bincount(of[text] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
            for name, row in zip(names, seen.reshape(-1, BUCKETS), strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            some = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(some), "bucket": some, "seen": row[some]})

    counts = (labelled.transform(small_batches).mapInArrow(count, "lang string, bucket long, seen long")
              .groupBy("lang", "bucket").agg(F.sum("seen").alias("seen"))
              .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"),
                                   F.collect_list("seen").alias("seen"), F.sum("seen").alias("n"))
              .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect())
    counts = sorted(counts, key=lambda row: row["lang"])
    shares, usual = np.full((len(counts), BUCKETS), 0.5), np.zeros(len(counts))
    for i, found in enumerate(counts):
        seen = np.array(found["seen"], float)
        shares[i, found["buckets"]] += seen
        # Each trigram is judged by the others, as one of a new text would be.
        usual[i] = (seen * np.log((seen - 0.5) / (shares[i].sum() - 1))).sum() / seen.sum()
    shares /= shares.sum(1, keepdims=True)
    code = codewords(len(counts))
    weights, reliability = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1])
    for bit, column in enumerate(code.T):
        ones, zeros = shares[column > 0].mean(0), shares[column < 0].mean(0)
        ratio = np.log(ones / zeros)
        reliability[bit] = ((ones - zeros) * ratio).sum() / 2
        weights[:, bit] = ratio / max(reliability[bit], 1e-9)
    return LanguageModel([row["lang"] for row in counts], code, weights,
                         reliability / max(reliability.mean(), 1e-9) if len(reliability) else reliability,
                         np.log(shares).astype(np.float32), usual)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; null has none."""
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)


def _decode(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest language of each text, its score, and whether the text is long and far even from it."""
    buckets, text = _trigrams(texts)
    seen = np.bincount(text, minlength=len(texts))
    margins = np.zeros((len(texts), model.code.shape[1]))
    for bit in range(margins.shape[1]):
        margins[:, bit] = np.bincount(text, model.weights[:, bit][buckets], minlength=len(texts))
    margins /= np.maximum(seen, 1)[:, None]
    loss = np.stack([(np.logaddexp(0, -SHARPNESS * margins * word) * model.reliability).sum(1)
                     for word in model.code], axis=1)
    chance = np.exp(loss.min(1, initial=np.inf)[:, None] - loss)
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    closeness = np.bincount(text, model.shares[best[text], buckets], minlength=len(texts)) / np.maximum(seen, 1)
    return best, chance.max(1), (seen >= LONG) & (closeness < model.usual[best] - FAR)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Nearest language of each text, its score, and whether the text is in none that was learned."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    best, score, far = _decode(texts, model)
    again = np.flatnonzero(far)
    if len(again):
        # Trigrams take symbols outside ASCII for letters. Many emoji don't make a text foreign.
        plain = pc.replace_substring_regex(texts.take(pa.array(again)), _SYMBOLS, " ")
        best[again], score[again], far[again] = _decode(plain, model)
    written = has_letter(texts)
    return ([model.languages[b] if w else UNKNOWN for b, w in zip(best, written, strict=True)],
            np.where(written, score, 0.0), far & written)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``unlearned`` to ``doc_id``.

    Only ``text`` is looked at. ``lang_pred`` is the nearest learned language. Texts that
    are null or have no letter get ``und`` and a score of 0, as does every text if no
    language was learned. ``unlearned`` marks long texts that are far even from the nearest.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in table_slices(batches):
            names, score, far = predict(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array(score < AMBIGUOUS), pa.array(far)],
                ["doc_id", "lang_pred", "score", "ambiguous", "unlearned"])

    return documents.select("doc_id", "text").transform(small_batches).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean, unlearned boolean")
