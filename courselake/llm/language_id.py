"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed character n-grams (2 to 4 letters, word ends
marked); a linear softmax turns the mean into language probabilities. Both are trained together by
stochastic gradient descent in numpy on a bounded sample. Temperature and rejection threshold are
calibrated on sampled texts kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
SIZES = (2, 3, 4)
UNDETERMINED = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to its lower-case letter; 0 for anything that isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _codes(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def _buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """Bucket 1.. of the n-gram starting at each position; 0 where it spans a word end. Drops the last 3 positions."""
    n = len(codes) - max(SIZES) + 1
    mixed = np.zeros(n, np.uint32)
    for k in range(size):
        mixed = (mixed ^ (codes[k:n + k] * _FACTORS[k])) * np.uint32(0x01000193) + np.uint32(size)
    inner = codes[1:n + 1] > 0 if size > 2 else (codes[:n] > 0) | (codes[1:n + 1] > 0)
    if size > 3:
        inner &= codes[2:n + 2] > 0
    return np.where(inner, (mixed >> np.uint32(17)) % np.uint32(BUCKETS - 1) + np.uint32(1), 0)


def _sums(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over all n-grams of each text; row 0 of the table must be zero."""
    sums = np.zeros((len(texts), table.shape[1]))
    group: list[np.ndarray] = []
    first = held = 0
    gap, tail = np.zeros(1, np.uint32), np.zeros(max(SIZES), np.uint32)
    for i, text in enumerate(texts):
        group += [gap, _codes(text), gap]
        held += len(text) + 2
        if held < _BLOCK and i + 1 < len(texts):
            continue
        starts = np.cumsum([0] + [len(group[k]) + 2 for k in range(1, len(group), 3)])[:-1]
        codes = np.concatenate([*group, tail])
        for at in range(0, held, _BLOCK):
            part = codes[at:at + _BLOCK + max(SIZES) - 1]
            low = np.searchsorted(starts, at, "right") - 1
            high = np.searchsorted(starts, at + len(part) - max(SIZES) + 1, "left")
            cuts = np.maximum(starts[low:high] - at, 0)
            for size in SIZES:
                sums[first + low:first + high] += np.add.reduceat(table[_buckets(part, size)], cuts, axis=0)
        first, held, group = i + 1, 0, []
    return sums


@dataclass
class LanguageModel:
    """``table`` holds each bucket's share of the language scores and, last, a one that counts n-grams."""

    languages: list[str]
    table: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        sums = _sums(texts, self.table)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, probability and whether it is accepted, for every text."""
        texts = [t or "" for t in texts]
        if not self.languages:
            return [(UNDETERMINED, 0.0, False)] * len(texts)
        shares = _softmax(self.scores(texts) / self.temperature)
        best = shares.argmax(1)
        return [(self.languages[k], float(p[k]), bool(p[k] >= self.threshold)) if any(map(str.isalpha, t))
                else (UNDETERMINED, 0.0, False) for t, p, k in zip(texts, shares, best)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([[0], _codes(text), [0] * max(SIZES)]).astype(np.uint32)
    counts = np.bincount(np.concatenate([_buckets(codes, size) for size in SIZES]), minlength=BUCKETS)
    counts[0] = 0
    found = np.flatnonzero(counts)
    return found, counts[found]


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 4.0,
        refused: float = 0.001) -> LanguageModel:
    """Train on (language, buckets, counts); every fifth example is kept for calibration.

    The threshold refuses about the share ``refused`` of the calibration examples, and never a
    text whose language is likelier than all others together.
    """
    languages = sorted({e[0] for e in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)))
    rng = np.random.default_rng(7)
    place = {name: k for k, name in enumerate(languages)}
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    data = [(place[name], b, c) for name, b, c in examples if len(b)]
    kept = [d for i, d in enumerate(data) if i % 5 == 0]
    train = [d for i, d in enumerate(data) if i % 5] or data
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            label, buckets, counts = train[i]
            share = counts / counts.sum()
            mean = share @ vectors[buckets]
            wrong = _softmax(mean @ weights)
            wrong[label] -= 1
            back = weights @ wrong
            weights -= step * 0.1 * np.outer(mean, wrong)
            vectors[buckets] -= step * share[:, None] * back
    table = np.column_stack([vectors @ weights, np.ones(BUCKETS)])
    table[0] = 0
    model = LanguageModel(languages, table)
    if kept:
        scores = np.array([counts @ table[buckets, :-1] / counts.sum() for _, buckets, counts in kept])
        truth = np.array([label for label, _, _ in kept])
        rows = np.arange(len(kept))
        model.temperature = min(np.geomspace(0.02, 20, 60), key=lambda t: -np.log(
            _softmax(scores / t)[rows, truth] + 1e-12).mean())
        model.threshold = min(0.5, float(np.quantile(_softmax(scores / model.temperature).max(1), refused)))
    return model


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         sample_rows: int = 2400) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows, spread evenly over the languages (twice that at most).

    Only hashed n-gram counts reach the driver, at most one number pair per bucket and sampled
    row. Each sampled text gives two examples: the whole text and a short excerpt, so that short
    texts are scored as carefully as long ones. Rows without text or language are left out.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                           labelled[lang_col].alias("lang")).where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return fit([])
    wanted = sample_rows / len(sizes)
    share = reduce(lambda c, x: c.when(F.col("lang") == x[0], min(1.0, wanted / x[1])), sizes.items(), F)
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                at = len(text) // 3
                found = [_features(text), _features(text[at:at + 60])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(key)] * 2), pa.array([lang] * 2), pa.array([f[0].astype(np.int32) for f in found]),
                     pa.array([f[1].astype(np.int32) for f in found])], ["id", "lang", "buckets", "counts"])

    found = chosen.mapInArrow(run, "id string, lang string, buckets array<int>, counts array<int>").limit(4 * sample_rows)
    table = found.toArrow().combine_chunks()
    if not table.num_rows:
        return fit([])
    # The examples stay views of the collected columns, which bounds the driver's memory by their size.
    lists = [table.column(c).chunk(0) for c in ("buckets", "counts")]
    ends = [x.offsets.to_numpy() for x in lists]
    buckets, counts = (x.values.to_numpy() for x in lists)
    names, keys = table.column("lang").to_pylist(), table.column("id").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: (keys[i], ends[0][i + 1] - ends[0][i]))
    return fit([(names[i], buckets[ends[0][i]:ends[0][i + 1]], counts[ends[1][i]:ends[1][i + 1]]) for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       keep: list[Column] | None = None) -> DataFrame:
    """``doc_id``, the ``keep`` columns, ``lang_pred``, ``score`` and ``accepted`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and never accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col].alias("doc_id"), *(keep or []), docs[text_col].alias("text"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())], schema.names)

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is marked held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model, keep=[held_out.alias("held_out")])
