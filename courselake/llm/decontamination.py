"""Finds documents that hold benchmark items, word for word or paraphrased, by latent semantic retrieval.

Documents are read as overlapping windows over the benchmark's vocabulary. A randomised singular value
decomposition of the TF-IDF vectors of all their passages, summed in Spark, gives the leading latent axes;
what a group of items has outside of them gets further axes. In these every window is compared with
every item. A window is a candidate if its cosine with the item reaches what it would be if the window
held just enough of the item's most common words. A candidate is a leak when the longest
common subsequence of words covers enough of the item and of its answer, which allows for words left
out, added or replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged

_WORDS = re.compile(r"\w+").findall
#: Words between window starts.
STEP = 32
#: Items that share their further axes.
GROUP = 256
#: Leading axes of the passages, and random directions that are tried besides.
RANK, _SPARE = 32, 8
#: Rows of a matrix that are added up together, and the fractions of one that its entries are rounded to.
_SLAB, _UNIT = 256, 2.0 ** 28
#: Steps compared at a time, so that long documents need no more memory.
_BLOCK = 1024


@dataclass
class Item:
    """An item's words as vocabulary numbers."""

    item_id: int
    words: list[int]
    answer: list[int]


@dataclass
class LatentIndex:
    """Items of similar length in latent axes.

    ``rows`` gives every vocabulary number its row in ``axes``, 0 for words of no item here.
    ``needed`` is the least product of a window that holds enough of the item, ``spans`` the windows'
    length in steps with the items (from, to) that it fits.
    """

    items: list[Item]
    rows: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    needed: np.ndarray
    spans: list[tuple[int, int, int]]


def split_item(text: str, answer: str | None = None) -> tuple[list[str], list[str]]:
    """Words of an item and of its answer: the given one, else the last sentence, else the last quarter."""
    words = _WORDS(text.lower())
    if answer:
        return words + (found := _WORDS(answer.lower())), found
    last = _WORDS(re.split(r"[.!?:]\s+", text.strip())[-1].lower())
    return words, last if 3 <= len(last) < len(words) else words[-max(1, len(words) // 4):]


def common_subsequence(item: list, words: list) -> int:
    """Length of the longest common subsequence, one bit of a long integer for each word of the item."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in words:
        if met := places.get(word, 0) & row:
            row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def _numbered(docs: DataFrame, number: dict[str, int]) -> DataFrame:
    """``doc_id`` and ``words``: every word's vocabulary number, 0 for words of no item; texts are read just once."""
    shared = docs.sparkSession.sparkContext.broadcast(number)
    kind = _kind(len(number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = _WORDS((text.as_py() or "").lower())
                found.append(np.fromiter(map(find, words, repeat(0)), kind, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "words"])

    return staged(docs.mapInArrow(run, "doc_id long, words binary"), "numbered")


def _kind(words: int) -> type:
    return np.uint16 if words < 1 << 16 else np.uint32


def _document_counts(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many documents each vocabulary number occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for words in batch.column(0):
                counts[:-1] += np.bincount(np.frombuffer(words.as_py(), _kind(size)), minlength=size + 1) > 0
            counts[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counts = np.zeros(size + 2, np.int64)
    for word, n in docs.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts[:-1], int(counts[-1])


def read_items(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
               answer_col: str | None = None) -> tuple[list[Item], dict[str, int]]:
    """Items of a benchmark suite (a fixed set that fits a broadcast) and their vocabulary, numbered from 1."""
    answers = benchmark[answer_col] if answer_col else F.lit(None).cast("string")
    rows = benchmark.select(benchmark[item_col].alias("item"), benchmark[text_col].alias("text"), answers.alias("answer"))
    found = [(r.item, *split_item(r.text, r.answer)) for r in rows.where("item is not null and text is not null").collect()]
    number = {w: k for k, w in enumerate(sorted({w for _, words, _ in found for w in words}), 1)}
    return [Item(i, [number[w] for w in words], [number[w] for w in answer]) for i, words, answer in found if words], number


def _window_steps(words: int) -> int:
    """Steps of a window such that some window holds any stretch of twice the item's words and a step more."""
    return -(-2 * words // STEP) + 2


def _products(docs: list[np.ndarray], weights: np.ndarray, random: np.ndarray) -> np.ndarray:
    """A'(A random) for the unit TF-IDF vectors A of all passages (steps) of some numbered documents."""
    total = np.zeros(random.shape)
    steps = np.array([-(-len(d) // STEP) for d in docs], np.int64)
    words = np.zeros(int(steps.sum()) * STEP, docs[0].dtype if docs else np.uint16)
    for start, doc in zip((np.cumsum(steps) - steps).tolist(), docs):
        words[start * STEP:start * STEP + len(doc)] = doc
    at = np.flatnonzero(words)
    if not len(at):
        return total
    words = words[at]
    cuts = np.flatnonzero(np.diff(at // STEP, prepend=-1))
    passage = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(words)))
    near = np.add.reduceat((weights[:, None] * random)[words], cuts, axis=0) / np.add.reduceat(weights[words] ** 2, cuts)[:, None]
    order = np.argsort(words, kind="stable")
    firsts = np.flatnonzero(np.diff(words[order].astype(np.int64), prepend=-1))
    total[words[order][firsts]] = np.add.reduceat(near[passage[order]], firsts, axis=0)
    return total * weights[:, None]


def _summed(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of matrices that came in slabs of rows (``slab``, ``total``); each slab is added up in one of a few tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[slab] = sums.get(slab, 0) + np.frombuffer(total.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([t.tobytes() for t in sums.values()], pa.binary())], ["slab", "total"])

    total = np.zeros(shape)
    for r in parts.repartition(8, "slab").mapInArrow(run, parts.schema).toLocalIterator():
        total[r.slab:r.slab + _SLAB] = np.frombuffer(r.total, np.int64).reshape(-1, shape[1]) / _UNIT
    return total


def passage_axes(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors (words x RANK) of the TF-IDF vectors of all passages.

    Tasks multiply their passages with the same random directions; from the sum of these products
    follows the decomposition. They are added as whole numbers, so their order changes nothing.
    """
    random = np.random.default_rng(3).normal(size=(len(weights), RANK + _SPARE))
    shared = docs.sparkSession.sparkContext.broadcast((weights, random))
    kind = _kind(len(weights) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value[1].shape)
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                total += _products([np.frombuffer(w.as_py(), kind) for w in batch.column(0)[k:k + 64]], *shared.value)
        slabs = range(0, len(total), _SLAB)
        whole = np.rint(total * _UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slabs, pa.int64()), pa.array([whole[k:k + _SLAB].tobytes() for k in slabs], pa.binary())], ["slab", "total"])

    total = _summed(docs.select("words").mapInArrow(run, "slab long, total binary"), random.shape)
    small, turned = np.linalg.eigh((random.T @ total + total.T @ random) / 2)
    kept = small > 1e-9 * max(small.max(), 1e-300)
    left, values, _ = np.linalg.svd(total @ (turned[:, kept] / np.sqrt(small[kept])), full_matrices=False)
    return left[:, values > 1e-6 * values.max(initial=1e-300)][:, :RANK]


def _latent_index(items: list[Item], weights: np.ndarray, leading: np.ndarray, coverage: float) -> LatentIndex:
    used = np.unique(np.concatenate([i.words for i in items]))
    rows = np.zeros(len(weights), np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(items), len(used) + 1))
    for k, item in enumerate(items):
        table[k, rows[item.words]] = weights[item.words]
    # Axes of the passages on the words used here, then those of what the items have outside of them.
    axes = np.linalg.qr(np.vstack([np.zeros(leading.shape[1]), leading[used]]))[0]
    _, values, right = np.linalg.svd(table - table @ axes @ axes.T, full_matrices=False)
    axes = np.hstack([axes, right[values > 1e-6 * np.linalg.norm(table)].T])
    scale = np.append(0, weights[used])[:, None]
    # The least that so many words of the item can add up to; the margin is for rounding.
    needed = [np.sort(weights[i.words] ** 2)[:max(1, math.ceil(coverage * len(i.words) - 1e-9))].sum() * 0.999 for i in items]
    steps = np.array([_window_steps(len(i.words)) for i in items])
    cuts = [*np.flatnonzero(np.diff(steps, prepend=-1)).tolist(), len(items)]
    return LatentIndex(items, rows, (scale * axes).astype(np.float32), (table @ axes).astype(np.float32),
                       np.array(needed), [(int(steps[a]), a, b) for a, b in zip(cuts, cuts[1:])])


def build_index(docs: DataFrame, items: list[Item], size: int, coverage: float) -> list[LatentIndex]:
    """Latent indexes of all items, weighted by all numbered documents.

    Every word has a weight, common ones a small one. An item is compared with what its own words
    weigh, so it is found as well if all of them are common.
    """
    counts, total = _document_counts(docs, size)
    weights = np.log((total + 1) / (counts + 1)) + 0.1
    leading = passage_axes(docs, weights)
    ordered = sorted(items, key=lambda i: len(i.words))
    return [_latent_index(ordered[k:k + GROUP], weights, leading, coverage) for k in range(0, len(ordered), GROUP)]


def _candidates(words: np.ndarray, stop: np.ndarray, index: LatentIndex) -> Iterator[tuple[int, int, int]]:
    """(first step, end, item) of all windows that can hold enough of an item; ``stop`` is where each step's document ends."""
    longest = index.spans[-1][0]
    for first in range(0, len(stop), _BLOCK):
        count = min(_BLOCK, len(stop) - first)
        rows = index.rows[words[first * STEP:(first + count + longest) * STEP]]
        at = np.flatnonzero(rows)
        if not len(at):
            continue
        cuts = np.flatnonzero(np.diff(at // STEP, prepend=-1))
        running = np.zeros((len(rows) // STEP + 1, len(index.items)))
        running[at[cuts] // STEP + 1] = np.add.reduceat(index.axes[rows[at]], cuts, axis=0) @ index.vectors.T
        np.cumsum(running, axis=0, out=running)
        for steps, a, b in index.spans:
            end = np.minimum(np.arange(count) + steps, stop[first:first + count] - first)
            near = running[end, a:b] - running[:count, a:b] >= index.needed[a:b]
            for k, i in zip(*(x.tolist() for x in np.nonzero(near))):
                yield first + k, first + int(end[k]), a + i


def find_leaks(docs: list[np.ndarray], indexes: list[LatentIndex], coverage: float, answered: float) -> list[tuple]:
    """(document's place, item_id, word offset, cosine, coverage) of every item that the numbered documents hold."""
    steps = np.array([-(-len(d) // STEP) for d in docs], np.int64)
    ends = np.cumsum(steps)
    words = np.zeros(int(steps.sum()) * STEP, docs[0].dtype if docs else np.uint16)
    for end, count, doc in zip(ends.tolist(), steps.tolist(), docs):
        words[(end - count) * STEP:(end - count) * STEP + len(doc)] = doc
    owner, stop = np.repeat(np.arange(len(docs)), steps), np.repeat(ends, steps)
    found = []
    for index in indexes:
        best: dict[tuple[int, int], tuple] = {}
        for first, end, i in _candidates(words, stop, index):
            item, key = index.items[i], (int(owner[first]), i)
            region = words[first * STEP:end * STEP]
            share = common_subsequence(item.words, listed := region.tolist()) / len(item.words)
            if share >= coverage and (key not in best or share > best[key][1]) and common_subsequence(
                    item.answer, listed) >= answered * len(item.answer):
                best[key] = first, share, region
        for (doc, i), (first, share, region) in best.items():
            window, vector = index.axes[index.rows[region]].sum(0), index.vectors[i]
            cosine = float(window @ vector / (np.linalg.norm(window) * np.linalg.norm(vector)))
            found.append((doc, index.items[i].item_id, int(first - ends[doc] + steps[doc]) * STEP, cosine, share))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 coverage: float = 0.7, answered: float = 0.5, **item_columns) -> DataFrame:
    """``doc_id``, ``item_id``, ``word_offset``, ``cosine`` and ``coverage`` of every item found in a document.

    An item is found wherever a stretch of up to twice its words holds ``coverage`` of them in order,
    and ``answered`` of its answer's. ``word_offset`` is where the compared stretch of the document begins. Null and empty texts hold
    nothing, an empty benchmark finds nothing, repeated rows are reported each.
    """
    items, number = read_items(benchmark, **item_columns)
    rows = _numbered(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")), number)
    size = len(number)
    index = build_index(rows, items, size, coverage) if items else []
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("word_offset", pa.int32()),
                        ("cosine", pa.float64()), ("coverage", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), [np.frombuffer(words.as_py(), _kind(size)) for words in batch.column(1)]
            found = [(keys[k].as_py(), *leak) for k, *leak in find_leaks(texts, shared.value, coverage, answered)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)

    return rows.mapInArrow(run, "doc_id long, item_id long, word_offset int, cosine double, coverage double")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
