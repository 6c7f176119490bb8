"""Removes passages that occur earlier in the corpus, byte for byte, from a length on.

Any two equal passages contain the same content-defined anchor, so anchors bring all places together
that can be equal. Places with equal surroundings collapse into the earliest. Surroundings that
differ are cut to what they share with another place, and collapse once more; those that still
differ are concatenated, and a Burrows-Wheeler transform of them is expanded breadth first: common
prefixes are derived by increasing length through backward extension, and the expansion stops at the
minimum length. Passages in one interval are then equal, and all but the earliest are removed.

An anchor with too many different surroundings for one transform is made longer: whatever passage
holds it also holds half of the passage's other bytes on one side. Grouping by the anchor with either
side gives smaller groups and loses no passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.anchors import GRAM, find_anchors, texts_holding
from courselake.llm.common import read_table, staged

#: Bytes of surroundings put into one transform.
TEXT_BYTES = 3_000_000
#: Different surroundings of one anchor that are compared without making the anchor longer.
CROWD = 18_000
#: Surroundings of anchors, as they are compared.
PARTS = "gram long, doc long, at int, start int, bytes binary"
_STEP = 8


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by at least their first ``depth`` bytes, and the first 8 bytes of every suffix as a number.

    Each pass doubles the bytes compared and sorts only the suffixes that are still tied.
    """
    padded = np.concatenate([data, np.zeros(_STEP, np.uint8)])
    head = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(head)
    slots, members, key, known = np.arange(len(data)), order, head[order], _STEP
    # A suffix ranks by the first slot of those it is tied with; the end of the data comes before all.
    rank = np.zeros(len(data) + 1, np.uint64)
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[members] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if known >= depth or not len(tied):
            return order, head
        slots, members = slots[tied], members[tied]
        key = rank[members] << np.uint64(32) | rank[np.minimum(members + known, len(data))]
        sorting = np.argsort(key)
        key, members = key[sorting], members[sorting]
        order[slots] = members
        known *= 2


def common_prefix_intervals(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and for each suffix in it the number of its interval: those equal in ``length`` bytes.

    Works on the transform by backward extension, a step of 8 bytes at a time: two neighbours part
    within ``d + 8`` bytes if they part within 8, or if an interval border of depth ``d`` lies between
    the suffixes that follow theirs 8 bytes later. ``data`` must end in ``length`` bytes of padding.
    """
    order, head = suffix_order(data, length)
    place = np.empty(len(data), np.int64)
    place[order] = np.arange(len(data))
    following = place[np.minimum(order + _STEP, len(data) - 1)]
    low, high = np.minimum(following[:-1], following[1:]), np.maximum(following[:-1], following[1:])
    start = length % _STEP
    first = head[order]
    border = np.concatenate([[True], np.diff(first >> np.uint64(64 - 8 * start)) != 0 if start else np.zeros(len(data) - 1, bool)])
    parted = np.diff(first) != 0
    undecided = np.flatnonzero(~parted)
    for _ in range(length // _STEP):
        before = np.cumsum(border, dtype=np.int32)
        border = np.concatenate([[True], parted])
        border[undecided + 1] = met = before[high[undecided]] != before[low[undecided]]
        # A border once found stays: deeper intervals only split further.
        parted[undecided[met]] = True
        undecided = undecided[~met]
    return order, np.cumsum(border)


def repeated_in(texts: list[bytes], docs: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of the stretches whose every ``length`` bytes start earlier in another of the texts.

    Text i is the part of document ``docs[i]`` that begins at ``offsets[i]``.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    order, interval = common_prefix_intervals(data, length)
    begins = np.cumsum(sizes) - sizes
    owner = np.append(np.repeat(np.arange(len(texts)), sizes), np.full(length, len(texts)))
    inside = np.zeros(len(data), bool)
    inside[:-length] = np.arange(len(data) - length) + length <= (begins + sizes)[owner[:-length]]
    kept = inside[order]
    order, interval = order[kept], interval[kept]
    if not len(order):
        return (np.zeros(0, np.int64),) * 3
    ranked = np.unique(docs, return_inverse=True)[1]
    text = owner[order]
    where = ranked[text] << 40 | (order - begins[text] + offsets[text])
    cuts = np.flatnonzero(np.diff(interval, prepend=-1))
    earliest = np.repeat(np.minimum.reduceat(where, cuts), np.diff(np.append(cuts, len(order))))
    hit = np.sort(order[where > earliest])
    if not len(hit):
        return (np.zeros(0, np.int64),) * 3
    text = owner[hit]
    new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(text) > 0)])
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(hit)) - 1
    shift = offsets[text[first]] - begins[text[first]]
    return docs[text[first]], hit[first] + shift, hit[last] + shift + length


def _shared(group: np.ndarray, data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """How many bytes from each place on, up to ``size``, another place of its group has too.

    Places are sorted by these bytes, so each lies next to the one that it shares most with.
    """
    rows = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4),
                           np.lib.stride_tricks.sliding_window_view(data, size)[places]], axis=1)
    order = np.argsort(rows.view(f"S{size + 4}").ravel())
    rows = rows[order]
    parted = np.column_stack([rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)])
    common = np.maximum(parted.argmax(1) - 4, 0)
    most = np.empty(len(order), np.int64)
    most[order] = np.maximum(np.append(common, 0), np.append(0, common))
    return most


def repeated_around(gram: np.ndarray, docs: np.ndarray, at: np.ndarray, start: np.ndarray, texts: list[bytes],
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of the stretches around anchors whose every ``length`` bytes start earlier around the same anchor.

    Text i begins at ``start[i]`` of its document and holds the anchor ``gram[i]`` at ``at[i]``; equal anchors come together.
    Equal passages lie alike around their anchor. So bytes that no other place has there are in none of them and are cut off,
    and only stretches that still differ are transformed.
    """
    sizes = np.array([len(t) for t in texts])
    begins = length + np.cumsum(sizes) - sizes
    joined = b"".join([bytes(length), *texts, bytes(2 * length)])
    data = np.frombuffer(joined, np.uint8)
    group = np.cumsum(np.append(True, gram[1:] != gram[:-1]))
    middle = begins + at - start
    # Texts border on each other in ``data``, so what they share may seem longer than they are.
    before = np.minimum(_shared(group, data[::-1], len(data) - middle, length - GRAM), middle - begins)
    after = np.minimum(_shared(group, data, middle, length), begins + sizes - middle)
    first, last = middle - before, middle + after
    earliest, copies, others = {}, [], []
    order = np.lexsort((at, docs))
    for i in order[(last - first)[order] >= length].tolist():
        k = earliest.setdefault((group[i], before[i], joined[first[i]:last[i]]), i)
        if k == i:
            others.append(i)
        elif docs[k] != docs[i] or at[k] != at[i]:
            copies.append(i)
    copies, others = np.array(copies, np.int64), np.array(others, np.int64)
    others = others[np.bincount(group[others])[group[others]] > 1]
    found = docs[copies], (at - before)[copies], (at + after)[copies]
    if not len(others):
        return found
    differing = repeated_in([joined[a:b] for a, b in zip(first[others].tolist(), last[others].tolist())],
                            docs[others], (at - before)[others], length)
    return tuple(np.concatenate(pair) for pair in zip(found, differing))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(*batch.columns):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                at, gram, around = find_anchors(data, length)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram), pa.array(around), pa.array(np.full(len(at), doc.as_py())), pa.array(at.astype(np.int32))],
                        ["gram", "around", "doc", "at"])

    return docs.mapInArrow(run, "gram long, around long, doc long, at int")


def _meetings(anchors: DataFrame) -> DataFrame:
    """Anchors that occur again: ``copy`` is true where equal surroundings came earlier, else they must be compared.

    Rows stream by in the order of anchor, surroundings and place, so an anchor may have any number of places.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = waiting = None
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            # The same place twice comes from a repeated row and is no repeat.
            rows = rows[:, np.append(last is None or (rows[:, 0] != last).any(), (np.diff(rows) != 0).any(0))]
            if not rows.size:
                continue
            gram, around, doc, at = rows
            same = np.append(last is not None and gram[0] == last[0], gram[1:] == gram[:-1])
            copy = same & np.append(last is not None and around[0] == last[1], around[1:] == around[:-1])
            run_of = np.cumsum(~same)
            contexts = np.bincount(run_of, ~copy)
            told = ~copy & ((contexts[run_of] > 1) | (run_of == 0))
            chosen = copy | told
            yield pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in (gram, doc, at.astype(np.int32), copy)], ["gram", "doc", "at", "copy"])
            if waiting is not None and (contexts[0] > 0 and same[0]):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in waiting], ["gram", "doc", "at", "copy"])
            if waiting is not None and (not same[0] or contexts[0] > 0 or run_of[-1] > 0):
                waiting = None
            if run_of[-1] > 0 and contexts[-1] == 1:
                k = np.flatnonzero(~copy)[-1]
                waiting = gram[k], doc[k], np.int32(at[k]), False
            last = rows[:, -1]

    order = ["gram", "around", "doc", "at"]
    return anchors.repartition("gram").sortWithinPartitions(*order).mapInArrow(run, "gram long, doc long, at int, copy boolean")


def _cut(doc: int, data: bytes, gram: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    start, end = np.maximum(at + GRAM - length, 0), at + length
    return pa.RecordBatch.from_arrays(
        [pa.array(gram), pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32)), pa.array(start.astype(np.int32)),
         pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
        ["gram", "doc", "at", "start", "bytes"])


def _surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around every anchor that must be compared."""
    wanted = places.groupBy("doc").agg(F.collect_list(F.struct("gram", "at")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*batch.columns):
                gram, at = (found.values.field(k).to_numpy() for k in (0, 1))
                yield _cut(doc.as_py(), text.as_py().encode("utf-8", "surrogatepass"), gram, at, length)

    return docs.join(wanted, "doc").select("doc", "text", "places").mapInArrow(run, PARTS)


def _crowd_surroundings(docs: DataFrame, crowded: list[int], length: int) -> DataFrame:
    """The different bytes around crowded anchors, each where it comes first.

    They are cut where the texts are read, so only they are shuffled and not the texts.
    """
    wanted = np.array(crowded, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.columns[0], batch.columns[1].cast(pa.large_string())
            _, offsets, content = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:][:len(texts) + 1]
            content = np.frombuffer(content or b"", np.uint8)[offsets[0]:offsets[-1]]
            for i in texts_holding(content, offsets[1:] - offsets[0], wanted).tolist():
                doc, data = docs[i], texts[i].as_py().encode("utf-8", "surrogatepass")
                at, gram, _ = find_anchors(np.frombuffer(data, np.uint8), length)
                chosen = np.isin(gram, wanted)
                if chosen.any():
                    yield _cut(doc.as_py(), data, gram[chosen], at[chosen], length)

    return _earliest(_told_apart(docs.mapInArrow(run, PARTS))).select("gram", "first.*")


def _told_apart(parts: DataFrame) -> DataFrame:
    return parts.withColumn("around", F.xxhash64("bytes", F.col("at") - F.col("start")))


def _earliest(parts: DataFrame) -> DataFrame:
    """The first of all equal surroundings of an anchor."""
    return parts.groupBy("gram", "around").agg(F.min(F.struct("doc", "start", "at", "bytes")).alias("first"))


def _compared(parts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches among the surroundings; one transform takes whole anchors until it is full."""
    def found(held: list[tuple]) -> pa.RecordBatch:
        *numbers, texts = zip(*held)
        result = repeated_around(*(np.array(n, np.int64) for n in numbers), texts, length)
        return pa.RecordBatch.from_arrays([pa.array(result[0]), *(pa.array(r.astype(np.int32)) for r in result[1:])], ["doc", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= TEXT_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield found(held)

    return parts.select("gram", "doc", "at", "start", "bytes").repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "doc long, start int, end int")


def _crowded(parts: DataFrame, crowd: int) -> DataFrame:
    """Anchors with more than ``crowd`` different surroundings."""
    return staged(parts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("gram"), "crowded")


def _lengthened(parts: DataFrame, width: int, more: int, length: int) -> DataFrame:
    """The parts under anchors of ``width`` bytes once more with ``more`` bytes before them, and after them, as the anchor."""
    end = F.col("start") + F.octet_length("bytes")
    at = F.explode(F.array_compact(F.array(F.when(F.col("at") - more >= F.col("start"), F.col("at") - more),
                                           F.when(F.col("at") + width + more <= end, F.col("at")))))
    longer = parts.select("doc", "start", "bytes", end.alias("end"), at.alias("at"))
    begin = F.greatest(F.col("start"), F.col("at") + width + more - length)
    cut = F.least(F.col("end"), F.col("at") + length)
    piece = lambda a, b: F.substring(F.col("bytes"), a - F.col("start") + 1, b - a)
    return longer.select(F.xxhash64(piece(F.col("at"), F.col("at") + width + more)).alias("gram"), "doc", "at", begin.alias("start"),
                         cut.cast("int").alias("end"), piece(begin, cut).alias("bytes"))


def _compared_crowds(parts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Repeated stretches among the surroundings of crowded anchors, which grow until no group is too large.

    Equal surroundings collapse into the earliest each time. At the latest when an anchor is as long as
    a passage, all its surroundings are equal.
    """
    width, found = GRAM, []
    while True:
        more = (length - width + 1) // 2
        parts = staged(_told_apart(_lengthened(parts, width, more, length)), "longer")
        width += more
        group = ["gram", "around"]
        earliest = staged(_earliest(parts), "earliest")
        # Ends are stored, so the bytes stay out of this join.
        copies = parts.select(*group, "doc", "start", "end").join(
            earliest.select(*group, F.struct("first.doc", "first.start").alias("first")), group)
        found.append(copies.where(F.struct("doc", "start") > F.col("first")).select("doc", "start", "end"))
        left = earliest.select("gram", "first.*")
        crowded = _crowded(left, crowd)
        found.append(_compared(left.join(crowded, "gram", "left_anti"), length))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, found)
        parts = left.join(crowded, "gram", "left_semi")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left, binary), ``n_bytes`` and ``removed`` (start, end) of every document.

    A byte goes if a passage of ``length`` bytes around it also starts earlier: in a document with a
    smaller id, or earlier in the same one. Everything is judged on the texts as they come. Null
    texts count as empty. Ids should be unique: rows that share one count as one document and lose the
    same places; a null id comes last.
    """
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    places = staged(_meetings(_anchor_rows(texts, length)), "places")
    copies = places.where("copy").select("doc", F.greatest(F.col("at") + GRAM - length, F.lit(0)).alias("start"),
                                         (F.col("at") + length).alias("end"))
    places = places.where("not copy")
    crowded = _crowded(places, crowd)
    compared = _compared(_surroundings(texts, places.join(crowded, "gram", "left_anti"), length), length)
    # One anchor at most for every ``crowd`` places, so they fit the driver.
    grams = [row.gram for row in crowded.collect()]
    if grams:
        crowds = _crowd_surroundings(texts, grams, length)
        compared = compared.unionByName(_compared_crowds(crowds, length, crowd))
    covers = copies.unionByName(compared).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("covers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*batch.columns):
                data, runs, kept, at = text.as_py().encode("utf-8", "surrogatepass"), [], [], 0
                if found.is_valid:
                    start, end = (found.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(start)
                    start, end = start[order], np.minimum(np.maximum.accumulate(end[order]), len(data))
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    runs = list(zip(start[new].tolist(), end[np.append(new[1:], len(start)) - 1].tolist()))
                for a, b in runs:
                    kept.append(data[at:a])
                    at = b
                rows.append((doc.as_py(), b"".join([*kept, data[at:]]), len(data), [{"start": a, "end": b} for a, b in runs]))
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), spans))],
                                             ["doc", "kept", "n_bytes", "removed"])

    return texts.join(covers, "doc", "left").select("doc", "text", "covers").mapInArrow(
        run, "doc long, kept binary, n_bytes long, removed array<struct<start: int, end: int>>").select(
        F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias("doc_id"), "kept", "n_bytes", "removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 100 bytes seen earlier, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
