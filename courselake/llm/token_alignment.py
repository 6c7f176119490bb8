"""Alignment of two tokenizers over the same texts.

Both vocabularies cut a text into tokens. Where a token of each ends at the same byte, the text can be
cut for both at once. These cuts are found by divide and conquer: a common end near the middle of an
interval is located by bisecting, then both halves are searched the same way; an interval without one
is a leaf group. All intervals of a batch are halved together. The two tokens that end at a cut are
linked, and the links are counted over all texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged
from courselake.llm.token_count import _byte_letters

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text that are aligned at a time.
_SLICE = 1_000_000
# The byte vocabulary's split rule: contractions, then words, numbers and symbols with one leading blank, then white space.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster encoder can't split longer runs of white space; texts that hold one take the other.
_BLANKS = 5_000


class Tokenizers:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the bytes of every token."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        spec, letters = json.loads(byte_file), {letter: byte for byte, letter in _byte_letters().items()}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.slow = tokenizers.Tokenizer.from_str(byte_file.decode())
        self.slow.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths = lengths, np.array([len(token) for token in self.bytes_b])
        # A token's number followed by what comes after it: another token of its side, the other side, or a new group.
        a, b = ([str(i).encode() for i in range(len(size))] for size in self.lengths)
        self.written = [x + end for side, ends in ((a, (b",", b"|")), (b, (b",", b";", b""))) for end in ends for x in side]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of both sides for a blank and the text; none where either side's bytes differ from that."""
        spaced = f" {text}"
        if any(len(run) > _BLANKS for run in re.findall(r"\s{99,}", spaced)):
            a = self.slow.encode(spaced, add_special_tokens=False).ids
        else:
            a = self.fast.encode_ordinary(spaced)
        b, raw = self.pieces.encode(text), spaced.encode()
        same = self.fast.decode_bytes(a) == raw and b"".join(map(self.bytes_b.__getitem__, b)) == raw
        return (a, b) if same else ([], [])


def common_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indices of the ends in ``a`` that ``b`` holds as well, within the intervals ``low`` to ``high`` (exclusive).

    ``a`` and ``b`` rise strictly, and ``b`` ends no earlier than ``a``. Every interval looks for a
    common end at its middle, then one place further away each time, until it is cut or used up.
    """
    found, tried = [], np.zeros(len(low), np.int64)
    while True:
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        if not len(low):
            return np.sort(np.concatenate(found)) if found else low
        at = (low + high) // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        ends = a[at]
        cut = b[np.searchsorted(b, ends)] == ends
        found.append(at[cut])
        rest = ~cut
        low, high, tried = (np.concatenate([low[rest], low[cut], at[cut] + 1]), np.concatenate([high[rest], at[cut], high[cut]]),
                            np.concatenate([tried[rest] + 1, np.zeros(2 * len(found[-1]), np.int64)]))


def align(both: Tokenizers, texts: list[str]) -> list[np.ndarray | list]:
    """For each non-empty text: tokens of A and B, groups, the hash of its groups; then its links.

    The links of all texts come as one array of pairs (A id times the size of B, plus B id), distinct
    for each text, how often each occurs there, and the number of pairs of each text.
    """
    tokens = [both.encode(t) for t in texts]
    ids = [np.array([i for t in tokens for i in t[side]], np.int64) for side in (0, 1)]
    sizes = [np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1)]
    stops = [size.cumsum() for size in sizes]
    ends_a, ends_b = (size[i].cumsum() for size, i in zip(both.lengths, ids))
    full = sizes[0] > 0
    inner = common_ends(ends_a, ends_b, (stops[0] - sizes[0])[full], stops[0][full] - 1)
    last_a = np.sort(np.concatenate([inner, stops[0][full] - 1]))
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    text_of = np.searchsorted(stops[0], last_a, "right")
    groups = np.bincount(text_of, minlength=len(texts))

    # Groups follow each other, in each first the tokens of A and then those of B.
    n_a, n_b = (len(size) for size in both.lengths)
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    closes_a, closes_b = np.zeros(len(ids[0]), np.int64), np.zeros(len(ids[1]), np.int64)
    closes_a[last_a] = closes_b[last_b] = 1
    before_b = np.concatenate([[0], last_b + 1])
    order[np.arange(len(ids[0])) + before_b[closes_a.cumsum() - closes_a]] = ids[0] + closes_a * n_a
    if len(last_a):
        after_a = last_a[closes_b.cumsum() - closes_b] + 1
        closes_b[stops[1][full] - 1] = 2
        order[np.arange(len(ids[1])) + after_a] = 2 * n_a + ids[1] + closes_b * n_b
    hashes, written, start = [], both.written.__getitem__, 0
    for stop in (stops[0] + stops[1]).tolist():
        hashes.append(hashlib.sha256(b"".join(map(written, order[start:stop].tolist()))).hexdigest() if stop > start else "")
        start = stop

    links, times = np.unique(text_of * (n_a * n_b) + ids[0][last_a] * n_b + ids[1][last_b], return_counts=True)
    return [*sizes, groups, hashes, links % (n_a * n_b), times, np.bincount(links // (n_a * n_b), minlength=len(texts))]


@lru_cache(maxsize=1)
def _tokenizers(shared: Broadcast) -> Tokenizers:
    return Tokenizers(*shared.value)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32()), pa.array(values))


def align_tokenizers(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies line up in every whole text.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    is its B token's most frequent one in all texts, ties included), ``count_sum`` (how often the
    linked pairs occur in all texts, summed over the links) and ``groups_sha256``. A text that is null
    or empty, or that a vocabulary can't give back byte by byte, has zeros and an empty hash. Repeated
    rows count as often as they occur.

    Of two tokens that end together, one ends with the other. So the distinct pairs are at most as
    many as the vocabularies have bytes, whatever the number of texts, and their counts are broadcast.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((byte_vocabulary, piece_vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(shared)
        for batch in batches:
            start = 0
            for texts in _slices([t or "" for t in batch.column(1).to_pylist()]):
                n_a, n_b, groups, hashes, links, times, sizes = align(both, texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *map(pa.array, (n_a, n_b, groups, hashes)), _lists(sizes, links),
                     _lists(sizes, times)], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"])
                start += len(texts)

    known = staged(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        cut, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<long>"),
        "alignment")
    pairs = known.select(F.inline(F.arrays_zip("links", "times"))).groupBy("links").agg(F.sum("times").alias("times")).toArrow()
    pairs = pairs.sort_by("links")
    links, counts = (pairs.column(i).to_numpy() for i in (0, 1))
    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary).get_piece_size()
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, links % n_pieces, counts)
    frequent = context.broadcast((links, counts, counts == highest[links % n_pieces]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = frequent.value
        for batch in batches:
            own, times = (batch.column(i).flatten().to_numpy() for i in (5, 6))
            at = np.searchsorted(links, own)
            stops = np.concatenate([[0], batch.column(5).value_lengths().to_numpy().cumsum()])
            sums = (np.concatenate([[0], x.cumsum()]) for x in (times, times * best[at], times * counts[at]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(np.diff(x[stops])) for x in sums), batch.column(4)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return known.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                   "groups_sha256 string")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document; both vocabularies lie in the folder that TOKENIZER_DIR names."""
    files = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return align_tokenizers(read_table(spark, data_dir, "documents"), *files)
