"""Token counts of a byte-level BPE vocabulary without producing tokens.

Each pre-token's bytes form a linked list; a heap yields the adjacent pair of lowest rank until no
known pair is left. The count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Pre-token counts each Python worker remembers at a time.
REMEMBERED = 400_000
# The vocabulary's split rule: contractions, then words, numbers and symbols with one leading blank, then white space.
_SPACE = r"\t-\r\x20\x85\xA0  -     　"
_PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
              rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairCounter(dict):
    """Maps a pre-token to its number of tokens, computing and remembering missing ones."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str]):
        super().__init__()
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = _byte_letters()
        self.pre_tokens = regex.compile(_PRE_TOKEN).findall
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self._merged(piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters))
        if len(piece) <= 64:
            self[piece] = count
        return count

    def _merged(self, symbols: str) -> int:
        ranks, part = self.ranks, list(symbols)
        end = count = len(part)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(part, part[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # A pair is stale once either symbol has been merged into another one.
            if part[i] is None or j >= end or ranks.get((part[i], part[j])) != rank:
                continue
            part[i] += part[j]
            part[j] = None
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (follows := ranks.get((part[i], part[k]))) is not None:
                    heapq.heappush(heap, (follows, i))
            if (h := before[i]) >= 0 and (leads := ranks.get((part[h], part[i]))) is not None:
                heapq.heappush(heap, (leads, h))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string inside it counts as that one token."""
        if not text:
            return 0
        if not self.special or not self.special.search(text):
            return sum(map(self.__getitem__, self.pre_tokens(text)))
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, self.pre_tokens(p))) for p in pieces)


def load_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Merge pairs in rank order and special strings of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    return merges, [t["content"] for t in spec.get("added_tokens", [])]


@lru_cache(maxsize=1)
def _counter(shared: Broadcast) -> PairCounter:
    """One counter for each Python worker, so what it has learned serves the worker's next tasks."""
    return PairCounter(*shared.value)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text; a null text counts as empty.

    ``vocabulary`` is read on the driver and broadcast (its merge list, a fixed size), so executors
    need no copy of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared).count
        for batch in batches:
            tokens = pa.array([count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(docs[id_col].cast("long").alias("doc_id"),
                        F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long").alias("n_bytes"),
                        docs[text_col].alias("text"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
